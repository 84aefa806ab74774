"""Personal data: exact patterns, and a semi-Markov conditional random field for looser forms.

Email addresses, IP addresses, card numbers and phone numbers in their plain
forms are found by pattern.  The random field adds what has no fixed pattern:
secrets, spelled-out addresses, local phone numbers, bank account and social
security numbers.  It scores whole segments of words, by their shape and the
words before them, and dynamic programming over segments of bounded length
chooses boundaries and types together.  Words without a digit or a spelled-out
sign near them can't belong to a segment, so the best path leaves them out
without looking at them.

The field is trained here, on sentences made up from patterns.

Defined results: a null or empty text has no spans; spans count code points
and exclude their end; equal texts get equal spans; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.session import table_path

ship_with_tasks(__name__)

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "spelled_email", "local_phone", "iban", "ssn")

LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The plain forms, per kind the leftmost matches that don't overlap; those that fail a check go."""
    spans = list(emails(text))
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


#: Words in a segment at most.
LONGEST = 8
HOT = re.compile(r"[0-9]|\b[Dd][Oo][Tt]\b")
WORD = re.compile(r"\S+")
AROUND = "\"'`.,;:!?<>{}|*&$#%=“”"

SECRET = re.compile(r"(?=\S*[0-9])(?=\S*[A-Za-z])[A-Za-z0-9_/+~-]{16,}={0,2}")
SPELLED = re.compile(r"[\w.+-]+ [\[(]?at[\])]? [\w-]+(?: [\[(]?dot[\])]? [\w-]+)+", re.I)
LOCAL = re.compile(r"\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,3}")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
SOCIAL = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./ -][0-9]{1,2}[./ -][0-9]{1,2}|[0-9]{1,2}[./ -][0-9]{1,2}[./ -](?:19|20)?[0-9]{2}")
CUES = [
    re.compile(r"\b(?:token|key|secret|password|passwd|pwd|credential)s?\b", re.I),
    re.compile(r"\b(?:call|phone|tel|telephone|fax|mobile|cell|dial|ring)\b", re.I),
    re.compile(r"\b(?:ssn|social|security)\b", re.I),
]


def account_checks(text: str) -> bool:
    """The check of international bank account numbers: 1 modulo 97."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def segment_features(segment: str, before: str) -> np.ndarray:
    """What is known of a whole candidate segment and the words before it."""
    secret, spelled, local = (bool(p.fullmatch(segment)) for p in (SECRET, SPELLED, LOCAL))
    account = bool(ACCOUNT.fullmatch(segment)) and account_checks(segment)
    social, date = bool(SOCIAL.fullmatch(segment)), bool(DATE.fullmatch(segment))
    digits = sum(c.isdigit() for c in segment)
    local = local and 7 <= digits <= 12
    keyed, called, insured = (bool(p.search(before)) for p in CUES)
    shapes = [secret, spelled, local, account, social]
    return np.array(
        [1, *shapes, date, keyed, called, insured, secret and keyed, local and called, social and insured, not any(shapes), " " in segment, digits > 8],
        float,
    )


def lattice(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int]], np.ndarray]:
    """Words of a region, its candidate segments (from word, to word, start, end) and their features."""
    words = [m.span() for m in WORD.finditer(text, start, end)]
    segments, features = [], []
    for i, (a, _) in enumerate(words):
        before, spelled = text[max(0, a - 30) : a], -1
        for j in range(i + 1, min(len(words), i + LONGEST) + 1):
            raw = text[a : words[j - 1][1]]
            core = raw.strip(AROUND)
            if core and HOT.search(core):
                at = a + raw.index(core)
                known = segment_features(core, before)
                if known[2]:  # a spelled-out address goes on as long as it can
                    if spelled >= 0:
                        del segments[spelled], features[spelled]
                    spelled = len(segments)
                segments.append((i, j, at, at + len(core)))
                features.append(known)
    return len(words), segments, np.array(features).reshape(len(segments), -1)


def regions(text: str) -> list[tuple[int, int]]:
    """Parts of a text in which segments can lie: hot words with their neighbours, in whole words."""
    found: list[tuple[int, int]] = []
    spelled_end = 0
    for m in HOT.finditer(text):
        spelled = m[0].isalpha()
        if m.start() < (spelled_end if spelled else found[-1][1] if found else 0):
            continue
        reach = 60 if spelled else 0  # a spelled-out sign has its words on both sides
        a = max(text.rfind(" ", 0, max(0, m.start() - reach)), text.rfind("\n", 0, max(0, m.start() - reach))) + 1
        stop = WORD.match(text, m.start()).end()
        if spelled:
            spelled_end = stop
        b = min(len(text), stop + reach)
        last = WORD.match(text, b)
        b = last.end() if last else b
        while found and a <= found[-1][1] + 2:
            before = found.pop()
            a, b = min(a, before[0]), max(b, before[1])
        found.append((a, b))
    return found


def best_segments(n: int, segments: list, scores: np.ndarray) -> list[tuple[int, int]]:
    """(segment, kind) on the best path over ``n`` words; words outside of segments score 0."""
    ending: dict[int, list[int]] = {}
    for k, (_, j, *_) in enumerate(segments):
        ending.setdefault(j, []).append(k)
    kind = scores.argmax(axis=1) if len(segments) else []
    best, last = [0.0] * (n + 1), [-1] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            score = best[segments[k][0]] + scores[k, kind[k]]
            if score > best[j]:
                best[j], last[j] = score, k
    path, j = [], n
    while j:
        if last[j] < 0:
            j -= 1
        else:
            path.append((last[j], int(kind[last[j]])))
            j = segments[last[j]][0]
    return path[::-1]


def made_up_sentences(n: int, seed: int = 11) -> Iterator[tuple[str, list[Span]]]:
    """Invented sentences with at most one piece of personal data, and numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("aeinorstlu", k=rng.randint(2, 8)))

    def account() -> str:
        body = digits(18)
        check = 98 - int(body + "131400") % 97  # D and E are 13 and 14
        whole = f"DE{check:02d}{body}"
        return " ".join(whole[i : i + 4] for i in range(0, 22, 4)) if rng.random() < 0.6 else whole

    def secret() -> str:
        return "".join(rng.choices(rng.choice(["0123456789abcdef", "ABCDEFGHabcdefgh0123456789_-"]), k=rng.randint(20, 40))) + "a1"

    private = {
        "secret": lambda: (rng.choice(['token = "', "api key: ", "password ", "secret=  ", 'key "']), secret()),
        "spelled_email": lambda: (rng.choice(["write to ", "", "mail "]), f"{word()} {rng.choice(['at', '(at)', '[at]'])} {word()} {rng.choice(['dot', '[dot]'])} com"),
        "local_phone": lambda: (rng.choice(["call ", "tel. ", "phone: ", "fax "]), rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(7)}"])),
        "iban": lambda: (rng.choice(["account ", "", "pay to "]), account()),
        "ssn": lambda: (rng.choice(["ssn ", "social security number ", "SSN: "]), f"{digits(3)}-{digits(2)}-{digits(4)}"),
    }
    public = [
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}", lambda: digits(rng.randint(1, 6)), lambda: f"{digits(1)}.{digits(2)}.{digits(1)}",
        lambda: f"{digits(2)} {digits(3)} {digits(3)}", lambda: f"pages {digits(2)}-{digits(3)}", lambda: f"commit {secret()}", lambda: f"{digits(3)} {digits(4)}",
        lambda: f"part {digits(3)}-{digits(2)}-{digits(4)}", lambda: f"the dot {word()}", lambda: digits(16), lambda: f"{digits(3)}.{digits(3)}.{digits(3)}.{digits(2)}",
        lambda: f"ratio {digits(3)} {digits(3)} {digits(4)}", lambda: f"order {digits(4)}-{digits(4)}", lambda: f"key {digits(2)}", lambda: f"call {digits(3)} times",
    ]
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(rng.randint(1, 5))) + " ", []
        if rng.random() < 0.6:
            kind = rng.choice(ADDED_KINDS)
            lead, value = private[kind]()
            spans.append((kind, len(text + lead), len(text + lead + value)))
            text += lead + value + rng.choice(['"', ".", "", ","]) + " "
        else:
            text += rng.choice(public)() + " "
        yield text + " ".join(word() for _ in range(rng.randint(1, 5))), spans


def train(sentences: int = 600, rounds: int = 80) -> np.ndarray:
    """Weights (kind, feature) that make the made-up spans likeliest, by gradient ascent."""
    examples = []
    for text, spans in made_up_sentences(sentences):
        for start, end in regions(text):
            n, segments, features = lattice(text, start, end)
            gold = np.zeros((len(segments), len(ADDED_KINDS)))
            for kind, a, b in spans:
                for k, segment in enumerate(segments):
                    gold[k, ADDED_KINDS.index(kind)] += segment[2:] == (a, b)
            examples.append((n, segments, features, gold))
    weights = np.zeros((len(ADDED_KINDS), examples[0][2].shape[1]))
    speed = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        slope = -0.05 * weights
        for n, segments, features, gold in examples:
            scores = np.exp(np.clip(features @ weights.T, -30, 30))
            total = scores.sum(axis=1).tolist()
            ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[s[0]] * t for s, t in zip(segments, total) if s[1] == j)
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1] + sum(behind[s[1]] * t for s, t in zip(segments, total) if s[0] == i)
            around = np.array([ahead[s[0]] * behind[s[1]] for s in segments]) / ahead[n]
            slope += (gold - scores * around[:, None]).T @ features
        speed += slope**2
        weights += slope / np.sqrt(speed)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans that the random field finds."""
    spans = []
    for start, end in regions(text):
        n, segments, features = lattice(text, start, end)
        if segments:
            spans += [(ADDED_KINDS[kind], *segments[k][2:]) for k, kind in best_segments(n, segments, features @ weights.T)]
    return spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and spans (kind, start, end, whether by pattern), in order.

    A span of the random field that overlaps a pattern's is left out.
    """
    weights = train()
    rank = {kind: i for i, kind in enumerate(BASE_KINDS + ADDED_KINDS)}

    def prepare():
        def find(texts: list[str]) -> dict[str, list]:
            rows = []
            for text in texts:
                base = pattern_spans(text)
                taken = sorted((a, b) for _, a, b in base)
                added, at = [], 0
                for span in field_spans(text, weights):
                    while at < len(taken) and taken[at][1] <= span[1]:
                        at += 1
                    if not any(a < span[2] and b > span[1] for a, b in taken[at : at + 4]):
                        added.append(span)
                spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (s[1], rank[s[0]]))
                rows.append([{"kind": k, "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans])
            return {"spans": rows}

        return find

    return map_texts(docs, text_col, [id_col], prepare, "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern AND s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE_KINDS]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(joined.format("filter(spans, s -> s.by_pattern)")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )
