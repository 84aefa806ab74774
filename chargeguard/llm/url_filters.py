"""URL filters: all glob rules matched at once by a bit-parallel automaton.

Every rule and glob becomes a row of states in one Shift-And automaton whose
state sets are packed into 64-bit words.  A step over one character moves the
states of every pattern together, for a whole batch of URLs.

Glob syntax, over ``.host/path`` (host in lower case, no query or fragment):
``*`` stands for any characters but ``/`` and ``**`` for any at all.

Defined results: a null URL, or one without ``://``, has an empty host and
path and falls to the default verdict; repeated rows are judged alike; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.session import table_path

ship_with_tasks(__name__)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Verdicts by host and path start; the longest rule that fits wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

#: Hosts that no rule names are blocked if they look like one of these.
BLOCKED_HOSTS = [
    "*casino**",
    "*.adult-**",
    "*.adult.**",
    "*porn**",
    "*.free-bets**",
    "*.bets.**",
    "*-pills.**",
    "*.pills.**",
    "*.spam-**",
    "*-spam.**",
    "*.ads-**",
    "*.ads.**",
    "*.adserver.**",
    "*.doubleclick.**",
]


class GlobAutomaton:
    """Shift-And masks of many globs, simulated over many strings together."""

    def __init__(self, globs: Sequence[str]):
        starts, ends, accept, loops = [], [], [], []
        for glob in globs:
            # State 0 of a pattern is its start; a wildcard loops on the state before it.
            starts.append(len(accept))
            accept.append(None)
            loops.append("")
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    stars = 2 if data[i + 1 : i + 2] == b"*" else 1
                    loops[-1] = "any" if stars == 2 or loops[-1] == "any" else "host"
                    i += stars
                else:
                    accept.append(data[i])
                    loops.append("")
                    i += 1
            ends.append(len(accept) - 1)
        words = max(1, -(-len(accept) // 64))
        self.step = np.zeros((256, words), "uint64")
        self.loop = np.zeros((256, words), "uint64")
        self.start = np.zeros(words, "uint64")
        for state, (byte, loop) in enumerate(zip(accept, loops)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is not None:
                self.step[byte, word] |= bit
            if loop:
                self.loop[:, word] |= bit
            if loop == "host":
                self.loop[ord("/"), word] &= ~bit
        for state in starts:
            self.start[state // 64] |= np.uint64(1 << state % 64)
        self.ends = np.array(ends, "int64")

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A row of booleans for each text: which globs match all of it."""
        data = [t.encode() for t in texts]
        length = np.array([len(d) for d in data], "int64")
        chars = np.frombuffer(b"".join(data), "uint8")
        order = np.argsort(-length, kind="stable")  # texts still running come first
        begin = (np.cumsum(length) - length)[order]
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        states = np.repeat(self.start[None, :], len(data), axis=0)
        one, top = np.uint64(1), np.uint64(63)
        for at, n in enumerate(running):
            now, char = states[:n], chars[begin[:n] + at]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            states[:n] = (moved & self.step[char]) | (now & self.loop[char])
        hit = (states[:, self.ends // 64] >> (self.ends % 64).astype("uint64")) & one
        out = np.empty((len(data), len(self.ends)), bool)
        out[order] = hit.astype(bool)
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    blocked: Sequence[str] = BLOCKED_HOSTS,
    default: str = "allow",
) -> DataFrame:
    """Add host, path, rule and verdict to each row.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's.  The longest fitting rule gives the verdict;
    without one, a fitting ``blocked`` glob blocks, and else ``default`` holds.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    automaton = GlobAutomaton([f"*.{rule}**" for _, rule in ranked] + list(blocked))
    verdicts = np.array([v for v, _ in ranked] + ["block"] * len(blocked) + [default], object)
    names = np.array([r for _, r in ranked] + [None] * (len(blocked) + 1), object)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            hits = automaton.match(("." + urls).tolist())
            first = np.where(hits.any(axis=1), hits.argmax(axis=1), hits.shape[1])
            yield pd.DataFrame({"rule": names[first], "verdict": verdicts[first]})

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    judged = split.withColumn("judged", judge(F.concat("host", "path")))
    return judged.select(*kept, "host", "path", "judged.rule", "judged.verdict")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).drop("url")
