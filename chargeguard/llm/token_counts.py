"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  Each node also has a failure link and the number of
pieces that are complete when the link is taken, so one walk over a word
counts its pieces without building them and never steps back.

Defined results: a null or empty text, or one of white space alone, has no
words and no tokens; a word that the vocabulary can't spell counts as one
unknown token; repeated rows are counted alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.session import table_path

ship_with_tasks(__name__)

WORD_END = "</w>"
#: Letters, one digit, or other signs; the split that the vocabulary was made for.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Counts of this many distinct chunks of text are remembered at a time.
REMEMBERED = 200_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceCounter:
    """Counts the pieces of a word's greedy longest-match split.

    ``continued`` marks the pieces that can't start a word, such as ``##``; if
    it is empty, every piece can stand anywhere.
    """

    def __init__(self, pieces: Iterable[str], continued: str = "", end: str = ""):
        self.end = "\0" if end else ""
        start: list[str] = []
        inner: list[str] = []
        for piece in pieces:
            if end and piece.endswith(end):
                piece = piece[: -len(end)] + self.end
            if continued and piece.startswith(continued):
                inner.append(piece[len(continued) :])
            else:
                start.append(piece)
        # Node 0 is where the rest of a word starts, node self.root where a word does.
        self.next: list[dict[str, int]] = [{}]
        whole = self._add(0, inner if continued else start)
        self.root = 0
        if continued:
            self.root = len(self.next)
            self.next.append({})
            whole |= self._add(self.root, start)
        self.link: list[int] = [-1] * len(self.next)
        self.done = [0] * len(self.next)
        nodes = [*dict.fromkeys([0, self.root])]
        for node in nodes:  # grows: breadth first
            for letter, child in self.next[node].items():
                if child in whole:
                    self.link[child], self.done[child] = 0, 1
                else:
                    to, done = self.link[node], self.done[node]
                    while to >= 0 and letter not in self.next[to]:
                        done += self.done[to]
                        to = self.link[to]
                    if to >= 0:
                        self.link[child], self.done[child] = self.next[to][letter], done
                nodes.append(child)

    def _add(self, root: int, pieces: list[str]) -> set[int]:
        ends = set()
        for piece in filter(None, pieces):
            node = root
            for letter in piece:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            ends.add(node)
        return ends

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1 if they can't spell it."""
        node, n = self.root, 0
        for letter in word + self.end:
            while letter not in self.next[node]:
                if self.link[node] < 0:
                    return 1
                n += self.done[node]
                node = self.link[node]
            node = self.next[node][letter]
        while node not in (0, self.root):
            if self.link[node] < 0:
                return 1
            n += self.done[node]
            node = self.link[node]
        return n


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: id, n_words, n_tokens, for a byte-level vocabulary file with word ends.

    ``vocabulary`` is read once, here; its pieces are broadcast, so their
    size is that of the file.
    """
    with open(vocabulary, encoding="utf-8") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(list(json.load(file)["model"]["vocab"]))

    def prepare():
        counter = PieceCounter(pieces.value, end=WORD_END)
        letters = byte_letters()
        words = regex.compile(WORDS)
        known: dict[str, tuple[int, int]] = {}

        def chunk(text: str) -> tuple[int, int]:
            if len(known) >= REMEMBERED:
                known.clear()
            found = words.findall(text.lower())
            spelled = (w.encode("utf-8", "replace").decode("latin-1").translate(letters) for w in found)
            known[text] = out = (len(found), sum(map(counter.count, spelled)))
            return out

        def count(texts: list[str]) -> dict[str, list]:
            n_words, n_tokens = [], []
            for text in texts:
                counts = [known.get(part) or chunk(part) for part in text.split()]  # no word has white space in it
                n_words.append(sum(c[0] for c in counts))
                n_tokens.append(sum(c[1] for c in counts))
            return {"n_words": n_words, "n_tokens": n_tokens}

        return count

    return map_texts(docs, text_col, [id_col], prepare, "n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
