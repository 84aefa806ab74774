"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet where they share a seed, a run of a few
words.  For each such pair the longest runs of words that both hold are marked
again and again, without overlaps, by running Karp-Rabin matching.  The share
of the item's words that these tiles cover also finds passages whose sentences
were put in another order.

Words are compared in lower case and without punctuation.

Defined results: a null or empty text holds no item; an item with fewer words
than a seed is never found; each row of a repeated document gets its own
pairs; repeated items count as separate items; without items or documents the
result is empty.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.session import table_path

ship_with_tasks(__name__)

SEED_WORDS = 4
LEAST_COVERAGE = 0.6
#: Items are searched for in blocks of about this many characters.
BLOCK_CHARS = 20_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)

Tile = tuple[int, int, int]  # start in the item, start in the text, words


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` ids."""
    n = max(0, len(ids) - length + 1)
    hashes = np.zeros(n, "uint64")
    for i in range(length) if length <= 8 else ():
        hashes = hashes * BASE + ids[i : i + n].astype("uint64")
    if length > 8:  # by doubling
        half = length // 2
        power = np.uint64(pow(int(BASE), length - half, 2**64))
        hashes = window_hashes(ids, half)[:n] * power + window_hashes(ids, length - half)[half : half + n]
    return hashes


def free_windows(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows in which every word is free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[: max(0, len(taken) - length)])


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[Tile]:
    """Greedy string tiling: the longest common runs first, each word used once.

    Ids below 1 match nothing.
    """
    free_item, free_text = item > 0, text > 0
    found: list[Tile] = []
    length = max(least, len(item) // 2)
    while True:
        open_item, open_text = free_windows(free_item, length), free_windows(free_text, length)
        where = defaultdict(list)
        for at, h in zip(open_item.tolist(), window_hashes(item, length)[open_item].tolist()):
            where[h].append(at)
        in_text = window_hashes(text, length)[open_text]
        shared = np.isin(in_text, np.array(list(where), "uint64"))
        matches = []
        for b, h in zip(open_text[shared].tolist(), in_text[shared].tolist()):
            for a in where[h]:
                if a and b and free_item[a - 1] and free_text[b - 1] and item[a - 1] == text[b - 1]:
                    continue  # part of a match that starts earlier
                n = 0
                while a + n < len(item) and b + n < len(text) and free_item[a + n] and free_text[b + n] and item[a + n] == text[b + n]:
                    n += 1
                if n >= length:
                    matches.append((n, a, b))
        again = False
        for n, a, b in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if free_item[a : a + n].all() and free_text[b : b + n].all():
                free_item[a : a + n] = free_text[b : b + n] = False
                found.append((a, b, n))
            else:
                again = True  # what is left of it may still be a match
        if again:
            continue
        if length == least:
            return found
        length = max(least, length // 2)


class ItemIndex:
    """Benchmark items as word ids, with the places of every seed."""

    def __init__(self, items: Sequence[tuple[object, str]]):
        self.ids: dict[str, int] = {}
        self.items = [(key, self.encode(text, new=True)) for key, text in items]
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            for at, h in enumerate(window_hashes(words, SEED_WORDS).tolist()):
                self.seeds[h].append((i, at))
        self.known = np.array(sorted(self.seeds), "uint64")

    def encode(self, text: str, new: bool = False) -> np.ndarray:
        words = re.findall(r"\w+", text.lower())
        if new:
            for word in words:
                self.ids.setdefault(word, len(self.ids) + 1)
        get = self.ids.get
        return np.array([get(w, 0) for w in words], "int64")

    def find(self, text: str, least: float) -> Iterator[tuple[int, float, list[Tile]]]:
        """Items of which tiles cover at least the share ``least``."""
        words = self.encode(text)
        inside = words > 0
        n = len(words) - SEED_WORDS + 1
        if n < 1 or not len(self.known):
            return
        for i in range(1, SEED_WORDS):
            inside[:n] &= words[i : i + n] > 0
        at = np.flatnonzero(inside[:n])
        hashes = np.zeros(len(at), "uint64")
        for i in range(SEED_WORDS):
            hashes = hashes * BASE + words[at + i].astype("uint64")
        slot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[slot] == hashes
        covered: dict[int, int] = defaultdict(int)  # item: bits of the words that seeds cover
        seeds: dict[int, list[int]] = defaultdict(list)
        for b, h in zip(at[hit].tolist(), hashes[hit].tolist()):
            for i, a in self.seeds[h]:
                covered[i] |= ((1 << SEED_WORDS) - 1) << a
                seeds[i].append(b)
        for i, bits in covered.items():
            item = self.items[i][1]
            if bits.bit_count() < least * len(item):  # tiles can't cover more
                continue
            part = np.zeros(len(words), bool)  # tiles lie where seeds are
            for k in range(SEED_WORDS):
                part[np.array(seeds[i]) + k] = True
            places = np.flatnonzero(part)
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            near = np.insert(words[places], gaps, 0)
            origin = np.insert(places, gaps, -1)
            found = [(a, int(origin[b]), k) for a, b, k in tiles(item, near)]
            share = sum(k for *_, k in found) / len(item)
            if share >= least:
                yield i, share, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for key, text in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((key, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = LEAST_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document and item found in it: ids, coverage, and tiles in words.

    A benchmark larger than a block is searched for block by block, each in a
    pass over the documents.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    found = None
    for block in _blocks(benchmark, item_col, item_text_col):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def prepare(items=items):
            index = ItemIndex(items.value)

            def search(texts: list[str]) -> dict[str, list]:
                rows = [
                    [
                        {"item": index.items[i][0], "coverage": share, "tiles": [dict(zip(("item_at", "text_at", "words"), t)) for t in tiles_]}
                        for i, share, tiles_ in index.find(text, least)
                    ]
                    for text in texts
                ]
                return {"_found": rows}

            return search

        tile = "array<struct<item_at: int, text_at: int, words: int>>"
        part = map_texts(docs, text_col, [id_col], prepare, f"_found array<struct<item: {kind}, coverage: double, tiles: {tile}>>")
        part = part.select(id_col, F.explode("_found").alias("_found"))
        found = part if found is None else found.unionByName(part)
    return found.select(id_col, F.col("_found.item").alias(item_col), "_found.coverage", "_found.tiles")


def holds_benchmark(benchmark: DataFrame, text: Column, least: float = LEAST_COVERAGE, item_text_col: str = "text") -> Column:
    """Whether a text holds any item of the benchmark."""
    context = benchmark.sparkSession.sparkContext

    def search(block: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(block.value)
            for texts in batches:
                yield pd.Series([any(True for _ in index.find(t, least)) for t in texts], dtype=bool)

        return found(F.coalesce(text, F.lit("")))

    result = F.lit(False)
    for block in _blocks(benchmark, item_text_col, item_text_col):
        result = result | search(context.broadcast(block))
    return result


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).withColumn("tiles", F.size("tiles"))
