"""Packing documents into token sequences by linear grouping.

Only the number of pieces of each length matters for a plan, and there are no
more lengths than tokens in a sequence.  So the plan is made from that small
histogram, whatever the number of documents: long pieces are put in groups of
equal size and rounded up to the longest of their group; the few sizes left
make a linear programme over configurations, solved by column generation;
real lengths take the rounded places; short pieces and the rest go where they
fit best.  The plan says which ranks of each length go to which sequences, and
Spark deals it out to the pieces.

Defined results: a null or empty text is its end token alone; repeated rows are
packed once each; equal lengths are interchangeable; an empty table gives an
empty result; other columns are ignored by ``pack`` and never clash.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections import deque
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.llm.token_counts import byte_letters
from chargeguard.session import materialize, scratch_dir, table_path

ship_with_tasks(__name__)

CAPACITY = 2048
END_ID = 0
#: Pieces longer than a share of a sequence are grouped, the others fill gaps.
#: The plan with the fewest sequences wins: rounding up pays off for few lengths,
#: while many short pieces fill the gaps better by themselves.
LONG_SHARES = (1 / 2, 2 / 5, 1 / 5)
GROUPS = 32
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space longer than this overflows the tokenizer's pattern matcher.
LONG_SPACE = 100_000

#: (length, first rank, pieces, first sequence, pieces side by side in one sequence, offset)
Run = tuple[int, int, int, int, int, int]


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the worth is greatest within ``capacity``."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        value = np.where(fits, worth + best[np.maximum(room - sizes, 0)], -1.0)
        pick = int(value.argmax())
        if value[pick] > best[room - 1] + 1e-12:
            best[room], taken[room] = value[pick], pick
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return counts


def configurations(sizes: Sequence[int], needed: Sequence[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of the given sizes and how many sequences to fill with each.

    The linear programme's optimum, rounded down, so a few pieces stay over.
    """
    sizes, needed = np.asarray(sizes), np.asarray(needed, float)
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(20 * len(sizes)):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(axis=0)
        column = _best_configuration(sizes, worth, capacity)
        if worth @ column <= 1 + 1e-7:
            break
        amounts, change = inverse @ needed, inverse @ column
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.linalg.solve(basis, needed)
    return [(basis[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(amounts) if n >= 1 - 1e-6]


class _Plan:
    """Sequences by free room, and the runs of pieces placed in them."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.placed: dict[int, int] = {}
        self.rooms: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)

    def keep_open(self, room: int, first: int, n: int) -> None:
        if n and room:
            if room not in self.open:
                bisect.insort(self.rooms, room)
            self.open.setdefault(room, []).append((first, n))

    def place(self, length: int, n: int, first: int, side_by_side: int, offset: int) -> None:
        rank = self.placed.get(length, 0)
        self.placed[length] = rank + n
        self.runs.append((length, rank, n, first, side_by_side, offset))

    def best_fit(self, length: int, n: int) -> None:
        """Put ``n`` pieces where they leave the least room, else in new sequences."""
        while n:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-n // (self.capacity // length))
                self.keep_open(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self.rooms[at]
            first, there = self.open[room].pop()
            if not self.open[room]:
                del self.open[room], self.rooms[at]
            each = room // length
            full = min(there, n // each)
            if full:
                self.place(length, full * each, first, each, self.capacity - room)
                self.keep_open(room - each * length, first, full)
                n -= full * each
            if n and full < there:  # fewer than fill one more sequence
                self.place(length, n, first + full, n, self.capacity - room)
                self.keep_open(room - n * length, first + full, 1)
                full, n = full + 1, 0
            self.keep_open(room, first + full, there - full)


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> tuple[list[Run], int]:
    """Runs that place all pieces, from the number of pieces of each length, and the number of sequences."""
    plans = [group_and_fit(lengths, capacity, groups, share) for share in LONG_SHARES]
    return min(plans, key=lambda plan: plan[1])


def group_and_fit(lengths: dict[int, int], capacity: int, groups: int, long_share: float) -> tuple[list[Run], int]:
    """One plan, with pieces longer than ``long_share`` of a sequence grouped."""
    plan = _Plan(capacity)
    left = {length: n for length, n in sorted(lengths.items(), reverse=True) if n}
    long = [(length, n) for length, n in left.items() if capacity * long_share < length < capacity]
    total = sum(n for _, n in long)
    queues: list[deque] = []  # of a group: [length, pieces], the longest first
    seen = 0
    for length, n in long:
        while n:
            group = seen * groups // total
            if group >= len(queues):
                queues.extend(deque() for _ in range(group + 1 - len(queues)))
            part = min(n, max(1, -(-(group + 1) * total // groups) - seen))
            queues[group].append([length, part])
            seen, n = seen + part, n - part
    merged: dict[int, deque] = {}  # groups that round up to the same length are one
    for queue in filter(None, queues):
        merged.setdefault(queue[0][0], deque()).extend(queue)
    if merged:
        sizes, queues = list(merged), list(merged.values())
        needed = [sum(n for _, n in q) for q in queues]
        for counts, sequences in configurations(sizes, needed, capacity):
            slots = [queues[i] for i, n in enumerate(counts) for _ in range(n)]
            while sequences and all(slots):
                # As many sequences as the next length of every place lasts.
                uses = {id(q): sum(q is s for s in slots) for q in slots}
                same = min([sequences, *(q[0][1] // uses[id(q)] for q in slots)])
                offset, n = 0, max(same, 1)
                taken = []
                for queue in slots:
                    if not queue:
                        break
                    taken.append(queue[0][0])
                    queue[0][1] -= n
                    left[taken[-1]] -= n
                    if not queue[0][1]:
                        queue.popleft()
                for length in taken:
                    plan.place(length, n, plan.sequences, 1, offset)
                    offset += length
                plan.keep_open(capacity - offset, plan.sequences, n)
                plan.sequences += n
                sequences -= n
    for length, n in left.items():
        plan.best_fit(length, n)
    return plan.runs, plan.sequences


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Per piece of a document: id, piece, start, length, ids_crc32.

    Longer documents are cut so that all pieces but the first are full.  The
    tokenizer file is read here and broadcast.  Its added tokens, such as end
    markers, are one id each wherever a text holds them.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content.get("added_tokens") or []}
    vocabulary = docs.sparkSession.sparkContext.broadcast(content["model"]["vocab"])

    def prepare():
        import regex
        import tiktoken

        byte = {letter: b for b, letter in byte_letters().items()}
        ranks = {
            bytes(byte[c] for c in piece): i for piece, i in vocabulary.value.items() if all(c in byte for c in piece)
        }
        own = set(added.values())
        ranks = {b: i for b, i in ranks.items() if i not in own}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        long_space = regex.compile(rf"\s{{{LONG_SPACE},}}")

        @cache
        def spaces() -> tiktoken.Encoding:
            return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> list[int]:
            ids, at = [], 0
            for run in long_space.finditer(text):
                # The last sign of white space belongs to the text after it, unless an added token follows.
                end = run.end() - (run.end() < len(text) and not text.startswith(tuple(added), run.end()))
                ids += encoding.encode(text[at : run.start()], allowed_special="all")
                ids += spaces().encode_ordinary(text[run.start() : end])
                at = end
            return ids + encoding.encode(text[at:], allowed_special="all")

        def pieces(texts: list[str]) -> dict[str, list]:
            n_ids, crcs = [], []
            for text in texts:
                ids = np.append(np.array(encode(text), "<u4"), np.uint32(END_ID))
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                n_ids.append(len(ids))
                crcs.append([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])])
            return {"n_ids": n_ids, "crcs": crcs}

        return pieces

    counted = map_texts(docs, text_col, [id_col], prepare, "n_ids long, crcs array<long>")
    first = F.coalesce(F.nullif(F.col("n_ids") % capacity, F.lit(0)), F.lit(capacity))
    return counted.select(id_col, "n_ids", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        id_col,
        "piece",
        F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
        F.when(F.col("piece") == 0, first).otherwise(capacity).cast("long").alias("length"),
        "ids_crc32",
    )


def assign_places(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` of 1 to ``capacity``.

    Ranks within a length are counted by partition and then moved up by what
    earlier partitions hold, so no task sees all pieces of a common length.
    """
    folder = scratch_dir(pieces.sparkSession, "packing")
    rows = materialize(
        pieces.select(F.struct(*pieces.columns).alias("row"), F.col("length").cast("long").alias("_length"), F.spark_partition_id().alias("_part")),
        f"{folder}/pieces",
    )
    counts = materialize(rows.groupBy("_length", "_part").agg(F.count("*").alias("_n")), f"{folder}/counts")
    lengths = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    runs, _ = plan_sequences(lengths, capacity)
    span = 1 << 44  # above any rank
    table = np.array(sorted(runs), "int64").reshape(-1, 6)
    keys = table[:, 0] * span + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(keys, length.to_numpy() * span + rank.to_numpy(), side="right") - 1]
        within = rank.to_numpy() - run[:, 1]
        return pd.DataFrame(
            {"sequence_id": run[:, 3] + within // run[:, 4], "offset": run[:, 5] + within % run[:, 4] * run[:, 0]}
        )

    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within: Column = F.row_number().over(Window.partitionBy("_length", "_part").orderBy("_part")) - 1
    ranked = rows.withColumn("_rank", within).join(starts, ["_length", "_part"])
    placed = ranked.select("row", place("_length", F.col("_rank") + F.col("_before")).alias("place"))
    return placed.select("row.*", "place.sequence_id", "place.offset")


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Each document's pieces with the sequence and the place in it that they take."""
    return assign_places(tokenize_pieces(docs, tokenizer, id_col, text_col, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few 2048-token sequences as the plan finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
