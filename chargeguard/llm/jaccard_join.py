"""Size-aware similarity join of documents on their word shingles.

Two sets can only be similar if they share some of their rarest shingles.
Small (light) sets enumerate the pairs of these and meet where a pair is
equal; large (heavy) ones are found by scanning the inverted lists of single
shingles.  The boundary between them is where the estimated cost is least;
sets near it take part in both.

Groups of copies don't grow into all their pairs.  Equal sets count once.  In
each list everything is compared with one hub first; only sets that are not
yet in the hub's component are then compared with the rest of the list, where
sizes and positions still allow a link.  So no link between components is lost.

Defined results: a null or empty text, or one of white space, has an empty set
and is linked with nothing; a text with fewer words than a shingle has its
whole sequence as one; every row of a repeated document is reported; sets are
told apart by a 64-bit digest; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.llm.components import components
from chargeguard.llm.exact_dedup import bloom_bits, filter_blocks, flag_members
from chargeguard.llm.shingles import BASE, shingle_sets
from chargeguard.session import materialize, scratch_dir, table_path

ship_with_tasks(__name__)

#: Shingles known to be frequent, most frequent first; others count as rare.
#: This only orders shingles, so it affects speed and never the result.
FREQUENT = 500_000
FREQUENT_FROM = 16
COUNTED_TOGETHER = 5_000_000
#: The boundary between light and heavy sets is chosen by the lists of one shingle in so many.
#: Sets with more rare shingles than ``MOST_PAIRED`` are always heavy.  Both affect speed only.
MEASURED = 32
MOST_PAIRED = 64
#: A sketch holds, for each of 512 parts of the hash range, whether the set has an odd number of shingles there.
SKETCH_WORDS = 8


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when 100 * intersection >= percent * union.

    ``percent`` is over 50, so different sets that are similar share at least two shingles.
    """

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many of its rarest shingles a set of ``size`` shares one of with any similar set."""
        return size - -(-self.percent * size // 100) + 1

    def may_link(self, a: str, b: str) -> Column:
        """Whether sizes, and the places of the first common shingle, allow a link."""
        shared = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
        return (100 + self.percent) * shared >= self.percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))

    def sketches_allow(self, a: str, b: str) -> Column:
        """Whether the sketches leave room for a link: sets differ in at least as many shingles as sketches in bits."""
        differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
        return (100 + self.percent) * differ <= (100 - self.percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))

    def fine_sketches_allow(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs (a, b) for which sketches that grow with their sets leave room for a link."""
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"n_{side}"), F.col("fine").alias(f"fine_{side}")), side)
        # Sizes of similar sets differ by less than a factor of 2, so one sketch is at most twice as long; its halves are put together.
        fold = "CASE WHEN size({0}) > size({1}) THEN transform(slice({0}, 1, size({1})), (x, i) -> x ^ {0}[i + size({1})]) ELSE {0} END"
        halves = ", ".join(fold.format(*sides) for sides in (("fine_a", "fine_b"), ("fine_b", "fine_a")))
        differ = F.expr(f"aggregate(zip_with({halves}, (x, y) -> bit_count(x ^ y)), 0, (total, n) -> total + n)")
        return pairs.where((100 + self.percent) * differ <= (100 - self.percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def parities(items: np.ndarray) -> np.ndarray:
    """Like a sketch, with 2 to 4 parts for each shingle."""
    parts = max(64, 1 << (2 * len(items) - 1).bit_length()) if len(items) else 64
    odd = np.bincount((items & np.uint64(parts - 1)).astype("int64"), minlength=parts) & 1
    return np.packbits(odd.astype("uint8")).view("int64")


def recurring(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than two sets hold, and how many do; empties the list.

    Sorts in place, since the sets take much of a worker's memory."""
    items = np.concatenate(sets)
    sets.clear()
    items.sort()
    found, n = np.unique(items[2:][items[2:] == items[:-2]], return_counts=True)
    return found, n + 2


def frequent_shingles(docs: DataFrame, text_col: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and about how many texts hold each.

    A task reports shingles that recur among its distinct texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts_seen: set[int] = set()
        sets: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            found, n = recurring(sets)
            return pd.DataFrame({"shingle": found.view("int64"), "n": n})

        for batch in batches:
            texts = [t for t in batch["text"] if t and hash(t) not in texts_seen]
            texts_seen.update(map(hash, texts))
            for items in shingle_sets(texts, words):
                sets.append(items)
            if sum(map(len, sets)) > COUNTED_TOGETHER:
                yield counted()
        if sets:
            yield counted()

    top = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_FROM)
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT)
        .toPandas()
    )
    found = top["shingle"].to_numpy("int64").view("uint64")
    order = np.argsort(found)
    return found[order], top["n"].to_numpy("int64")[order]


def set_digest(items: np.ndarray) -> int | None:
    """64 bits that tell sets apart; none for the empty set."""
    if not len(items):
        return None
    mixed = items * (items | np.uint64(1)) + (items >> np.uint64(29))
    return int((mixed.sum(dtype="uint64") * np.uint64(BASE) ^ np.uint64(len(items))).view("int64"))


def whole_sets(docs: DataFrame, text_col: str, rule: Similarity, wanted: DataFrame) -> DataFrame:
    """(set_id, items) of the ``wanted`` sets.

    Sets are larger than texts, so they are made again rather than kept; a
    Bloom filter lets through those that are wanted, and few others.
    """

    def prepare():
        def describe(texts: list[str]) -> dict[str, list]:
            sets = list(shingle_sets(texts, rule.words))
            return {"digest": [set_digest(s) for s in sets], "items": [s.view("int64") for s in sets]}

        return describe

    sets = map_texts(docs, text_col, [], prepare, "digest long, items array<long>").where("digest IS NOT NULL")
    blocks = filter_blocks(wanted.count(), 256)
    near = flag_members(sets, bloom_bits(wanted.select(F.col("set_id").alias("digest")), blocks), blocks).where("member")
    return near.select(F.col("digest").alias("set_id"), "items").dropDuplicates(["set_id"])


def shingle_table(docs: DataFrame, id_col: str, text_col: str, rule: Similarity) -> DataFrame:
    """Per row: id, set_id, size, the set's rarest shingles in order, and a sketch of all."""
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_shingles(docs, text_col, rule.words))

    def prepare():
        known, counts = frequent.value

        def describe(texts: list[str]) -> dict[str, list]:
            out: dict[str, list] = {c: [] for c in ("set_id", "size", "rarest", "sketch", "fine")}
            for items in shingle_sets(texts, rule.words):
                n = np.ones(len(items), "int64")
                if len(known):
                    slot = np.minimum(np.searchsorted(known, items), len(known) - 1)
                    n = np.where(known[slot] == items, counts[slot], n)
                # One more than the prefix, for the pairs of light sets.
                keep = np.lexsort((items, n))[: rule.prefix(len(items)) + 1] if len(items) else []
                out["set_id"].append(set_digest(items))
                out["size"].append(len(items))
                odd = np.bincount((items >> np.uint64(55)).astype("int64"), minlength=64 * SKETCH_WORDS) & 1
                out["sketch"].append(np.packbits(odd.astype("uint8")).view("int64"))
                out["fine"].append(parities(items))
                out["rarest"].append(items[keep].view("int64") if len(items) else [])
            return out

        return describe

    return map_texts(docs, text_col, [id_col], prepare, "set_id long, size int, rarest array<long>, sketch array<long>, fine array<long>")


def choose_boundary(sets: DataFrame, rule: Similarity) -> int:
    """The size up to which pairs of shingles cost less than single ones.

    An entry costs as much as its list is long.  This is measured both ways
    for the lists of one shingle in ``MEASURED``.  Shingles that come together
    in near copies make pairs dear; frequent ones that come alone make them cheap.
    """
    first = f"filter(transform(rarest, (x, i) -> struct(x, i)), e -> pmod(e.x, {MEASURED}) = 0)"
    both = "concat(array(struct(false AS paired, e.x AS key)), transform(slice(rarest, e.i + 2, size(rarest)), y -> struct(true AS paired, xxhash64(e.x, y) AS key)))"
    chosen = sets.where(F.size("rarest") <= MOST_PAIRED).select("size", "rarest", F.explode(F.expr(first)).alias("e"))
    entries = chosen.select("size", F.explode(F.expr(both)).alias("entry")).groupBy("entry.paired", "entry.key", "size").agg(F.count("*").alias("n"))
    length = F.sum("n").over(Window.partitionBy("paired", "key"))
    costs = entries.withColumn("cost", F.col("n") * length).groupBy("size").agg(F.sum(F.when(F.col("paired"), F.col("cost")).otherwise(-F.col("cost"))).alias("more"))
    best, boundary, more = 0, 0, 0
    for row in costs.orderBy("size").collect():  # at most one row a size
        more += row["more"]
        if more < best:
            best, boundary = more, row["size"]
    return boundary


def list_entries(sets: DataFrame, rule: Similarity, boundary: int) -> DataFrame:
    """(key, set_id, size, place): pairs of light sets and single shingles of heavy ones."""
    single = "transform(slice(rarest, 1, prefix), (x, i) -> struct(x AS key, i AS place))"
    pairs = "flatten(transform(rarest, (x, i) -> transform(slice(rarest, i + 2, size(rarest)), y -> struct(xxhash64(x, y) AS key, 0 AS place))))"
    sized = sets.withColumn("prefix", F.expr(f"size - cast(ceil({rule.percent} * size / 100) AS int) + 1"))
    light, heavy = sized.where(F.col("size") * rule.percent <= boundary * 100), sized.where(F.col("size") > boundary)
    entries = [part.select("set_id", "size", F.explode(F.expr(keys)).alias("entry")) for part, keys in ((light, pairs), (heavy, single))]
    return entries[0].unionByName(entries[1]).select("entry.key", "set_id", "size", "entry.place")


def verified(pairs: DataFrame, docs: DataFrame, text_col: str, rule: Similarity, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = materialize(whole_sets(docs, text_col, rule, wanted), f"{folder}-sets")
    a, b = (sets.select(F.col("set_id").alias(c), F.col("items").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .where((100 + rule.percent) * shared >= rule.percent * (F.size("of_a") + F.size("of_b")))
        .select("a", "b")
    )


def similar_sets(sets: DataFrame, docs: DataFrame, text_col: str, rule: Similarity, folder: str) -> DataFrame:
    """(node, component) of all distinct sets of ``docs`` that have a link."""
    boundary = choose_boundary(sets, rule)
    entries = list_entries(sets, rule, boundary)
    # Only lists with several sets matter.  A Bloom filter of their keys keeps the other entries, which are most, from shuffling whole.
    keys = materialize(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), f"{folder}/keys")
    blocks = filter_blocks(keys.count(), 256)
    in_lists = flag_members(entries.withColumn("digest", F.col("key")), bloom_bits(keys.select(F.col("key").alias("digest")), blocks), blocks)
    in_lists = materialize(in_lists.where("member").drop("member", "digest"), f"{folder}/entries")
    # The hub is the set with the fewest rarer shingles.
    hubs = in_lists.groupBy("key").agg(F.min(F.struct("place", "set_id", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(in_lists.join(hubs.drop("n"), "key"), f"{folder}/lists")
    ordered = (F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    # A similar pair passes at its first common shingle.
    pairs = shared.alias("m").where((F.col("m.set_id") != F.col("hub.set_id")) & rule.may_link("m", "hub")).select(F.col("set_id").alias("x"), F.col("hub.set_id").alias("y"))
    sketches = sets.select("set_id", "size", "sketch")
    pairs = pairs.select(*ordered).distinct().join(sketches.withColumnRenamed("set_id", "a").alias("p"), "a")
    pairs = pairs.join(sketches.withColumnRenamed("set_id", "b").alias("q"), "b").where(rule.sketches_allow("p", "q")).select("a", "b")
    pairs = materialize(rule.fine_sketches_allow(pairs, sets), f"{folder}/hub-pairs")
    links = materialize(verified(pairs, docs, text_col, rule, f"{folder}/hub"), f"{folder}/hub-links")
    known = materialize(components(links), f"{folder}/hub-components")
    # What is left: pairs in one list of which at least one isn't in the hub's component.
    of_hub = known.select(F.col("node").alias("hub_id"), F.col("component").alias("hub_component"))
    labelled = (
        shared.select("key", "set_id", "size", "place", F.col("hub.set_id").alias("hub_id"))
        .join(known.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
        .join(of_hub, "hub_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub_id"))
        .drop("hub_component")
        .join(sets.select("set_id", "sketch"), "set_id")
    )
    labelled = materialize(labelled, f"{folder}/labelled")
    apart = labelled.where("apart AND set_id <> hub_id").alias("p")
    rest = labelled.where("set_id <> hub_id").alias("q")
    open_pairs = apart.join(rest, (F.col("p.key") == F.col("q.key")) & (F.col("p.component") != F.col("q.component")) & rule.may_link("p", "q") & rule.sketches_allow("p", "q"))
    open_pairs = open_pairs.select(F.col("p.set_id").alias("x"), F.col("q.set_id").alias("y")).select(*ordered).distinct()
    open_pairs = open_pairs.join(pairs, ["a", "b"], "left_anti")
    open_pairs = materialize(rule.fine_sketches_allow(open_pairs, sets), f"{folder}/open-pairs")
    if open_pairs.isEmpty():
        return known
    more = materialize(verified(open_pairs, docs, text_col, rule, f"{folder}/open"), f"{folder}/more-links")
    return components(links.unionByName(more))


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_shingles, component_id (the smallest id that links lead to)."""
    folder = scratch_dir(docs.sparkSession, "jaccard-join")
    rows = materialize(shingle_table(docs, id_col, text_col, rule), f"{folder}/sets")
    groups = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(id_col).alias("least_id"), F.count("*").alias("n"))
    once = rows.where("set_id IS NOT NULL").dropDuplicates(["set_id"])
    distinct = materialize(once.select("set_id", "size", "rarest", "sketch", "fine"), f"{folder}/distinct")
    nodes = similar_sets(distinct, docs, text_col, rule, folder)
    named = groups.join(nodes.select(F.col("node").alias("set_id"), "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_id", "component_id")
    return rows.select(id_col, "size", "set_id").join(by_set, "set_id", "left").select(
        id_col, F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", id_col).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, of each group of near duplicates only one.

    Rows are told apart by id and text, so a repeated id does no harm; rows
    that repeat both are left to exact de-duplication.  Only rows that may
    have to go are shuffled.
    """
    row_id = F.xxhash64(F.col(id_col), F.col(text_col))
    groups = near_duplicates(docs.select(row_id.alias("digest"), F.col(text_col).alias("text")), rule, "digest", "text")
    going = materialize(
        groups.where("component_id <> digest").select("digest").distinct(), f"{scratch_dir(docs.sparkSession, 'near-duplicates')}/going"
    )
    blocks = filter_blocks(2 * going.count(), 256)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row_id.alias("digest"))
    flagged = flag_members(whole, bloom_bits(going, blocks), blocks)
    stay = flagged.where("member").join(going, "digest", "left_anti")
    return flagged.where("not member").select("doc").unionByName(stay.select("doc")).select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), Similarity(words=4, percent=85))
