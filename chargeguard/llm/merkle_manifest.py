"""A manifest of digests that proves which rows a table holds.

Each row is a leaf.  The leaves of a group, by id, form a tree in which every
run of consecutive nodes is hashed into one node; the groups' roots form one
more tree.  Inner nodes are stored as records from a digest to its children,
several levels to a page, and a page is found by the digest of its top.  To
prove leaves, requests descend from the root by the digits of their ranks and
collect the children that they pass by; requests below the same node travel as
one until they part.  Read from the leaf up, what was collected rebuilds the root.

Defined results: null values count as ``-`` and differ from empty ones; a null
group comes first and is a group of its own; rows with equal ids are ordered
by their digests, so equal rows each have a leaf; a group of one row has that
row's digest as its root; an empty table has no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.session import materialize, scratch_dir

ship_with_tasks(__name__)

#: Children of a node.
RUN = 2
#: Levels of nodes in a page, which then has up to RUN ** LEVELS nodes below it.
LEVELS = 8

STEPS = "array<struct<place int, others array<string>>>"
PAGE = "struct<digest string, levels int, children map<string, array<string>>>"
FOUND = f"array<struct<digit int, digest string, path {STEPS}>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and itself, or ``-`` if null."""
    fields = (v.cast("string") for v in values)
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def up(digest: Column, step: Column) -> Column:
        before, others = step["place"], step["others"]
        after = F.slice(others, before + 1, F.size(others))
        return F.sha2(F.concat(F.array_join(F.slice(others, 1, before), ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, up)


def ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``rank`` within the group and the group's ``size`` to rows of (group, id, leaf, ...).

    Rows are sorted over all partitions; what a group has in earlier partitions
    is added to a row's place in its own.
    """
    order = ["group", "id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    rows = materialize(rows, f"{folder}/sorted")
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "group",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    return rows.join(parts, ["group", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def page_of(digests: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Hash the nodes of one page up to its top; ``size`` is what their level holds in all."""
    for batch, sizes in digests:
        pages = []
        for nodes, size in zip(batch.to_pylist(), sizes.to_pylist()):
            levels, children = 0, {}
            while size > 1 and levels < LEVELS:
                runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
                nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
                children |= zip(nodes, runs)
                levels, size = levels + 1, -(-size // RUN)
            pages.append({"digest": nodes[0], "levels": levels, "children": list(children.items())})
        yield pa.array(pages, PAGE_TYPE)


def descend(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Follow the digits of ranks from a page's top to the nodes below it."""
    for batch, asked in pages:
        found = []
        for page, digits in zip(batch.to_pylist(), asked.to_pylist()):
            children, out = dict(page["children"]), []
            for digit in digits:
                digest, path = page["digest"], []
                for level in reversed(range(page["levels"])):
                    run, place = children[digest], digit // RUN**level % RUN
                    path.append({"place": place, "others": run[:place] + run[place + 1 :]})
                    digest = run[place]
                out.append({"digit": digit, "digest": digest, "path": path})
            found.append(out)
        yield pa.array(found, FOUND_TYPE)


_STEPS_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))
PAGE_TYPE = pa.struct([("digest", pa.string()), ("levels", pa.int32()), ("children", pa.map_(pa.string(), pa.list_(pa.string())))])
FOUND_TYPE = pa.list_(pa.struct([("digit", pa.int32()), ("digest", pa.string()), ("path", _STEPS_TYPE)]))


def store_pages(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Store the trees above (group, rank, size, leaf); return their pages, lowest first, and (group, depth, root)."""
    span = RUN**LEVELS
    stored, roots = [], None
    nodes = nodes.select("group", "rank", "size", F.col("leaf").alias("digest"))
    while True:
        runs = nodes.groupBy("group", F.expr(f"rank div {span}").alias("rank")).agg(
            F.first("size").alias("size"), F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda n: n["digest"]).alias("nodes")
        )
        level = materialize(runs.select("group", "rank", "size", F.arrow_udf(page_of, PAGE)("nodes", "size").alias("page")), f"{folder}/{len(stored)}")
        stored.append(level)
        tops = level.select("group", "rank", F.expr(f"(size + {span - 1}) div {span}").alias("size"), "page.digest")
        done = tops.where("size = 1").select("group", F.lit(len(stored)).alias("depth"), F.col("digest").alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.where("size > 1")
        if nodes.isEmpty():
            return stored, roots


def find_leaves(stored: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """(wish, digest, path, root) of the requests (group, rank, wish), with the path from the very top down.

    ``tops`` has each group's (group, depth, root, path), with the path from
    the very top to its root.  No row holds more than one page of requests.
    """
    span = RUN**LEVELS
    asked = [requests]
    for _ in stored[1:]:
        asked.append(asked[-1].select("group", F.expr(f"rank div {span}").alias("rank")).distinct())
    at = None
    for depth in range(len(stored), 0, -1):
        start = tops.where(F.col("depth") == depth)
        start = start.select("group", F.lit(0).cast("long").alias("rank"), F.col("root").alias("digest"), "path", "root")
        at = start if at is None else at.unionByName(start)
        ask = F.struct((F.col("rank") % span).cast("int").alias("digit"), *(["wish"] if depth == 1 else []))
        asks = asked[depth - 1].groupBy("group", F.expr(f"rank div {span}").alias("rank")).agg(F.collect_list(ask).alias("asks"))
        pages = stored[depth - 1].select("page", F.col("page.digest").alias("digest")).dropDuplicates(["digest"])
        below = at.join(asks, ["group", "rank"]).join(pages, "digest")
        found = below.select("group", "rank", "path", "root", F.arrays_zip("asks", F.arrow_udf(descend, FOUND)("page", F.col("asks.digit")).alias("found")).alias("each"))
        each = found.select("group", "rank", "path", "root", F.explode("each").alias("one"))
        below = [F.col("one.found.digest").alias("digest"), F.concat("path", "one.found.path").alias("path"), "root"]
        if depth > 1:
            at = each.select("group", (F.col("rank") * span + F.col("one.found.digit")).alias("rank"), *below)
    return each.select("one.asks.wish", *below)


def prove(leaves: DataFrame) -> DataFrame:
    """The rows (group, id, leaf, ...) with ``subroot``, the group's root, ``root`` and ``proof``.

    A proof has, for each level from the leaf up, the node's place in its run
    and the run's other nodes.
    """
    folder = scratch_dir(leaves.sparkSession, "manifest")
    leaves = materialize(leaves, f"{folder}/leaves")
    # Null comes first and stays apart from the empty string.
    keyed = leaves.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group"), "id", "leaf", F.struct(*leaves.columns).alias("wish"))
    rows = ranked(keyed, f"{folder}/rows")
    stored, groups = store_pages(rows, f"{folder}/pages")
    tops = ranked(groups.select(F.lit("").alias("group"), F.col("group").alias("id"), F.col("root").alias("leaf"), F.struct("group", "depth").alias("wish")), f"{folder}/groups")
    above, root = store_pages(tops, f"{folder}/above")
    start = root.withColumn("path", F.array().cast(STEPS))
    groups = find_leaves(above, start, tops).select("wish.group", "wish.depth", F.col("digest").alias("root"), "path", F.col("root").alias("whole"))
    whole = root.first()
    found = find_leaves(stored, groups, rows)
    return found.select(
        "wish.*", F.col("root").alias("subroot"), F.lit(whole and whole["root"]).alias("root"), F.reverse("path").alias("proof")
    )


def check_rows(
    docs: DataFrame, now: dict[str, Column], columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """Whether each row, with the values it has now, is still the one in the manifest of ``docs``.

    ``columns`` are covered by the digests; ``now`` has the present values of
    those that may have changed.
    """
    leaf = row_digest(*[F.col(c) for c in columns])
    same = F.lit(True)
    for column, value in now.items():
        same = same & F.col(column).eqNullSafe(value)
    present = F.when(~same, row_digest(*[now.get(c, F.col(c)) for c in columns]))
    leaves = docs.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), leaf.alias("leaf"), present.alias("present"))
    proven = prove(leaves).withColumn("folded_root", fold(F.coalesce("present", "leaf"), F.col("proof")))
    return proven.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
