"""Exact de-duplication in two passes over a Bloom filter.

The first pass sets, in a blocked Bloom filter, the bits that more than one
row hits.  The second pass tests every row: a row with an unset bit has a text
that no other row has and passes straight through; only the others shuffle,
to be grouped by their digest.  False positives cost a little shuffling and
never change the result.

Everything is DataFrame expressions, so all rows stay in the JVM.

Defined results: a null text counts as empty; texts are equal when they are
identical after lower-casing A-Z; of equal texts the row with the largest id
stays (a null id is smaller than any other); of rows that repeat the id as
well, exactly one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.session import materialize, scratch_dir, table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits in one block of the filter: one bitmap of Spark's bitmap functions.
BLOCK_BITS = 32_768
BITS_PER_ROW = 16
#: A group with more than this share of the rows counts as hot; there can't be
#: more such groups than its inverse.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() does the same to pure ASCII, and much faster.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )
    return F.sha2(folded, 256)


def _block(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks))


def _bits(digest: Column) -> list[Column]:
    """Two bit positions within the block, from one more hash."""
    h = F.xxhash64(digest, F.lit("bit"))
    return [h.bitwiseAND(F.lit(BLOCK_BITS - 1)), F.shiftright(h, 20).bitwiseAND(F.lit(BLOCK_BITS - 1))]


def filter_blocks(rows: int, max_filter_mb: int) -> int:
    """Blocks for 16 bits a row, within ``max_filter_mb``."""
    most = max_filter_mb * 2**20 * 8 // BLOCK_BITS
    return max(1, min(most, math.ceil(rows * BITS_PER_ROW / BLOCK_BITS)))


def bloom_bits(digests: DataFrame, blocks: int, least_hits: int = 1) -> DataFrame:
    """First pass: (block, bitmap) of the bits that at least so many rows hit."""
    hits = digests.select(
        _block(F.col("digest"), blocks).alias("block"), F.explode(F.array(*_bits(F.col("digest")))).alias("bit")
    )
    return (
        hits.groupBy("block", "bit")
        .agg(F.count("*").alias("hits"))
        .where(F.col("hits") >= least_hits)
        .groupBy("block")
        .agg(F.expr("bitmap_construct_agg(bit)").alias("bitmap"))
    )


def flag_members(rows: DataFrame, bits: DataFrame, blocks: int) -> DataFrame:
    """Second pass: add ``member``, false only for digests that aren't in the filter.

    ``bits`` has at most ``blocks`` rows of 4 KB, so it is broadcast.
    """

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

    first, second = _bits(F.col("digest"))
    return (
        rows.withColumn("block", _block(F.col("digest"), blocks))
        .join(F.broadcast(bits), "block", "left")
        .withColumn("member", F.coalesce(is_set(first) & is_set(second), F.lit(False)))
        .drop("block", "bitmap")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 256
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Beyond 16 bits a row in ``max_filter_mb`` the filter lets more rows
    through to the grouping; the result stays the same.
    """
    folder = scratch_dir(docs.sparkSession, "exact-dedup")
    digests = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_digest(F.col(text_col)).alias("digest")
        ),
        f"{folder}/digests",
    )
    rows = digests.count()
    blocks = filter_blocks(rows, max_filter_mb)
    bits = materialize(bloom_bits(digests, blocks, 2), f"{folder}/bits")
    flagged = flag_members(digests, bits, blocks)
    single = flagged.where("not member").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    repeated = flagged.where("member").select("id", "row", "digest")
    groups = materialize(
        repeated.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")),
        f"{folder}/groups",
    )
    # A hot group's rows meet their group where they are; the others shuffle.
    is_hot = F.col("group_size") > F.lit(max(1, int(rows * HOT_SHARE)))
    hot = F.broadcast(groups.where(is_hot))
    joined = repeated.join(hot, "digest").unionByName(
        repeated.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~is_hot), "digest")
    )
    return single.unionByName(
        joined.select(
            "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest"
        )
    ).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_mb: int = 256
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows whose text occurs once never leave their partition.  Groups of equal
    texts are reduced to one row before they shuffle.
    """
    folder = scratch_dir(docs.sparkSession, "exact-dedup")
    digests = materialize(docs.select(text_digest(F.col(text_col)).alias("digest")), f"{folder}/digests")
    blocks = filter_blocks(digests.count(), max_filter_mb)
    bits = materialize(bloom_bits(digests, blocks, 2), f"{folder}/bits")
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text_digest(docs[text_col]).alias("digest"))
    flagged = flag_members(whole, bits, blocks)
    order = F.struct(F.col("doc").getField(id_col), F.xxhash64(F.col("doc")))
    stay = flagged.where("member").groupBy("digest").agg(F.max_by("doc", order).alias("doc"))
    return flagged.where("not member").select("doc").unionByName(stay.select("doc")).select("doc.*")


def documents_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents repeat another's text, and which copy stays."""
    return duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
