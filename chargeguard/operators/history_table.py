"""A table of running history features that takes transactions in any order.

Each merge writes one version: the features of its new transactions, and
corrected ones for stored transactions that they precede.  A reader takes each
transaction from the newest version that has it.  Beside the features lies
what the last row of each card and of each card-merchant pair leaves behind,
so transactions that arrive in order are computed from that state alone.  Only
for cards with a late transaction are stored rows read again: those before it
give the state, those after it are corrected.

State is written for the cards and pairs of the merge, and as a whole every
``FULL_STATE_EVERY`` versions, so neither writing nor reading it grows with
the number of merges.  A version counts once it is complete; merging the same
version again replaces it, which makes a merge that was stopped repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeguard.operators.history import CARD, FEATURE_COLUMNS, MERCHANT, ORDER, STATE_COLUMNS, history_features, state_after
from chargeguard.operators.state import committed_versions
from chargeguard.session import materialize, scratch_dir
from chargeguard.sources.transactions import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

FULL_STATE_EVERY = 20

ROW_COLUMNS = TRANSACTION_COLUMNS + FEATURE_COLUMNS + STATE_COLUMNS
COUNT_TYPES = {
    "is_anormal_amount": T.IntegerType(),
    "times_using_same_merchant": T.LongType(),
    "num_transactions_by_cc": T.LongType(),
    "amount_n": T.LongType(),
}

SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [T.StructField(c, COUNT_TYPES.get(c, T.DoubleType())) for c in FEATURE_COLUMNS + STATE_COLUMNS]
    + [T.StructField("v", T.IntegerType())]
)


def _read(spark: SparkSession, folder: str, versions: list[int], schema: T.StructType = SCHEMA) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/v={v}" for v in versions])


def _read_rows(spark: SparkSession, table_dir: str, versions: list[int]) -> DataFrame:
    """Rows of these versions with ``corrects``, 1 for those that replace a row of an earlier one."""
    return _read(spark, f"{table_dir}/rows", versions, T.StructType([*SCHEMA.fields, T.StructField("corrects", T.IntegerType())]))


def read_history(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The newest row of each transaction, of all versions or of those ``before`` one."""
    versions = [v for v in committed_versions(spark, f"{table_dir}/rows") if before is None or v < before]
    rows = _read_rows(spark, table_dir, versions)
    # Corrections have folders of their own, so this reads no other rows.
    newer = rows.filter("corrects = 1").select(F.col(ORDER).alias("_txn"), F.col("v").alias("_v"))
    return rows.join(newer, (F.col(ORDER) == F.col("_txn")) & (F.col("_v") > F.col("v")), "left_anti").select(*ROW_COLUMNS)


def _last_rows(rows: DataFrame) -> DataFrame:
    """Rows that are the last of their card or of their pair, in the newest version.

    The last rows of pairs come from an aggregate, so that no task holds a whole card;
    only they are ranked to find the card's."""
    newest = F.max_by(F.struct(*rows.columns), F.struct(ORDER, "v")).alias("_last")
    pairs = rows.filter(F.col(CARD).isNotNull()).groupBy(CARD, MERCHANT).agg(newest).select("_last.*")
    by_card = Window.partitionBy(CARD).orderBy(F.col(ORDER).desc(), F.col("v").desc())
    ranked = pairs.withColumn("_c", F.row_number().over(by_card))
    return ranked.filter((F.col("_c") == 1) | F.col(MERCHANT).isNotNull()).drop("_c")


def _read_state(spark: SparkSession, table_dir: str, before: int) -> DataFrame:
    """Rows among which are the last ones of every card and pair before a version, with ``v``."""
    full = [v for v in committed_versions(spark, f"{table_dir}/full_state") if v < before]
    since = max(full, default=-1)
    changed = [v for v in committed_versions(spark, f"{table_dir}/state") if since < v < before]
    parts = _read(spark, f"{table_dir}/state", changed)
    return parts.unionByName(_read(spark, f"{table_dir}/full_state", [since])) if full else parts


def merge_transactions(new: DataFrame, table_dir: str, version: int, k: float = 2.0) -> DataFrame:
    """Merge transactions that no earlier version has; returns the rows of this version."""
    spark = new.sparkSession
    work = scratch_dir(spark, "history-merge")
    new = materialize(new.select(*TRANSACTION_COLUMNS).dropDuplicates([ORDER]), f"{work}/new")
    first = new.filter(F.col(CARD).isNotNull()).groupBy(CARD).agg(F.min(ORDER).alias("_first"))
    known = _read_state(spark, table_dir, version).join(first, CARD)
    known = materialize(_last_rows(known), f"{work}/known")
    late = known.filter(F.col(ORDER) > F.col("_first")).select(CARD, "_first").distinct()
    corrected = None
    if late.isEmpty():
        before = known
    else:
        stored = read_history(spark, table_dir, version).join(late, CARD)
        earlier = _last_rows(stored.filter(F.col(ORDER) < F.col("_first")).withColumn("v", F.lit(0)))
        before = known.join(late.select(CARD), CARD, "left_anti").unionByName(earlier.select(*known.columns))
        corrected = materialize(stored.filter(F.col(ORDER) > F.col("_first")).select(*TRANSACTION_COLUMNS), f"{work}/corrected")
        new = new.unionByName(corrected)
    rows = history_features(new, k, running_count=True, earlier=state_after(before.select(*ROW_COLUMNS)), with_state=True)
    if corrected is None:
        rows = rows.withColumn("corrects", F.lit(0))
    else:
        again = corrected.select(ORDER, F.lit(1).alias("corrects"))
        rows = rows.join(again, ORDER, "left").withColumn("corrects", F.coalesce("corrects", F.lit(0)))
    path = f"{table_dir}/rows/v={version}"
    rows.select(*ROW_COLUMNS, "corrects").write.mode("overwrite").partitionBy("corrects").parquet(path)
    written = _read_rows(spark, table_dir, [version])
    _write_state(_last_rows(written.select(*ROW_COLUMNS, "v")), table_dir, version)
    return written


def _write_state(last: DataFrame, table_dir: str, version: int) -> None:
    """Write the last rows of this version's cards and pairs, and now and then those of all."""
    if (version + 1) % FULL_STATE_EVERY == 0:
        everything = _read_state(last.sparkSession, table_dir, version).unionByName(last)
        _last_rows(everything).drop("v").write.mode("overwrite").parquet(f"{table_dir}/full_state/v={version}")
    last.drop("v").write.mode("overwrite").parquet(f"{table_dir}/state/v={version}")
