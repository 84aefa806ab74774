"""Writers: Parquet and CSV tables, and the WoE encoding as one JSON object.

Paths are chosen by the caller; every writer overwrites.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeguard.operators.ranking import with_positions
from chargeguard.sources.transactions import csv_reader


def check_csv_path(path: str) -> None:
    if not path.rstrip("/").lower().endswith(".csv"):
        raise ValueError(f"unsupported file suffix for CSV output: {path!r}")


def write_csv_with_index(df: DataFrame, path: str, order_col: str = "txn_id") -> None:
    """CSV with a header whose first name is empty, then a leading 0-based row
    index in ``order_col`` order.  NULL (and an empty string, as in the
    delivered CSV files) is an empty field; fields holding a comma or quote
    are quoted, inner quotes doubled; doubles keep every digit."""
    check_csv_path(path)
    indexed = with_positions(df, [order_col], "_row_index")
    out = indexed.select(F.col("_row_index").alias(""), *[F.col(c) for c in df.columns])
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_with_index(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_csv_with_index`."""
    check_csv_path(path)
    full = T.StructType([T.StructField("row_index", T.LongType())] + list(schema.fields))
    return csv_reader(spark).option("header", "true").schema(full).csv(path)


def write_json_object(entries: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``entries`` as one JSON object ``{key: value, ...}`` to the file ``path``.

    Entries are written in key order as lines of one text file, streamed by
    a single writer task, so no task holds them all in memory.  The file then
    takes its place at once: a write that stops earlier leaves the old one."""
    spark = entries.sparkSession
    pair = F.to_json(F.create_map(F.col(key), F.col(value)))
    body = F.expr("substring(_kv, 2, length(_kv) - 2)")
    lines = entries.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), pair.alias("_kv")
    )
    first_key = lines.agg(F.min("_k")).first()[0]
    items = lines.select(
        F.lit(1).alias("_part"),
        F.col("_k"),
        F.when(F.col("_k") == F.lit(first_key), body).otherwise(F.concat(F.lit(","), body)).alias("value"),
    )
    edges = spark.createDataFrame([(0, None, "{"), (2, None, "}")], "_part int, _k string, value string")
    folder = f"{path}-{uuid.uuid4().hex[:12]}"
    items.unionByName(edges).repartition(1).sortWithinPartitions("_part", "_k").select("value").write.text(folder)
    _move_only_file(spark, folder, path)


def _move_only_file(spark: SparkSession, folder: str, path: str) -> None:
    """Move the one part file of ``folder`` to ``path``, in place of a file there, and remove the folder."""
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    fs = source.getFileSystem(conf)
    (part,) = [f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-")]
    rename = getattr(hadoop, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(part, fs.makeQualified(target), options)
    fs.delete(source, True)


def read_json_object(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse a file written by :func:`write_json_object` back into rows."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.DoubleType()))))
    return parsed.select(F.col("key").alias(key), F.col("value").alias(value))


