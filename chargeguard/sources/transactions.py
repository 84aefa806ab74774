"""Transaction table scan with a declared schema.

Every job starts here: the table is read as Parquet or CSV according to the
path's lower-cased suffix, checked against the declared schema, and a NaN
amount becomes NULL so that comparisons such as ``Amount > limit`` never see
a NaN (in Spark ``NaN > x`` is true).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("credit_card_number", T.LongType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("Class", T.IntegerType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

SUPPORTED_SUFFIXES = (".parquet", ".csv")


class SchemaMismatch(ValueError):
    """A declared column is missing or has another type."""


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def table_format(path: str) -> str:
    """'parquet' or 'csv' from the lower-cased suffix; anything else raises."""
    lower = path.rstrip("/").lower()
    for suffix in SUPPORTED_SUFFIXES:
        if lower.endswith(suffix):
            return suffix[1:]
    raise ValueError(f"unsupported file suffix: {path!r}; expected .parquet or .csv")


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Fail unless every declared column exists with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"missing column {field.name!r}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet or CSV table and check it against ``schema``.

    CSV is read with the declared schema (no inference) and a header row; a
    leading unnamed column, the row index our CSV sink writes, is ignored.
    """
    fmt = table_format(path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(df, schema)
        return df.select(*[F.col(f.name) for f in schema.fields])
    header = csv_reader(spark).option("header", "false").csv(path).limit(1).collect()
    names = list(header[0]) if header else []
    fields = [
        T.StructField(name if name else "_row_index", T.StringType())
        for name in names
    ]
    raw = csv_reader(spark).option("header", "true").schema(T.StructType(fields)).csv(path)
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_reader(spark: SparkSession):
    """CSV options shared by every reader: fields quoted with ``"`` and inner
    quotes doubled, an empty field NULL, surrounding spaces kept."""
    return (
        spark.read.option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows of a transaction table, replays included, NaN amounts NULL."""
    df = read_table(spark, path, TRANSACTION_SCHEMA)
    return normalise_transactions(df)


def normalise_transactions(df: DataFrame) -> DataFrame:
    return df.withColumn("Amount", nan_to_null("Amount"))
