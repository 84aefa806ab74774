"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack it.

Each stage takes the session, the documents that the stages before it kept and
the folder of tables, and works on all of them.  All stages but the last
return rows of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.llm.decontamination import holds_benchmark
from chargeguard.llm.exact_dedup import drop_duplicates
from chargeguard.llm.jaccard_join import keep_one_of_each
from chargeguard.llm.packing import pack
from chargeguard.llm.toxicity import REJECT_AT, fit_on_labels, toxicity_score
from chargeguard.session import materialize, scratch_dir, table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity_score(model, F.col("text")) < REJECT_AT)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(~holds_benchmark(spark.read.parquet(table_path(data_dir, "benchmark")), F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in token sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet before the next."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
