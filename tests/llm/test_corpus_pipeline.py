"""The pipeline on made-up documents, each of which has one reason to go or to stay."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import STAGES, run


def made_up_tables(spark, folder):
    """Invented words; an invented slur marks the toxic texts."""
    random.seed(12)
    word = lambda: "".join(random.choices(["an", "the", "or", "ing", "er", "st", "is", "ou"], k=random.randint(1, 3)))
    text = lambda n: [word() for _ in range(n)]
    item = text(40)
    docs, toxic = {}, []
    for i in range(200):
        words = text(random.randint(60, 150))
        if i % 5 == 0:
            words[::9] = ["grumblax"] * len(words[::9])
            toxic.append(i)
        docs[i] = " ".join(words)
    docs[1001] = docs[1].upper()
    docs[1002] = docs[2].replace(" ", "  ") + " end"
    docs[1003] = " ".join([*text(30), *item, *text(30)])
    rows = [(i, t, "en", "src", len(t)) for i, t in docs.items()] + [(1004, None, None, None, None), (None, "no id", None, None, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return set(toxic)


def test_stages_and_result(spark, tmp_path):
    toxic = made_up_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, ids = docs.columns, []
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {*range(200), 1001, 1002, 1003, 1004, None}
    assert everything - ids[0] == toxic
    assert ids[0] - ids[1] == {1}
    assert len(ids[1] - ids[2]) == 1 and ids[1] - ids[2] <= {2, 1002}
    assert ids[2] - ids[3] == {1003}
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[3]


def test_empty_documents(spark, tmp_path):
    made_up_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
