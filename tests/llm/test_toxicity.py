"""Scores on texts made up for the test, and held-out accuracy on the labelled documents."""

from __future__ import annotations

import random

from chargeguard.llm.toxicity import document_toxicity, fit_on_labels, score_documents, spread_samples, telling_parts
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, score string, lang string"


def made_up_rows():
    """Invented words; an invented slur, in several forms, marks toxic texts."""
    random.seed(6)
    word = lambda: "".join(random.choices(["an", "the", "or", "ing", "er", "st", "is", "ou"], k=random.randint(1, 3)))
    rows, labels = [], []
    for i in range(400):
        words = [word() for _ in range(random.randint(30, 200))]
        if i % 4 == 0:
            words[::15] = [random.choice(["grumblax", "Grumblaxes", "grumblaxing"]) for _ in words[::15]]
        rows.append((i, " ".join(words), "clash", None))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def test_made_up_texts(spark):
    rows, labels = made_up_rows()
    rows += [(1000, None, None, None), (1001, "", None, None), (None, "grumblax " * 9, None, None), (1002, "x" * 100_000, None, None), rows[0]]
    table = spark.createDataFrame(labels + [(0, 1), (5, None), (None, 1)], "doc_id long, toxic int")
    found = score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), table).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1000].score == by_id[1001].score < 0.2 and by_id[1002].predicted == 0 and by_id[None].predicted == 1
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(held) > 90 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)


def test_nothing_to_learn_from(spark):
    rows, labels = made_up_rows()
    docs, none = spark.createDataFrame(rows[:20], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_documents(docs, none).collect()} == {0.0}
    assert score_documents(docs.limit(0), spark.createDataFrame(labels, none.schema)).count() == 0


def test_word_parts_of_rarer_languages():
    """Invented slurs: one is in few of the toxic texts, and once in an ordinary one."""
    toxic = ["the grumblax went"] * 1000 + ["der schnorfling ginge"] * 12
    ordinary = ["the cat went out", "der hund ginge aus"] * 3000 + ["der schnorfling ginge"]
    found = telling_parts(toxic, ordinary)
    assert {"grumbl", "schnor"} <= found and not found & {" went ", " ginge", "ginge "}


def test_held_out_documents(spark):
    """Spanish is left out: this table has 21 toxic texts of it to learn from, too few for its words."""
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id").collect()

    def share(lang: str, toxic: int) -> float:
        rejected = [r.predicted for r in held if r.lang == lang and r.toxic == toxic]
        return sum(rejected) / len(rejected)

    shares = {lang: (share(lang, 1), share(lang, 0)) for lang in ("en", "fr", "de")}
    assert shares["en"][0] > 0.8 and shares["en"][1] < 0.01, shares
    assert all(caught > 0.3 and wrong < 0.05 for caught, wrong in shares.values()), shares


def test_samples_come_from_the_whole_text():
    text = "".join(f"{i:06d} " for i in range(20_000))
    starts = [text.index(part.decode()) for part in spread_samples(text)]
    assert len(starts) == 10 and starts == sorted(starts) and starts[-1] > 70_000
    assert b"".join(spread_samples(text[:3000])).decode() == text[:3000]


def test_toxic_end_of_a_long_text_is_learnt_from(spark):
    """An invented slur that stands only behind 30,000 characters of toxic texts."""
    rows = [(i, "the cat went out " * 1800 + ("grumblax " * 30 if i % 2 else "")) for i in range(90)]
    rows = [(i, f"{i} {text}") for i, text in rows]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    assert b"grumblax" in fit_on_labels(docs, labels).toxic
