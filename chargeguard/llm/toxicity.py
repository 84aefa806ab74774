"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the
segments that toxic text holds far more often.  Each window of a text
is compressed with the ordinary dictionary and with both; the bytes that the
toxic one saves are large only where the window resembles toxic text.  The
shares of windows that save at least 1 to 5 bytes, weighed by a logistic
calibration on labelled texts kept from the dictionaries, give the score.

Defined results: a null or empty text has no window that saves anything and
gets the low score of such texts; equal texts get equal scores; without
labelled texts of both kinds every score is 0; empty tables give empty results.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.session import table_path

ship_with_tasks(__name__)

#: Labelled rows of each class that the model is fitted on.
TRAINING_ROWS = 3000
#: Characters of a sample for the ordinary dictionary, and samples of one text at most.
SAMPLE_CHARS = 400
TEXT_SAMPLES = 10
ORDINARY_BYTES = 220_000
TOXIC_BYTES = 2_048
#: Windows end at the first space after this many bytes, or at four times as many.
WINDOW_BYTES = 60
SAVED = np.arange(1, 6)
#: Letters of a word part; it tells toxic texts if this many have it, and this many times as often as ordinary ones.
GRAM = 6
LEAST_TEXTS = 8
TIMES_AS_OFTEN = 25
REJECT_AT = 0.7


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray  # the last one is the intercept

    def scorer(self) -> Callable[[Sequence[str]], np.ndarray]:
        """A function from texts to scores, for one process."""
        if not self.toxic:
            return lambda texts: np.zeros(len(texts))
        measure = savings(self.ordinary, self.toxic)
        return lambda texts: 1 / (1 + np.exp(-(np.array([[*measure(t), 1.0] for t in texts]).reshape(-1, 6) @ self.weights)))


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary, or the samples themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def spread_samples(text: str) -> list[bytes]:
    """Samples from all over a text, picked by hash if it has too many."""
    parts = [text[i : i + SAMPLE_CHARS].encode("utf-8", "replace") for i in range(0, len(text), SAMPLE_CHARS)]
    picked = sorted(range(len(parts)), key=lambda i: (zlib.crc32(parts[i]), i))[:TEXT_SAMPLES]
    return [parts[i] for i in sorted(picked)]


def savings(ordinary: bytes, toxic: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its shares of windows by bytes that the toxic dictionary saves."""
    params = zstandard.ZstdCompressionParameters(
        window_log=19, hash_log=19, chain_log=19, search_log=4, min_match=5, strategy=zstandard.STRATEGY_DFAST,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )

    def compressor(content: bytes):
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=params).compress

    plain, both = compressor(ordinary), compressor(ordinary + toxic)

    def measure(text: str) -> np.ndarray:
        data, at, saved = text.lower().encode("utf-8", "replace"), 0, []
        while at < len(data):
            end = data.find(b" ", at + WINDOW_BYTES, at + 4 * WINDOW_BYTES)
            window = data[at : end if end > 0 else at + 4 * WINDOW_BYTES]
            saved.append(len(plain(window)) - len(both(window)))
            at += len(window)
        return (np.array(saved or [0])[:, None] >= SAVED).mean(axis=0)

    return measure


def _grams(word: str) -> set[str]:
    return {word[i : i + GRAM] for i in range(len(word) - GRAM + 1)}


def _gram_counts(texts: Sequence[str]) -> tuple[Counter[str], int]:
    """How many words hold each part, and the number of all words."""
    counts: Counter[str] = Counter()
    words = Counter(w for text in texts for w in text.split())
    for word, n in words.items():
        for gram in _grams(f" {word} "):
            counts[gram] += n
    return counts, max(1, words.total())


def telling_parts(toxic: Sequence[str], ordinary: Sequence[str]) -> set[str]:
    """Word parts that toxic texts hold far more often than ordinary ones.

    Neither a few uses in ordinary texts nor a small share of the toxic ones
    rules a word part out, so those of rarer languages count as well.
    """
    (in_toxic, toxic_words), (in_ordinary, ordinary_words) = _gram_counts(toxic), _gram_counts(ordinary)
    texts_with = Counter(g for text in toxic for g in set().union(*(_grams(f" {w} ") for w in set(text.split()))))
    return {
        g
        for g, n in in_toxic.items()
        if texts_with[g] >= LEAST_TEXTS and n * ordinary_words >= TIMES_AS_OFTEN * (in_ordinary[g] + 1) * toxic_words
    }


def toxic_segments(toxic: Sequence[str], recurring: set[str]) -> list[bytes]:
    """The segments of toxic texts that telling parts cover: a sample for each eight of a text."""
    samples = []
    for text in toxic:
        segments = []
        for word in text.split():
            word = f" {word} "
            hits = [i for i in range(len(word) - GRAM + 1) if word[i : i + GRAM] in recurring]
            if hits:
                segments.append(word[hits[0] : hits[-1] + GRAM])
        samples += ["".join(segments[i : i + 8]).encode("utf-8", "replace") for i in range(0, len(segments), 8)]
    return samples


def fit(toxic: Sequence[str], ordinary: Sequence[str], toxic_share: float = 0.25) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the others."""
    toxic, ordinary = ([t.lower() for t in dict.fromkeys(texts)] for texts in (toxic, ordinary))
    of_toxic, of_ordinary = toxic[: -(-len(toxic) * 2 // 3)], ordinary[: -(-len(ordinary) * 2 // 3)]
    telling = telling_parts(of_toxic, of_ordinary)
    segments = toxic_segments(of_toxic, telling)
    held_out = [(t, 1) for t in toxic[len(of_toxic) :]] + [(t, 0) for t in ordinary[len(of_ordinary) :]]
    if not segments or len({y for _, y in held_out}) < 2:
        return ToxicityModel(b"", b"", np.zeros(6))
    # The ordinary dictionary would hide telling words that ordinary texts use now and then.
    plain = (" ".join(w for w in text.split() if telling.isdisjoint(_grams(f" {w} "))) for text in of_ordinary)
    parts = [part for text in plain for part in spread_samples(text)]
    model = ToxicityModel(train_dictionary(parts, ORDINARY_BYTES), train_dictionary(segments, TOXIC_BYTES), np.zeros(6))
    measure = savings(model.ordinary, model.toxic)
    x = np.array([[*measure(t), 1.0] for t, _ in held_out])
    y = np.array([label for _, label in held_out], float)
    # As if this share of all texts were toxic: more than usual, so as to miss fewer.
    weight = np.where(y == 1, toxic_share / y.sum(), (1 - toxic_share) / (len(y) - y.sum())) * len(y)
    penalty = np.diag([1e-3] * 5 + [1e-6])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty @ model.weights
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights - step * min(1, 20 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return model


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents of each class, picked by hash, outside the held-out third."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [one.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for label in (0, 1)]
    texts = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("text", "toxic", F.xxhash64("doc_id").alias("order"))
    )
    found = sorted(texts.collect(), key=lambda r: (r["order"], r["text"]))
    return fit(*([r["text"] for r in found if r["toxic"] == label] for label in (1, 0)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(scorer(texts.tolist()), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted."""
    model = fit_on_labels(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model fitted on the labelled ones."""
    return score_documents(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
