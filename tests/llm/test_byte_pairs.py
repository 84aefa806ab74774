"""Token ids against tiktoken with the same ranks, and round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from chargeguard.llm.byte_pairs import Encoder, decode, encode, newer_signs, read_ranks, sentencepiece_model
from chargeguard.llm.packing import SPLIT

SIGNS = ["a", "b", "the", "ing", " ", "  ", "\n", "\t\n", "\x00", "\x1c", "　", "​", "﻿", "9", "٣", "é", "é"]
SIGNS += ["漢字", "😀", "'s", "'", "!!", "<|endoftext|>", "<unk>", "▁", "\U000323b5", "՘"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    pieces = {piece: i for i, piece in enumerate(read_ranks(ranks))}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={})


def texts() -> list[str]:
    random.seed(7)
    out = ["".join(random.choices(SIGNS, k=random.randint(1, 80))) for _ in range(400)]
    return out + ["", " ", "word " * 30_000, "x" * 30_000, "漢" * 5_000, " " * 3_000 + "end", out[0]]


def test_ids_are_tiktokens_and_decode_to_the_text(spark, ranks, reference):
    rows = list(enumerate(texts())) + [(None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    tokens = docs.select("doc_id", encode(spark, ranks, F.col("text")).alias("ids"))
    got = {r.doc_id: (r.ids, bytes(r.back)) for r in tokens.withColumn("back", decode(spark, ranks, F.col("ids"))).collect()}
    assert got == {i: (reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows}
    assert tokens.limit(0).count() == 0


def test_null_ids_have_no_bytes(spark, ranks):
    ids = spark.createDataFrame([(None,), ([],), ([0, 1],)], "ids array<int>")
    assert [r[0] for r in ids.select(decode(spark, ranks, F.col("ids"))).collect()] == [None, b"", b'!"']


def test_a_million_spaces(ranks, reference):
    encoder = Encoder(sentencepiece_model(read_ranks(ranks)), newer_signs())
    found = memoryview(encoder.encode(" " * 1_000_000 + "end")).cast("i").tolist()
    assert reference.decode(found) == " " * 1_000_000 + "end"
    assert found[-1:] == reference.encode_ordinary(" end") and len(set(found[:-9])) == 1


def test_ranks_with_a_gap_are_refused(tmp_path):
    path = tmp_path / "gap.tiktoken"
    path.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gap"):
        read_ranks(str(path))
