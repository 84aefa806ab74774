"""Piece counts against a greedy split that builds the pieces."""

from __future__ import annotations

import json
import os
import random

import regex
from hypothesis import given
from hypothesis import strategies as st

from chargeguard.llm.token_counts import WORDS, PieceCounter, byte_letters, count_tokens


def greedy(word: str, pieces: set[str], continued: str = "") -> int:
    n, at = 0, 0
    while at < len(word):
        prefix = continued if at else ""
        size = next((k for k in range(len(word) - at, 0, -1) if prefix + word[at : at + k] in pieces), 0)
        if not size:
            return 1
        n, at = n + 1, at + size
    return n


words = st.text("abc", min_size=0, max_size=12)


@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.lists(words, max_size=8))
def test_one_vocabulary(pieces, texts):
    counter = PieceCounter(pieces)
    assert [counter.count(t) for t in texts] == [greedy(t, pieces) for t in texts]


@given(st.sets(st.text("abc", min_size=1, max_size=4), max_size=9), st.sets(st.text("abc", min_size=1, max_size=4), max_size=9), words)
def test_pieces_that_only_continue_a_word(start, inner, text):
    pieces = start | {"##" + p for p in inner}
    assert PieceCounter(pieces, continued="##").count(text) == greedy(text, pieces, "##")


def test_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = {p.replace("</w>", "\0") for p in json.load(file)["model"]["vocab"]}
    random.seed(5)
    texts = ["".join(random.choices("theaingor ,.'s\n9É漢€", k=random.randint(1, 400))) for _ in range(50)]
    texts += ["", " \n", "word " * 30_000, "x" * 30_000, texts[0]]
    want = []
    for text in texts:
        found = regex.findall(WORDS, text.lower())
        spelled = [w.encode().decode("latin-1").translate(byte_letters()) + "\0" for w in found[:5000]]
        if len(text) < 10_000:
            want.append((len(found), sum(greedy(w, pieces) for w in spelled)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, path).collect()}
    short = [i for i, t in enumerate(texts) if len(t) < 10_000]
    assert [got[i] for i in short] == want and got[None] == (0, 0)
    assert got[52] == (30_000, 30_000)
    assert count_tokens(docs.limit(0), path).count() == 0
