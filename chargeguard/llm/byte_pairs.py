"""Byte-level BPE: texts to token ids and back.

The ranks of a vocabulary become a sentencepiece BPE model as they are: each
piece is spelled with one letter per byte and scored by its negative rank, so
that the merge of lowest rank wins, and texts aren't normalised.  That model
encodes the pre-tokens, each distinct one once as long as it is remembered.
Decoding spells the pieces in bytes again.

Defined results: a null or empty text has no ids; null ids have no bytes; the
bytes are always those of the text in UTF-8, whatever signs it holds; an id
that isn't in the vocabulary is an error.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import AT_ONCE
from chargeguard.llm.packing import SPLIT
from chargeguard.llm.token_counts import byte_letters
from chargeguard.session import table_path

ship_with_tasks(__name__)

#: Letters of distinct pre-tokens whose ids are remembered at a time.
REMEMBERED = 5_000_000
#: Stands for signs that the splitter mustn't take for letters or digits.
SYMBOL = "¤"


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a .tiktoken file, by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return [ranks[i] for i in range(len(ranks))]


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the pieces' ranks."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    letters = byte_letters()
    model = ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(letters), score=-rank)
    # The format wants an unknown piece; nothing is ever encoded as it.
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache
def newer_signs() -> frozenset[str]:
    """Signs that are letters or digits here but not yet for tiktoken's splitter.

    The two know different versions of Unicode.
    """
    import tiktoken

    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("signs", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single, special_tokens={})
    return frozenset(regex.findall(r"[\p{L}\p{N}]", signs)).difference(bytes(known.encode_ordinary(signs)).decode())


class Encoder:
    """Encodes texts with a serialised model."""

    def __init__(self, model: bytes, newer: frozenset[str] = frozenset()):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT)
        self.letters = byte_letters()
        self.newer = newer
        self.known: dict[str, bytes] = {}
        self.held = 0

    def pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or self.newer.isdisjoint(text):
            return self.split.findall(text)
        plain = text.translate({ord(sign): SYMBOL for sign in self.newer.intersection(text)})
        return [text[slice(*match.span())] for match in self.split.finditer(plain)]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        words = self.pre_tokens(text)
        fresh = set(words).difference(self.known)
        if fresh:
            if self.held > REMEMBERED:
                self.known.clear()
                self.held, fresh = 0, set(words)
            for word in fresh:
                ids = self.model.encode(word.encode().decode("latin-1").translate(self.letters))
                self.known[word] = array("i", ids).tobytes()
                self.held += len(word)
        return b"".join(map(self.known.__getitem__, words))


def encode(spark: SparkSession, ranks: str, text: Column) -> Column:
    """The token ids of a text, an array of integers.

    ``ranks`` is a .tiktoken file, read here; its model is broadcast, so the
    size is that of the file.
    """
    model = spark.sparkContext.broadcast((sentencepiece_model(read_ranks(ranks)), newer_signs()))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*model.value)
        for texts in batches:
            found = []
            for at in range(0, len(texts), AT_ONCE):
                found += [encoder.encode(t or "") for t in texts.slice(at, AT_ONCE).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "i4")))

    return ids(text)


def decode(spark: SparkSession, ranks: str, ids: Column) -> Column:
    """The bytes that an array of token ids stands for."""
    pieces = spark.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("binary")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(pieces.value, pa.binary())
        for lists in batches:
            out = []
            for one in lists:
                whole = table.take(one.values) if one.is_valid else None
                # The pieces lie one after another in the array's last buffer.
                out.append(None if whole is None else whole.buffers()[2].to_pybytes() if len(whole) else b"")
            yield pa.array(out, pa.binary())

    return spelled(ids)


def documents_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokens = docs.select("doc_id", encode(spark, ranks, F.col("text")).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )
