"""Byte-level BPE encoding and decoding through a sentencepiece model made from the vocabulary.

The model is written directly, not trained.  Each byte of a token becomes one
character, so the model merges bytes; a token's score is its negative rank, so the
merges come in the vocabulary's order; nothing is normalised.  Texts are first
split into words by the vocabulary's pattern, and each different word of a batch
is encoded once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tunelake.llm.packing import default_ranks_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANY_WORD = regex.compile(SPLIT_PATTERN)
# The same split for texts of printable ASCII and Latin letters only, where the standard
# module's classes mean the same characters and match twice as fast.
LATIN_WORD = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
NOT_LATIN = re.compile("[^\t\n\r\x20-\x7eÀ-ɏ]")
BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
BOUNDARY = chr(0x200)
REMEMBERED_WORDS = 500_000


@lru_cache(maxsize=2)
def load_vocabulary(ranks_file: str) -> list[bytes]:
    """The tokens of a rank file in order of their ids."""
    with open(ranks_file, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{ranks_file} leaves out or repeats ranks")
    return [token for _, token in ranked]


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHARACTER)


def serialised_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the vocabulary's ids, and a boundary piece."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=as_characters(token), score=-rank)
    unknown = model.pieces.add(piece="<unk>", score=0)
    unknown.type = unknown.UNKNOWN
    boundary = model.pieces.add(piece=BOUNDARY, score=0)
    boundary.type = boundary.USER_DEFINED
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def split_words(text: str) -> list[str]:
    return (ANY_WORD if NOT_LATIN.search(text) else LATIN_WORD).findall(text)


class Encoder:
    """Encodes texts and remembers the ids of recent words, as packed 32-bit integers."""

    def __init__(self, ranks_file: str):
        vocabulary = load_vocabulary(ranks_file)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(vocabulary))
        self.boundary = self.model.piece_to_id(BOUNDARY)
        # a word that is itself a token needs no merges
        self.tokens = {token: np.uint32(rank).tobytes() for rank, token in enumerate(vocabulary)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = split_words(text)
        new = set(words).difference(self.known)
        if new:
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))

    def forget(self) -> None:
        """Keep memory bounded; call between texts."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()

    def _learn(self, words: list[str]) -> None:
        """Encode the words in one call, kept apart by a piece that never merges."""
        raw = [word.encode("utf-8") for word in words]
        ids = np.array(self.model.encode(BOUNDARY.join(map(as_characters, raw))), np.uint32)
        ends = [*np.flatnonzero(ids == self.boundary).tolist(), len(ids)]
        packed, start = ids.tobytes(), 0
        for word, token, end in zip(words, raw, ends):
            self.known[word] = self.tokens.get(token) or packed[4 * start : 4 * end]
            start = end + 1


@lru_cache(maxsize=2)
def load_encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def _replace_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace each row's `text` by `token_ids`, an array of ints.

    Texts are encoded whole; strings that look like special tokens are ordinary
    text.  A null or empty text has no tokens.  All rows and other columns stay;
    an existing column `token_ids` is replaced.
    """
    path = ranks_file or default_ranks_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            packed = []
            for text in batch.column("token_ids"):
                packed.append(encoder.encode(text.as_py() or ""))
                encoder.forget()
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield _replace_column(batch, "token_ids", lists)

    source = docs.drop("token_ids").withColumnRenamed("text", "token_ids")
    types = ", ".join(
        f"`{f.name}` {'array<int>' if f.name == 'token_ids' else f.dataType.simpleString()}" for f in source.schema
    )
    return source.mapInArrow(encode, types)


def decode_tokens(rows: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add `decoded`, the UTF-8 bytes that each row's `token_ids` stand for.

    A null array gives no bytes; an id outside the vocabulary is an error.
    """
    path = ranks_file or default_ranks_file()

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(path)
        return ids.map(lambda row: b"" if row is None else b"".join(map(vocabulary.__getitem__, row.tolist())))

    return rows.withColumn("decoded", decode("token_ids"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
