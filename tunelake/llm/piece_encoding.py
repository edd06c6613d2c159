"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A text is normalised here, by the model's compiled character map, as the sentencepiece
library would: at each position the longest mapped prefix is replaced.  Every normalised
byte remembers the source byte where its prefix began.  The library then encodes the
normalised text, and the lengths of the pieces give their spans in the source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE_PIECE = "▁"  # how pieces write a space
BATCH_PIECES = 1_000_000  # returned at once
CONTINUED = 0x80  # the two high bits of a UTF-8 byte that continues a character


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """The replacements of a compiled character map.

    The map is a double-array trie over UTF-8 bytes, whose leaves hold offsets into a
    list of zero-terminated replacements.  Its first four bytes give the trie's size.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        units = np.frombuffer(compiled, "<u4", size // 4, 4 if size else 0)
        # the model takes its own mark for a space, whose bytes in the source are more than one
        self.replacements = {SPACE_PIECE: " "} | self._read(units, compiled[4 + size :])
        self.longest = max(map(len, self.replacements))
        inner = {c for source in self.replacements for c in source[1:]}
        single = {source for source in self.replacements if len(source) == 1}
        self.touched = re.compile("[" + "".join(map(re.escape, sorted(inner | single))) + "]+")

    def runs(self, text: str) -> Iterator[tuple[int, int]]:
        """The parts of a text that can hold mapped prefixes.

        A mapped prefix is one of the touched characters, or any character and touched ones behind it.
        """
        last = 0
        for run in self.touched.finditer(text):
            yield max(last, run.start() - 1), run.end()
            last = run.end()

    @staticmethod
    def _read(units: np.ndarray, texts: bytes) -> dict[str, str]:
        """All (source, replacement) pairs, found level by level from the trie's root."""
        found = {}
        if not len(units):
            return found
        nodes, sources = np.array([_child_base(units[:1], np.zeros(1, np.int64))[0]]), [b""]
        labels = np.arange(1, 256)
        while len(nodes):
            children = nodes[:, None] ^ labels
            inside = children < len(units)
            unit = units[np.where(inside, children, 0)]
            parent, column = np.nonzero(inside & ((unit & 0x800000FF) == labels))
            at, unit = children[parent, column], unit[parent, column]
            sources = [sources[p] + bytes([labels[c]]) for p, c in zip(parent.tolist(), column.tolist())]
            nodes = _child_base(unit, at)
            for leaf in np.flatnonzero(unit >> 8 & 1).tolist():
                start = int(units[nodes[leaf]]) & 0x7FFFFFFF
                found[sources[leaf].decode()] = texts[start : texts.index(0, start)].decode()
        return found

    def prefix(self, text: str, at: int, end: int) -> tuple[int, str]:
        """The length of the longest mapped prefix at a position and its replacement; else one character."""
        for length in range(min(self.longest, end - at), 0, -1):
            replacement = self.replacements.get(text[at : at + length])
            if replacement is not None:
                return length, replacement
        return 1, text[at]


def _child_base(unit: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the children of trie units lie, before the label is applied."""
    return at ^ ((unit.astype(np.int64) >> 10) << ((unit.astype(np.int64) & 0x200) >> 6))


class PieceEncoder:
    """Encodes texts with the pieces of a model file and finds the pieces' spans."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(_model_bytes(model_file))
        rules = model.normalizer_spec
        if rules.remove_extra_whitespaces or not rules.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that drop white space or mark it otherwise than before words are not supported")
        if any(piece.type == piece.USER_DEFINED for piece in model.pieces) or not model.trainer_spec.byte_fallback:
            raise ValueError("models with user-defined pieces or without byte pieces are not supported")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.prefix = " " if rules.add_dummy_prefix else ""
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        texts = [piece.piece.replace(SPACE_PIECE, " ") for piece in model.pieces]
        self.lengths = np.array([len(text.encode()) for text in texts], np.int32)
        self.lengths[[i for i, piece in enumerate(model.pieces) if piece.type == piece.BYTE]] = 1
        self.lengths[[i for i, piece in enumerate(model.pieces) if piece.type == piece.CONTROL]] = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, per byte of it and for its end, the source byte where its prefix began."""
        parts, origins, at, source = [], [], 0, 0

        def copy(part: str) -> None:
            nonlocal source
            raw = np.frombuffer(part.encode(), np.uint8)
            places = np.arange(source, source + len(raw), dtype=np.int32)
            if not part.isascii():
                places = np.maximum.accumulate(np.where(raw & 0xC0 == CONTINUED, 0, places))
            parts.append(part)
            origins.append(places)
            source += len(raw)

        def replace(part: str, replacement: str) -> None:
            nonlocal source
            parts.append(replacement)
            origins.append(np.full(len(replacement.encode()), source, np.int32))
            source += len(part.encode())

        if text and self.prefix:
            replace("", self.prefix)
        for start, end in self.characters.runs(text):
            copy(text[at:start])
            at = start
            while at < end:
                length, replacement = self.characters.prefix(text, at, end)
                replace(text[at : at + length], replacement)
                at += length
        copy(text[at:])
        return "".join(parts), np.concatenate([*origins, np.array([source], np.int32)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids with those that begin and end a text, and the source bounds of each piece."""
        normalised, origins = self.normalise(text)
        ids = self.model.encode(normalised, add_bos=True, add_eos=True, return_type="numpy")
        return ids, origins[np.concatenate([[0], np.cumsum(self.lengths[ids])])]


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as model:
        return model.read()


@lru_cache(maxsize=2)
def load_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def _encoded_rows(ids: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(bounds) for _, bounds in found)])
    bounds = np.concatenate([bounds for _, bounds in found])
    return pa.record_batch(
        [
            ids,
            pa.array([pieces.astype("<u4").tobytes() for pieces, _ in found], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bounds, pa.int32())),
        ],
        names=["doc_id", "token_ids", "piece_bounds"],
    )


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode the whole `text` of each row into pieces, with the ids that begin and end a text.

    Returns doc_id, token_ids (unsigned 32-bit little-endian) and piece_bounds: piece i
    comes from the UTF-8 bytes piece_bounds[i] to piece_bounds[i + 1] of the text.  The
    spans leave no gap.  Of a character that is encoded as several bytes, the last one
    has the character's span and the others are empty.

    A null or empty text has only the two outer ids.  Rows that repeat an id, or have
    none, are encoded like any other; further columns are dropped.
    """
    path = model_file or default_model_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            found, size, start = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                found.append(encoder.encode(text.as_py() or ""))
                size += len(found[-1][0])
                if size >= BATCH_PIECES or row == batch.num_rows:
                    yield _encoded_rows(batch.column(0)[start:row], found)
                    found, size, start = [], 0, row

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids binary, piece_bounds array<int>")


def decode_documents(rows: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add `decoded`, the text that each row's `token_ids` stand for; null ids give an empty text."""
    path = model_file or default_model_file()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = _load_processor(path)
        return ids.map(lambda packed: model.decode(np.frombuffer(packed or b"", "<u4").tolist()) or "")

    return rows.withColumn("decoded", decode("token_ids"))


@lru_cache(maxsize=2)
def _load_processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both and the bytes that the spans cover."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("piece_bounds", -1).cast("long").alias("covered_bytes"),
    )
