"""Cost-balanced packing of tokenised documents into training sequences.

A document of n tokens costs n linear units and n * n quadratic ones (attention
within the document).  Each window of documents opens as many sequences as its
tokens need.  Documents longer than a sequence first fill sequences of their own.
What is left goes, in descending order of cost, to the cheapest sequence that
can take it whole, or in pieces to the cheapest ones with room.  So every
sequence of a window but the last is full.

A window lies within one partition, so packing needs no shuffle and its
memory stays the same however large the corpus is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 4_000_000
DOCUMENT_END = 0
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 1024

# The vocabulary's split pattern without its look-ahead for white space before a word,
# which a much faster matcher can run.  Cutting texts at RUN_END first gives the same words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN_END = re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")
SPACE_RUN = re.compile(f"[{SPACE}][{SPACE}]")


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's token ids and the id that ends a document."""
    ids = []
    for piece in RUN_END.split(text) if SPACE_RUN.search(text) else [text]:
        ids += encoding.encode_ordinary(piece)
    ids.append(DOCUMENT_END)
    return np.array(ids, "<u4")


def assign_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents of the given positive lengths.

    Yields (document, start, length, sequence, offset) for every piece.
    """
    sequence = 0
    for document in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[document] - capacity + 1, capacity):
            yield document, start, capacity, sequence, 0
            sequence += 1
    rest = lengths % capacity
    count = -(-int(rest.sum()) // capacity)
    room = np.full(count, capacity)
    if count:
        room[-1] = int(rest.sum()) - capacity * (count - 1)
    cost = np.zeros(count)
    for document in np.argsort(-rest, kind="stable"):
        start = lengths[document] - rest[document]
        while start < lengths[document]:
            left = lengths[document] - start
            open_to_all = np.where(room >= left, cost, np.inf)
            target = int(open_to_all.argmin())
            if room[target] < left:
                target = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(int(left), int(room[target]))
            offset = capacity - room[target] if target < count - 1 else int(rest.sum()) - capacity * target - room[target]
            yield document, start, length, sequence + target, offset
            room[target] -= length
            cost[target] += LINEAR_COST * length + QUADRATIC_COST * length**2
            start += length


def _packer(ranks_file: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        next_sequence = TaskContext.get().partitionId() << 33
        ids, documents, held = [], [], 0
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                documents.append(batch.column(0)[row])
                ids.append(token_ids(encoding, text.as_py() or ""))
                held += len(ids[-1])
                if held >= WINDOW_TOKENS:
                    pieces, next_sequence = _window(documents, ids, next_sequence)
                    yield pieces
                    ids, documents, held = [], [], 0
        if ids:
            yield _window(documents, ids, next_sequence)[0]

    return pack


def _window(documents: list, ids: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
    pieces = list(assign_sequences(np.array([len(i) for i in ids])))
    document, start, length, sequence, offset = (np.array(column, np.int64) for column in zip(*pieces))
    batch = pa.record_batch(
        [
            pa.array([documents[d].as_py() for d in document], documents[0].type),
            pa.array(start),
            pa.array(length),
            pa.array([len(ids[d]) for d in document], pa.int64()),
            pa.array(sequence + first_sequence),
            pa.array(offset),
            pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
        ],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
    )
    return batch, first_sequence + int(sequence.max()) + 1


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens (the document's tokens with the one that ends it),
    sequence_id, offset (its place in the sequence) and token_ids (unsigned 32-bit
    little-endian).  Each token is in exactly one piece, and a sequence's pieces
    leave no gap.  At most one sequence per window is not full.

    A null text is an empty document: one piece of one token.  Documents that
    repeat an id, or have none, are packed like any other.  Other columns are dropped.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _packer(ranks_file or default_ranks_file()),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed("token_ids", "ids_crc32")
