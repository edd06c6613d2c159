"""Collocations: phrases whose words occur together more often than apart.

Phrases are mined in three steps, so that no step holds more than it needs:

1. The corpus is dealt into a few shards.  A phrase with `support` occurrences has at
   least `support / shards` of them in one shard.  Each shard counts all its phrases, as
   hashes that are spread over tasks by value, and keeps those with that local support.
2. The phrases that any shard kept are joined in one bitmap of fixed size.
3. All texts are read again, and the phrases in the bitmap are counted exactly, by their words.

Phrases that only share a bit with a frequent one are counted too and then dropped, so
the bitmap's size affects the work, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.scratch import stored
from tunelake.llm.word_hashes import hashed_words, mix, ngram_hashes

LONGEST = 4
PIECE_END = r"[.,;:!?\n-\r]"
NO_LANGUAGE = "und"
SHARDS = 5
BITMAP_BITS = 1 << 27
# Bytes of text whose phrases one task counts at a time.
RANGE_TEXT_BYTES = 16 << 20
WINDOW_PHRASES = 3_000_000
BITS_PER_ROW = 32_768  # of Spark's bitmap functions


def text_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of text that phrases do not cross, as (language, seed, piece); seed is the language's hash."""
    language = F.coalesce("lang", F.lit(NO_LANGUAGE))
    return docs.select(
        language.alias("language"), F.xxhash64(language).alias("seed"), F.explode(F.split("text", PIECE_END)).alias("piece")
    )


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of pieces: its batch and, for each phrase, its hash, its length, its piece and its first word's place."""
    for batch in batches:
        seeds = batch.column(1).to_numpy().view(np.uint64)
        for first, words, bounds in hashed_words(batch.column(2)):
            sizes = np.diff(bounds)
            piece = np.repeat(np.arange(first, first + len(sizes)), sizes)
            place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
            found = []
            for length in range(1, LONGEST + 1):
                hashes = ngram_hashes(words, length)
                whole = piece[: len(hashes)] == piece[length - 1 :]
                at = piece[: len(hashes)][whole]
                found.append((mix(hashes[whole] + seeds[at]), np.full(len(at), length), at, place[: len(hashes)][whole]))
            yield batch, *map(np.concatenate, zip(*found))


def _windows(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Join arrays until they hold enough phrases; none is empty."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= WINDOW_PHRASES:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _dealer(shards: int, ranges: int, enough: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count phrases by hash and cut the counts into ranges of the hash's upper half."""
        shard = TaskContext.get().partitionId() % shards
        for hashes in _windows(found for _, found, *_ in _phrases(batches)):
            hashes.sort()
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            distinct = hashes[starts]
            counts = np.minimum(np.diff(starts, append=len(hashes)), enough).astype(np.uint8)
            place = (distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(ranges + 1))
            keys = distinct.astype(np.uint32)
            for part in range(ranges):
                rows = slice(cuts[part], cuts[part + 1])
                if cuts[part] == cuts[part + 1]:
                    continue
                yield pa.record_batch(
                    [pa.array([shard]), pa.array([part]), pa.array([keys[rows].tobytes()]), pa.array([counts[rows].tobytes()])],
                    names=["shard", "part", "keys", "counts"],
                )

    return deal


def _miner(enough: int, bits: int):
    def mine(table: pa.Table) -> pa.Table:
        """The bits of one shard's phrases, of one range of hashes, that occur often enough."""
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64) if len(keys) else starts
        return pa.table({"bit": np.unique(keys[starts[totals >= enough]] % bits).astype(np.int64)})

    return mine


def frequent_bits(pieces: DataFrame, support: int, shards: int, ranges: int, bits: int) -> bytes:
    """A bitmap that marks the hash of every phrase with the local support in some shard."""
    enough = -(-support // shards)
    dealt = pieces.mapInArrow(_dealer(shards, ranges, enough), "shard long, part long, keys binary, counts binary")
    local = dealt.groupBy("shard", "part").applyInArrow(_miner(enough, bits), "bit long")
    rows = (
        local.groupBy(F.floor(F.col("bit") / BITS_PER_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITS_PER_ROW).alias("bits")).collect()
    )
    bitmap = bytearray(bits // 8)
    for row, part in rows:
        bitmap[row * BITS_PER_ROW // 8 : (row + 1) * BITS_PER_ROW // 8] = part
    return bytes(bitmap)


def _first_texts(pieces: pa.ChunkedArray, piece: np.ndarray, place: np.ndarray, length: np.ndarray) -> list[str]:
    """The words of phrases given by ascending piece, place of the first word and length; one space between words."""
    different, at = np.unique(piece, return_inverse=True)
    texts, current, phrases = iter(pieces.take(pa.array(different)).to_pylist()), -1, []
    for number, start, words in zip(at.tolist(), place.tolist(), length.tolist()):
        if number != current:
            # lower() of bytes changes ASCII letters only
            split = [word for word in next(texts).encode().lower().replace(b"\t", b" ").split(b" ") if word]
            current = number
        phrases.append(b" ".join(split[start : start + words]).decode())
    return phrases


def _counter(bitmap: bytes):
    def counted(held: list, pieces: list, languages: list) -> pa.RecordBatch:
        hashes, length, piece, place = map(np.concatenate, zip(*held))
        _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        order = np.argsort(piece[first], kind="stable")
        first = first[order]
        phrases = _first_texts(pa.chunked_array(pieces), piece[first], place[first], length[first])
        language = pa.chunked_array(languages).take(pa.array(piece[first])).to_pylist()
        return pa.record_batch(
            [pa.array(language, pa.string()), pa.array(phrases, pa.string()), pa.array(counts[order])],
            names=["language", "phrase", "occurrences"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the phrases in the bitmap, one window of text at a time."""
        marks = np.frombuffer(bitmap, np.uint8)
        held, pieces, languages, offset, size, last = [], [], [], 0, 0, None
        for batch, hashes, length, piece, place in _phrases(batches):
            if batch is not last:
                offset += last.num_rows if last else 0
                if size >= WINDOW_PHRASES:
                    yield counted(held, pieces, languages)
                    held, pieces, languages, offset, size = [], [], [], 0, 0
                pieces.append(batch.column(2))
                languages.append(batch.column(0))
                last = batch
            bit = hashes % np.uint64(8 * len(marks))
            marked = np.flatnonzero(marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            held.append((hashes[marked], length[marked], piece[marked] + offset, place[marked]))
            size += len(hashes)
        if held:
            yield counted(held, pieces, languages)

    return count


def frequent_phrases(docs: DataFrame, support: int = 30, shards: int = SHARDS, bits: int = BITMAP_BITS) -> DataFrame:
    """All phrases of one to four words with at least `support` occurrences in a language.

    `docs` holds text and lang; further columns are ignored.  Texts are compared with
    ASCII letters in lower case.  They end at . , ; : ! ? and line breaks, which phrases
    do not cross, and words are separated by spaces and tabs.  Occurrences may overlap.
    A null language counts as 'und'; a null text holds nothing.

    Returns language, phrase (its words joined by spaces) and occurrences, as a stored table.
    """
    pieces = text_pieces(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // (shards * RANGE_TEXT_BYTES)))
    bitmap = frequent_bits(pieces, support, shards, ranges, bits)
    counted = pieces.mapInArrow(_counter(bitmap), "language string, phrase string, occurrences long")
    total = counted.groupBy("language", "phrase").agg(F.sum("occurrences").alias("occurrences"))
    return stored(total.where(F.col("occurrences") >= support), "frequent-phrases")


def words_per_language(docs: DataFrame) -> DataFrame:
    """(language, words): all word occurrences."""
    words = F.size(F.filter(F.split("text", r"[ \t.,;:!?\n-\r]+"), lambda word: word != ""))
    return docs.groupBy(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("language")).agg(
        F.coalesce(F.sum(F.when(F.isnotnull("text"), words)), F.lit(0)).alias("words")
    )


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def uncovered_phrases(frequent: DataFrame, percent: int = 80) -> DataFrame:
    """Phrases of two words or more, without those that mostly occur inside one longer frequent phrase."""
    phrases = frequent.select("*", F.split("phrase", " ").alias("parts")).where(F.size("parts") > 1)
    inner = F.expr("""
        flatten(transform(sequence(2, size(parts) - 1), length ->
            transform(sequence(1, size(parts) - length + 1), first -> array_join(slice(parts, first, length), ' '))))
    """)
    covering = (
        phrases.where(F.size("parts") > 2)
        .select("language", F.explode(inner).alias("phrase"), "occurrences")
        .groupBy("language", "phrase").agg(F.max("occurrences").alias("inside"))
    )
    covered = F.coalesce(_exact("inside") * 100 >= _exact("occurrences") * percent, F.lit(False))
    return phrases.join(covering, ["language", "phrase"], "left").where(~covered).drop("inside")


def collocations(frequent: DataFrame, top: int = 2000) -> DataFrame:
    """The `top` strongest collocations of each language among the phrases of `frequent_phrases`.

    A phrase is cut in two after each of its words but the last.  A cut's score is
    2,000,000 times the phrase's occurrences over those of both parts together, rounded
    down; the weakest cut counts, the earliest of equal ones.  Ties in rank are settled by
    occurrences, then by the phrase.  Phrases that mostly occur inside a longer one are left out.

    Returns language, rank, phrase, occurrences, first and rest (the parts' occurrences) and score.
    """
    phrases = uncovered_phrases(frequent)
    cut = phrases.select(
        "language", "phrase", "occurrences", "parts", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("cut")
    )
    parts = cut.select(
        "language", "phrase", "occurrences", "cut",
        F.array_join(F.slice("parts", 1, F.col("cut")), " ").alias("first_part"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " ").alias("rest_part"),
    )
    for part in ("first", "rest"):
        known = frequent.select("language", F.col("phrase").alias(f"{part}_part"), F.col("occurrences").alias(part))
        parts = parts.join(known, ["language", f"{part}_part"])
    score = F.expr(
        "CAST(occurrences AS DECIMAL(20,0)) * 2000000 div (CAST(first AS DECIMAL(20,0)) + CAST(rest AS DECIMAL(20,0)))"
    )
    weakest = parts.groupBy("language", "phrase", "occurrences").agg(
        F.min(F.struct(score.alias("score"), "cut", "first", "rest")).alias("weakest")
    )
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("occurrences"), "phrase")
    return (
        weakest.select("language", "phrase", "occurrences", "weakest.first", "weakest.rest", "weakest.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("language", F.col("rank").cast("long").alias("rank"), "phrase", "occurrences", "first", "rest", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return collocations(frequent_phrases(docs)).join(words_per_language(docs), "language").select(
        F.col("language").alias("lang"), "rank", "phrase", F.col("occurrences").alias("a"), F.col("first").alias("l"),
        F.col("rest").alias("r"), F.col("words").alias("n"), "score",
    )
