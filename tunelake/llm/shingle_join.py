"""Exact Jaccard self-join of documents on their word shingles.

Two documents link when their sets of distinct n-word shingles are similar
enough.  The work goes in four steps:

1. Documents with equal shingle sets form one class, represented by its smallest id.
2. Classes are dealt into row blocks.  Classes that share a band of min-hashes
   go to the same block family; the number of bands is set so that a linked pair
   misses all of them with a probability below 1e-8.
3. Each block multiplies its document-by-shingle incidence matrix with its own
   transpose, one range of shingles after another.  The overlap counts add up,
   and pairs below the bound that follows from the two set sizes are discarded.
   A family too large for one block becomes a grid of blocks, which together hold
   every pair once or more.
4. A block returns each document's smallest linked relative, never its pairs;
   components over those rows join the blocks' results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.components import connected_components
from tunelake.llm.scratch import stored
from tunelake.llm.word_hashes import distinct_ngrams, mix

BANDS = 48
MISS_PROBABILITY = 1e-8
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 1_500_000
COLUMNS_AT_ONCE = 4096


def rows_per_band(similarity: float, bands: int = BANDS) -> int:
    """The most min-hashes per band that keep a pair's chance to miss every band negligible."""
    rows = 1
    while (1 - similarity ** (rows + 1)) ** bands <= MISS_PROBABILITY:
        rows += 1
    return rows


def band_keys(shingles: np.ndarray, rows: int, bands: int = BANDS) -> np.ndarray:
    """One key per band over `rows` min-hashes each."""
    rng = np.random.default_rng(13)
    flips = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    factors = rng.integers(0, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(bands * rows, 2**32 - 1, np.uint32)
    for at in range(0, len(upper), 512):
        np.minimum(lowest, ((upper[at : at + 512, None] ^ flips) * factors).min(axis=0), out=lowest)
    places = rng.integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
    salted = (lowest.reshape(bands, rows) * places).sum(axis=1, dtype=np.uint64)
    return mix(salted + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _sketches(words: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in distinct_ngrams(batch.column(1), words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(shingles, rows) if len(shingles) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)])
            flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                names=["id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections: the incidence matrix times its transpose, by column ranges."""
    counts = np.zeros((len(sets), len(sets)), np.float32)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    used = shared > 1
    rank = np.cumsum(used) - 1
    keep = used[columns]
    columns, owners = rank[columns[keep]], owners[keep]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    for at in range(0, int(used.sum()), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(columns, [at, at + COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        block[owners[low:high], columns[low:high] - at] = 1
        counts += block @ block.T
    return counts


def _linked_relatives(words: int, percent: int):
    def relatives(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        sets = list(distinct_ngrams(pa.array(rows["text"], pa.large_string()), words))
        common = overlap_counts(sets).astype(np.int64)
        sizes = np.array([len(s) for s in sets])
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        label = np.arange(len(sets))
        while True:
            lower = np.where(linked, label, len(sets)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        ids = rows["id"].to_numpy()
        far = label != np.arange(len(sets))
        return pd.DataFrame({"a": ids[far], "b": ids[label[far]]})

    return relatives


def _blocks(members: DataFrame) -> DataFrame:
    """Deal (id, n_shingles, component) into blocks (id, component, first, second).

    A component that fits is the single block (0, 0).  A larger one is cut into
    parts, and every pair of parts is a block.
    """
    size = members.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_SHINGLES))
    size = size.select("component", F.when(parts > 1, 2 * parts).otherwise(1).cast("int").alias("parts"))
    dealt = members.join(size, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return (
        dealt.select("id", "component", "parts", "part", other)
        .where("parts = 1 OR part <> other")
        .select(
            "id", "component", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
        )
    )


def similar_documents(
    docs: DataFrame, words: int = 4, percent: int = 85, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Returns (id_column, n_shingles, component_id), one row per input row: the
    size of the document's set of distinct `words`-word shingles and the smallest
    id reachable by links, its own included.

    A text of one to `words` - 1 words is one shingle.  A null, empty or blank
    text has no shingles and links with nothing.  Rows that repeat an id are one
    document with several texts: a link of any of them counts.  A row with a null
    id links with nothing and has a null component.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows_per_band(percent / 100)
    sketches = stored(
        source.mapInArrow(_sketches(words, rows), "id long, n_shingles long, set_key binary, bands array<long>"),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    keys = classes.select("id", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last")
    near = connected_components(keys.join(met, "key").select(F.col("id").alias("a"), "b"))

    sizes = classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    blocks = _blocks(near.withColumnRenamed("node", "id").join(sizes, "id"))
    linked = (
        source.join(blocks, "id")
        .groupBy("component", "first", "second")
        .applyInPandas(_linked_relatives(words, percent), "a long, b long")
    )
    copies = sketches.join(classes.select("set_key", F.col("id").alias("b")), "set_key").where("id <> b")
    found = connected_components(linked.union(copies.select(F.col("id").alias("a"), "b")))
    return sketches.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
