"""Near-duplicate vectors found through an inverted multi-index.

Each half of a vector has its own small codebook, and the pairs of codewords form
a grid of cells.  Every vector lives in one cell and looks for relatives in the
cells near it: the distances of its halves to the codewords' regions are two
sorted sequences, which it walks together from the nearest cell outwards.  The walk
ends at the distance within which the target share of relatives lies.  Of two cells
near each other, only the vectors of the lower-numbered one visit the other.  The
exact cosine then decides about each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.components import connected_components
from tunelake.llm.scratch import stored

TRAINING_VECTORS = 20_000
VECTORS_PER_CELL = 200
MOST_CODEWORDS = 256
BLOCK_ROWS = 2000
TARGET_RECALL = 0.999


def _unit_rows(packed) -> np.ndarray:
    x = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cleaner(dimension: int):
    """Vectors as packed doubles padded with zeros; null where a cosine is undefined."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column(1).to_pylist():
                x = np.zeros(dimension)
                if values and None not in values:
                    x[: len(values)] = values
                usable = np.isfinite(x).all() and x.any()
                packed.append((x / np.abs(x).max()).tobytes() if usable else None)
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vector"])

    return clean


def train_codebook(points: np.ndarray, codewords: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means; returns at most `codewords` different centres."""
    rng = np.random.default_rng(17)
    centres = np.unique(points[rng.permutation(len(points))[:codewords]], axis=0)
    for _ in range(rounds):
        nearest = _squared_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(centres, axis=0)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def region_bounds(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row, and lower bounds of its squared distance to each codeword's region.

    A region lies beyond the plane halfway between its codeword and the nearest one.
    """
    distances = _squared_distances(x, centres)
    home = distances.argmin(axis=1)
    gaps = np.sqrt(_squared_distances(centres, centres))[home]
    ahead = distances - distances.min(axis=1, keepdims=True)
    return home, np.divide(ahead, 2 * gaps, out=np.zeros_like(ahead), where=gaps > 0) ** 2


def walking_distance(threshold: float, recall: float, dimension: int) -> float:
    """Squared distance to a cell at which the walk ends.

    Relatives are at most 2 - 2 * threshold apart (squared).  Only the part of that
    towards a cell leads into it, and for a difference in no special direction that
    part follows a beta distribution, whose quantile this takes.  A recall of 1 takes all.
    """
    share = 1 - (1 - recall) ** (2 / (dimension - 2)) if dimension > 2 else 1
    return (2 - 2 * threshold) * share + 1e-9


def nearby_cells(x: np.ndarray, books: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home cell of each row, then (row, cell) for every cell that may hold a vector within `reach`."""
    half = x.shape[1] // 2
    home_1, bounds_1 = region_bounds(x[:, :half], books[0])
    home_2, bounds_2 = region_bounds(x[:, half:], books[1])
    width = len(books[1])
    order_1, order_2 = bounds_1.argsort(axis=1), bounds_2.argsort(axis=1)
    sorted_1 = np.take_along_axis(bounds_1, order_1, axis=1)
    sorted_2 = np.take_along_axis(bounds_2, order_2, axis=1)
    rows, cells = [], []
    for step in range(len(books[0])):
        row, rank = np.nonzero(sorted_1[:, step, None] + sorted_2 <= reach)
        if not len(row):
            break
        rows.append(row)
        cells.append(order_1[row, step] * width + order_2[row, rank])
    return home_1 * width + home_2, np.concatenate(rows), np.concatenate(cells)


def _placer(books: list[np.ndarray], reach: float):
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                part = frame.iloc[at : at + BLOCK_ROWS]
                home, rows, cells = nearby_cells(_unit_rows(part["vector"]), books, reach)
                onwards = cells >= home[rows]
                rows, cells = rows[onwards], cells[onwards]
                ends = np.searchsorted(np.sort(rows), np.arange(1, len(part)))
                visits = np.split(cells[np.argsort(rows, kind="stable")], ends)
                yield part.assign(home=home, visits=visits)

    return place


def _linker(threshold: float):
    """Links between the members and the visitors of one block."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        members, visitors = rows[rows["member"]], rows[~rows["member"]]
        if members.empty or visitors.empty:
            return pd.DataFrame({"id": [], "links": [], "relative": []}).astype("int64")
        linked = _unit_rows(visitors["vector"]) @ _unit_rows(members["vector"]).T >= threshold
        own, theirs = visitors["id"].to_numpy(), members["id"].to_numpy()
        linked &= own[:, None] != theirs
        counts = linked @ members["copies"].to_numpy()
        # vectors of one cell visit each other; one from another cell is not visited back
        away = linked & visitors["away"].to_numpy()[:, None]
        member_counts = away.T @ visitors["copies"].to_numpy()
        # smallest id that each row reaches by links within the block
        far = np.iinfo(np.int64).max
        lows, highs = own, theirs
        while True:
            new_highs = np.minimum(highs, np.where(linked, lows[:, None], far).min(axis=0))
            new_lows = np.minimum(lows, np.where(linked, new_highs, far).min(axis=1))
            if (new_lows == lows).all() and (new_highs == highs).all():
                break
            lows, highs = new_lows, new_highs
        found = pd.DataFrame(
            {
                "id": np.concatenate([own, theirs]),
                "links": np.concatenate([counts, member_counts]),
                "relative": np.concatenate([lows, highs]),
            }
        )
        return found[(found["links"] > 0) | (found["relative"] != found["id"])]

    return link


def _blocks(placed: DataFrame) -> DataFrame:
    """Rows dealt into blocks of bounded size: a part of a cell's members against a part of its visitors."""
    members = placed.select(
        "id", "vector", "copies", F.col("home").alias("cell"), F.lit(True).alias("member"), F.lit(False).alias("away")
    )
    visitors = placed.select(
        "id", "vector", "copies", "home", F.explode("visits").alias("cell"), F.lit(False).alias("member")
    ).withColumn("away", F.col("cell") != F.col("home"))
    sizes = (
        placed.select(F.explode("visits").alias("cell"), F.lit(0).alias("home"))
        .union(placed.select("home", F.lit(1)))
        .groupBy("cell")
        .agg(
            F.ceil(F.sum("home") / BLOCK_ROWS).cast("int").alias("member_parts"),
            F.ceil(F.sum(1 - F.col("home")) / BLOCK_ROWS).cast("int").alias("visitor_parts"),
        )
        .where("member_parts > 0")
    )
    part = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["id", "vector", "copies", "member", "away", "cell"]
    # at most one row per cell of the grid, so never more than MOST_CODEWORDS squared
    sizes = F.broadcast(sizes)
    return (
        members.join(sizes, "cell")
        .select(*columns, part("member_parts").alias("of_members"), every("visitor_parts").alias("of_visitors"))
        .union(
            visitors.join(sizes, "cell").select(
                *columns, every("member_parts").alias("of_members"), part("visitor_parts").alias("of_visitors")
            )
        )
    )


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Link vectors whose cosine is `threshold` or more, aiming to find the share `recall` of the links.

    Returns (id_column, n_links, component_id, kept), one row per input row: the
    number of other vectors linked directly, the smallest id reachable by links,
    and whether that is the row's own id.

    Null, empty and all-zero vectors and vectors with a null or non-finite
    component link with nothing.  A vector shorter than the longest one counts as
    padded with zeros.  Rows that repeat an id are several vectors and share their
    component; a null id has a null component and is not kept.  The codebooks are
    fitted on at most TRAINING_VECTORS different vectors; all vectors are indexed.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    dimension = source.agg(F.max(F.size("vector"))).first()[0] or 0
    dimension = max(2, dimension + dimension % 2)
    rows = stored(source.mapInArrow(_cleaner(dimension), "id long, vector binary"), "vectors")
    classes = stored(
        rows.where("vector IS NOT NULL AND id IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "vector-classes",
    )
    count = classes.count()
    if not count:
        return rows.select(
            F.col("id").alias(id_column),
            F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"),
            F.col("id").isNotNull().alias("kept"),
        )
    sample = classes.orderBy(F.xxhash64("vector")).limit(TRAINING_VECTORS).select("vector").toPandas()
    points = _unit_rows([bytes(v) for v in sample["vector"]])
    codewords = int(np.clip(np.ceil(np.sqrt(count / VECTORS_PER_CELL)), 1, MOST_CODEWORDS))
    books = [train_codebook(part, codewords) for part in np.hsplit(points, 2)]

    reach = walking_distance(threshold, recall, dimension)
    placed = stored(
        classes.select("id", "vector", "copies").mapInPandas(
            _placer(books, reach), "id long, vector binary, copies long, home int, visits array<int>"
        ),
        "vector-cells",
    )
    found = stored(
        _blocks(placed)
        .groupBy("cell", "of_members", "of_visitors")
        .applyInPandas(_linker(threshold), "id long, links long, relative long"),
        "vector-links",
    )
    copies = rows.join(classes.select("vector", F.col("id").alias("first_id"), "copies"), "vector", "left")
    edges = found.select(F.col("id").alias("a"), F.col("relative").alias("b")).union(
        copies.select("id", "first_id").where("id <> first_id")
    )
    groups = connected_components(edges).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first_id")
    component = F.coalesce("component", "id")
    return (
        copies.join(links, "first_id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
