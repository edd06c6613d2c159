"""Text quality classifier: logistic regression over hashed word n-grams.

The features are the words and word pairs of the whole text, in their own case,
hashed into a fixed number of slots.  A pair of one word repeated is the same
feature whatever the word.  The weights are learned with follow-the-regularised-
leader updates, which keep rarely seen features at exactly zero, and a score is
one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.word_hashes import hashed_words, mix

SLOTS = 1 << 18
TRAINING_DOCUMENTS = 8000
EPOCHS = 5
LEARNING_RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.05, 0.05
REPEATED_PAIR = np.uint64(7)


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of rows: feature slots of all words and pairs, and each row's bounds in them."""
    for _, words, bounds in hashed_words(column, fold=False):
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        pairs[words[:-1] == words[1:]] = REPEATED_PAIR
        slots = np.full(2 * len(words), SLOTS, np.int64)
        slots[::2] = words % np.uint64(SLOTS)
        slots[1:-1:2] = pairs % np.uint64(SLOTS)
        ends = bounds[1:][bounds[1:] > bounds[:-1]]
        slots[2 * ends - 1] = SLOTS  # a pair never joins two texts; this slot has no weight
        yield slots, 2 * bounds


def dot_products(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum of feature weights over the root of the feature count, per row; 0 for a text without words."""
    padded = np.append(weights, 0.0)
    parts = [np.empty(0)]
    for slots, bounds in text_features(column):
        running = np.concatenate([[0.0], np.cumsum(padded[slots])])
        parts.append((running[bounds[1:]] - running[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1)))
    return np.concatenate(parts)


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader state of a logistic regression."""

    def __init__(self, size: int):
        self.gradients = np.zeros(size)
        self.squares = np.zeros(size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[at])) / LEARNING_RATE + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        weights = self.weights(at)
        gradient = importance * (1 / (1 + np.exp(-weights @ values)) - label) * values
        squares = self.squares[at]
        grown = squares + gradient**2
        self.gradients[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / LEARNING_RATE * weights
        self.squares[at] = grown


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of all slots, then the intercept.

    The rarer class counts more, by the root of what would balance the two.
    """
    examples = []
    for slots, bounds in text_features(texts):
        for start, end in zip(bounds[:-1], bounds[1:]):
            at, counts = np.unique(slots[start:end], return_counts=True)
            counts = counts[at < SLOTS] / np.sqrt(max(end - start, 1))
            examples.append((np.append(at[at < SLOTS], SLOTS), np.append(counts, 1.0)))
    model = FollowTheLeader(SLOTS + 1)
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    rng = np.random.default_rng(19)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            model.learn(*examples[i], labels[i], np.sqrt(0.5 / share[labels[i]]))
    return model.weights()


def _trainer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *frames]).sort_values(["id", "text", "label"])
    weights = train(pa.array(rows["text"], pa.large_string()), rows["label"].to_numpy(np.int64))
    yield pd.DataFrame({"weights": [weights.astype(np.float64).tobytes()]})


def fit_quality(examples: DataFrame, docs: DataFrame) -> np.ndarray:
    """Learn from labelled documents.

    `examples` holds (doc_id, quality); rows without an id or with a label other
    than 0 and 1 are ignored.  At most TRAINING_DOCUMENTS of them are used, chosen
    by a hash of their id.  Without any, every weight is zero and all scores are 0.5.
    """
    sample = (
        examples.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(TRAINING_DOCUMENTS)
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # the sample has at most TRAINING_DOCUMENTS rows of two numbers
    chosen = texts.join(F.broadcast(sample), "id").select("id", "text", "label")
    found = chosen.repartition(1).mapInPandas(_trainer, "weights binary").first()
    return np.frombuffer(found[0], np.float64) if found else np.zeros(SLOTS + 1)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score`, the probability that a document is good, to all rows and columns of `docs`.

    A null or blank text gets the intercept's score.  An existing column `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        sums = dot_products(pa.array(texts, pa.large_string()), shared.value[:-1])
        return pd.Series(1 / (1 + np.exp(-(sums + shared.value[-1]))))

    return docs.withColumn("score", probability("text"))


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = fit_quality(labels.where(~is_held_out()), docs)
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
