"""Corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before kept, as a written table: documents of low
quality go, one document of each near-duplicate group stays, personal data is
removed from the texts, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.packing import pack_documents
from tunelake.llm.private_data import sanitise
from tunelake.llm.quality_model import fit_quality, score_quality
from tunelake.llm.scratch import stored
from tunelake.llm.shingle_join import similar_documents


def _set_aside(docs: DataFrame) -> DataFrame:
    """Id and text for a stage to work with; all columns but the text also in a struct, where no name clashes."""
    columns = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*columns).alias("_document"))


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` in their order, with the text that a stage left."""
    return rows.select(
        *["text" if name == "text" else F.col(f"_document.`{name}`").alias(name) for name in docs.columns]
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not hold for bad, learned from the table `labels`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(_set_aside(docs), fit_quality(labels, docs))
    return _put_back(scored.where("score >= 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows with repeated or missing ids count on their own; a missing id comes last.
    """
    numbered = _set_aside(docs).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(numbered, "numbered-documents")
    groups = stored(similar_documents(rows, words=5, percent=80, id_column="_row"), "document-groups")
    repeated = groups.where("component_id <> _row").select("component_id").distinct()
    members = groups.join(repeated, "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first"))
    others = members.join(first, "component_id").where("_row <> first._row").select("_row")
    return _put_back(rows.join(others, "_row", "left_anti"), docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without personal data; `n_chars` follows the new text."""
    cleaned = _put_back(sanitise(_set_aside(docs)), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
