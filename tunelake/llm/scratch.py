"""Intermediate tables in the shared folder the session names.

Cutting a plan with a written table keeps its result when executors are lost
and gives the next step exact sizes to plan with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunelake.session import shared_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder."""
    return f"{shared_root(spark)}/steps/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a fresh shared folder and return it as read from there."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
