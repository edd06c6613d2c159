"""Readers for the landed raw tables and the stored star tables.

Landed tables are read with the types in their files and cast to the declared ones;
stored star tables are read with their declared schema.  Only declared columns are
selected, so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.contracts import INPUT_SCHEMAS, STAR_BY_NAME
from tunelake.sources.folders import read_folders


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed raw table (`song_records`, `catalog_updates`, `listen_events`) from `data_dir`."""
    return _typed(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema: T.StructType = INPUT_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed song catalog, one row per track file."""
    return read_input(spark, data_dir, "song_records")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed catalog re-deliveries, each with its delivery time."""
    return read_input(spark, data_dir, "catalog_updates")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed event log, one row per log line."""
    return read_input(spark, data_dir, "listen_events")


def read_event_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """The lines of some data files of the landed event log."""
    return _typed(spark.read.parquet(*files), "listen_events")


def star_path(star_root: str, table: str) -> str:
    """Where a star table lives under an output root."""
    return f"{star_root.rstrip('/')}/{table}_table"


def read_star(spark: SparkSession, star_root: str, table: str, file_column: str | None = None) -> DataFrame:
    """Read a stored star table with its declared schema and column order.

    Partition columns are typed by the schema instead of being guessed from
    folder names, and they return to their declared positions.  `file_column` names
    a further column for the data file of each row.
    """
    contract = STAR_BY_NAME[table]
    path = star_path(star_root, table)
    if contract.partition_by == ("year", "artist_id"):
        return read_folders(spark, path, contract.schema, contract.partition_by, file_column)
    df = spark.read.schema(contract.schema).parquet(path)
    files = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    return df.select(*contract.columns, *files)
