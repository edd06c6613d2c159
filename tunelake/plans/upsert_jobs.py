"""Catalog re-deliveries merged into the songs and artists tables without a full rebuild.

The tables are built once from the original catalog and then updated
from batches of re-delivered track files (see
`tunelake.operators.versioned`).  The songs table keeps the songs layout,
partitioned by year and artist_id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.contracts import ARTISTS, INPUT_SCHEMAS, SONGS
from tunelake.operators.versioned import VersionedTable
from tunelake.session import prepare
from tunelake.sources.markers import input_job_root
from tunelake.sources.tables import read_catalog, read_updates

SONG_PAYLOAD = ["title", "artist_id", "year", "duration"]
ARTIST_PAYLOAD = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def songs_table(spark: SparkSession, root: str) -> VersionedTable:
    """The merge-on-read songs table under `root`, partitioned by year and artist_id."""
    return VersionedTable(
        spark,
        root,
        "song_id",
        SONG_PAYLOAD,
        ["song_id", "title", "artist_id"],
        INPUT_SCHEMAS["catalog_updates"],
        partition_by=("year", "artist_id"),
    )


def artists_table(spark: SparkSession, root: str) -> VersionedTable:
    """The merge-on-read artists table under `root`."""
    return VersionedTable(
        spark, root, "artist_id", ARTIST_PAYLOAD, ["artist_id", "artist_name"], INPUT_SCHEMAS["catalog_updates"]
    )


def merge_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of a merged table; another catalog or other re-deliveries start a new one."""
    return input_job_root(spark, data_dir, job, ["song_records", "catalog_updates"])


def songs_view(table: VersionedTable) -> DataFrame:
    """Current songs in the songs table's columns."""
    return table.current().select(*SONGS.columns)


def artists_view(table: VersionedTable) -> DataFrame:
    """Current artists in the artists table's columns."""
    return table.current().select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).select(*ARTISTS.columns)


def merged_songs(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """The songs table under `root`, built from the catalog, with the re-deliveries merged."""
    table = songs_table(spark, root)
    table.create(read_catalog(spark, data_dir))
    table.apply(read_updates(spark, data_dir))
    return table


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs table from the catalog, merge the re-deliveries, return the current songs."""
    prepare(spark)
    return songs_view(merged_songs(spark, data_dir, merge_root(spark, data_dir, "catalog_upsert")))


def songs_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the merged re-deliveries into a new base of the songs table and return the songs read from it alone.

    Each run writes its own base, so readers of an earlier one are not disturbed.
    """
    prepare(spark)
    root = merge_root(spark, data_dir, "songs_compaction")
    merged = merged_songs(spark, data_dir, f"{root}/merged")
    return songs_view(merged.compact(f"{root}/compacted-{uuid.uuid4().hex}"))


def artists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists table from the catalog, merge the re-deliveries, return the current artists."""
    prepare(spark)
    table = artists_table(spark, merge_root(spark, data_dir, "artists_upsert"))
    table.create(read_catalog(spark, data_dir))
    table.apply(read_updates(spark, data_dir))
    return artists_view(table)
