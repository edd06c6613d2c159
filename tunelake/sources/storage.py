"""Writers for the star tables, each following its table contract's layout.

- songs: partitioned by year, then artist_id, which gives very many small
  folders (see `tunelake.sources.folders`).
- artists: unpartitioned.
- users: one file (the table is bounded by the number of users); the rows are
  shuffled into one writer so the work that builds them stays parallel.
- time and songplays: partitioned by year, then month; rows are range
  distributed on start_time, so each task writes a contiguous stretch of
  time into one or two month folders instead of every task touching every
  month, and no month ever has to fit in a single task.

Every write replaces the earlier copy of the table and raises on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.contracts import STAR_BY_NAME, TableContract
from tunelake.sources.folders import write_folders
from tunelake.sources.markers import matching_paths
from tunelake.sources.tables import star_path


def layout_for_write(df: DataFrame, contract: TableContract, ranged: bool = False) -> DataFrame:
    """Distribute rows so the partitioned write creates few files per folder.

    `ranged` says the frame is already range partitioned on start_time (as
    the numbered fact is), which needs no further shuffle.
    """
    if contract.single_file:
        # A shuffle into one partition, not coalesce(1): coalesce would also pull the
        # aggregation that builds the table into a single task.
        return df.repartition(1)
    if contract.partition_by == ("year", "month"):
        if ranged:
            return df
        # the key behind it spreads the rows of a very busy instant
        return df.repartitionByRange(*dict.fromkeys(["start_time", contract.key]))
    return df


def write_star(
    df: DataFrame,
    star_root: str,
    table: str,
    ranged: bool = False,
    max_records_per_file: int = 5_000_000,
) -> str:
    """Replace the stored copy of a star table; returns its path."""
    contract = STAR_BY_NAME[table]
    path = star_path(star_root, table)
    if contract.partition_by == ("year", "artist_id"):
        write_folders(df.select(*contract.columns), path, contract.partition_by)
        return path
    writer = (
        layout_for_write(df.select(*contract.columns), contract, ranged)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0 if contract.single_file else max_records_per_file)
        .option("compression", "zstd")
    )
    if contract.partition_by:
        writer = writer.partitionBy(*contract.partition_by)
    writer.parquet(path)
    return path


def highest_id(spark: SparkSession, songplays_path: str, last_folder: str) -> int:
    """The largest songplay_id in the folders year=/month=/`last_folder`; 0 when there are none."""
    folders = matching_paths(spark, f"{songplays_path}/year=*/month=*/{last_folder}")
    if not folders:
        return 0
    return spark.read.schema("songplay_id long").parquet(*folders).agg(F.max("songplay_id")).first()[0] or 0
