"""The batch ETL: raw catalog and event log to five stored star tables.

`build_star_schema_job` is the library entry a data team schedules: it
takes DataFrames of the raw inputs and an output root.  The functions that
take (spark, data_dir) run a job over the landed tables in `data_dir` and
keep their outputs under the session's shared folder (see
`tunelake.session`), one folder per job and input.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.contracts import STAR_TABLES
from tunelake.operators import star
from tunelake.session import job_root, prepare
from tunelake.sources.markers import files_fingerprint, read_marker, write_marker
from tunelake.sources.star_versions import StarVersions
from tunelake.sources.storage import write_star
from tunelake.sources.tables import read_catalog, read_events, read_star

# Marker next to the stored star tables: the inputs' fingerprint once a build completed.
BUILT_MARKER = "_BUILT_FROM"


def build_star_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as lazy DataFrames, keyed by table name."""
    return {
        "songs": star.songs_dimension(catalog),
        "artists": star.artists_dimension(catalog),
        "users": star.users_dimension(log),
        "time": star.time_dimension(log),
        "songplays": star.songplays_fact(log, catalog),
    }


def store_star_tables(tables: dict[str, DataFrame], star_root: str, concurrent: bool = True) -> None:
    """Write each table with its contract's layout, replacing earlier copies.

    The five writes are independent Spark jobs; submitted together they
    share the cluster, so small stages (one users writer, the artists table)
    run beside the large ones instead of leaving cores idle.  Any failed
    write fails the whole call.
    """
    def store(contract) -> None:
        write_star(tables[contract.name], star_root, contract.name, ranged=contract.name == "songplays")

    if not concurrent:
        for contract in STAR_TABLES:
            store(contract)
        return
    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        for future in [pool.submit(store, contract) for contract in STAR_TABLES]:
            future.result()


def star_row_counts(spark: SparkSession, star_root: str) -> DataFrame:
    """Rows of each stored table as read back, one row per table in build order."""
    parts = [
        read_star(spark, star_root, c.name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(c.name).alias("table"), "rows"
        )
        for c in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_schema_job(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, star_root: str
) -> DataFrame:
    """Build and store the five star tables from raw inputs; report rows read back per table.

    The catalog, read by four of the tables, is cached for the build.  The
    log is not: each table rescans it with its own column pruning and play
    filter pushed into the scan, which is cheaper than caching the raw log.
    Errors propagate and fail the job.
    """
    prepare(spark)
    catalog = catalog.persist()
    try:
        store_star_tables(build_star_tables(log, catalog), star_root)
    finally:
        catalog.unpersist()
    return star_row_counts(spark, star_root)


def built_star_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Build the star tables from the landed inputs in `data_dir` into the job's folder."""
    prepare(spark)
    root = job_root(spark, data_dir, job) + "/star"
    build_star_schema_job(spark, read_events(spark, data_dir), read_catalog(spark, data_dir), root)
    return root


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint of the landed catalog and log files (names, sizes, modification times)."""
    base = data_dir.rstrip("/")
    return files_fingerprint(spark, [f"{base}/song_records.parquet", f"{base}/listen_events.parquet"])


def etl_versions(spark: SparkSession, data_dir: str) -> StarVersions:
    """The versions of the star tables that the ETL builds from `data_dir`."""
    return StarVersions(spark, job_root(spark, data_dir, "build_star_schema") + "/star")


def run_etl(spark: SparkSession, data_dir: str) -> str:
    """The ETL run: build all star tables beside the ones in use, then switch to them at once.

    A marker in each version names the inputs it was built from.
    """
    prepare(spark)
    versions = etl_versions(spark, data_dir)
    fingerprint = input_fingerprint(spark, data_dir)
    version = versions.spare()
    root = versions.star_root(version)
    write_marker(spark, f"{root}/{BUILT_MARKER}", "building")
    build_star_schema_job(spark, read_events(spark, data_dir), read_catalog(spark, data_dir), root)
    write_marker(spark, f"{root}/{BUILT_MARKER}", fingerprint)
    versions.use(version)
    return root


def stored_star_root(spark: SparkSession, data_dir: str) -> str:
    """The star tables as the ETL stored them from the current inputs, running the ETL if they are missing or stale."""
    prepare(spark)
    versions = etl_versions(spark, data_dir)
    version = versions.in_use()
    if version:
        root = versions.star_root(version)
        if read_marker(spark, f"{root}/{BUILT_MARKER}") == input_fingerprint(spark, data_dir):
            return root
    return run_etl(spark, data_dir)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch job over landed inputs: rows per stored star table."""
    return star_row_counts(spark, run_etl(spark, data_dir))


def _stored_one(spark: SparkSession, data_dir: str, table: str, frame: DataFrame, job: str) -> DataFrame:
    root = job_root(spark, data_dir, job)
    write_star(frame, root, table, ranged=table == "songplays")
    return read_star(spark, root, table)


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension, stored partitioned by year and artist_id, read back."""
    prepare(spark)
    return _stored_one(
        spark, data_dir, "songs", star.songs_dimension(read_catalog(spark, data_dir)), "songs_dimension"
    )


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension, stored unpartitioned, read back."""
    prepare(spark)
    return _stored_one(
        spark, data_dir, "artists", star.artists_dimension(read_catalog(spark, data_dir)),
        "artists_dimension",
    )


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension, stored as one file, read back."""
    prepare(spark)
    return _stored_one(
        spark, data_dir, "users", star.users_dimension(read_events(spark, data_dir)), "users_dimension"
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension, stored partitioned by year and month, read back."""
    prepare(spark)
    return _stored_one(
        spark, data_dir, "time", star.time_dimension(read_events(spark, data_dir)), "time_dimension"
    )


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact with dense ids, stored partitioned by year and month, read back."""
    prepare(spark)
    fact = star.songplays_fact(read_events(spark, data_dir), read_catalog(spark, data_dir))
    return _stored_one(spark, data_dir, "songplays", fact, "songplays_fact")


def songplays_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact variant with true play counts: one catalog song per matched play."""
    prepare(spark)
    return star.songplays_by_song(read_events(spark, data_dir), read_catalog(spark, data_dir))


def songplays_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact variant with one row per eligible play, unmatched plays included."""
    prepare(spark)
    return star.songplays_keep_unmatched(read_events(spark, data_dir), read_catalog(spark, data_dir))


def strict_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact variant with every required-field test applied."""
    prepare(spark)
    return star.strict_songplays(read_events(spark, data_dir), read_catalog(spark, data_dir))


def time_dimension_fact_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows of the instants present in the fact."""
    prepare(spark)
    return star.time_dimension_fact_only(read_events(spark, data_dir), read_catalog(spark, data_dir))


def month_slice(frame: DataFrame, year: int, from_month: int) -> DataFrame:
    """Rows of one year from a month on; on a partitioned table these are partition filters."""
    return frame.where((F.col("year") == year) & (F.col("month") >= from_month))


def songplays_from_october(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored songplays rows of 2018 from October on, reading only those partitions."""
    return month_slice(read_star(spark, stored_star_root(spark, data_dir), "songplays"), 2018, 10)


def time_from_october(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored time rows of 2018 from October on, reading only those partitions."""
    return month_slice(read_star(spark, stored_star_root(spark, data_dir), "time"), 2018, 10)
