"""Data-quality jobs over landed inputs and the star tables.

`star_quality_report` is the quality entry job: every catalog, play and
star-table count in one long table.  The validation jobs also store what
they route: quarantined catalog records and log lines are written with
their outcome and source file, so they can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.contracts import STAR_TABLES
from tunelake.functions.expressions import event_time, parse_user_id
from tunelake.operators import quality, reports, star
from tunelake.plans.star_jobs import star_row_counts, stored_star_root
from tunelake.session import job_root, prepare
from tunelake.sources.tables import read_catalog, read_events, read_star

CATALOG_PROFILE_COLUMNS = ["song_id", "title", "artist_id", "artist_name"]
PLAY_PROFILE_COLUMNS = ["userId", "level"]


def catalog_frequent(catalog: DataFrame) -> DataFrame:
    """Two commonest values of the catalog's key and name columns."""
    return quality.frequent_values(catalog, CATALOG_PROFILE_COLUMNS, 2)


def play_frequent(log: DataFrame) -> DataFrame:
    """Five commonest user ids, levels and play times among plays."""
    plays = star.plays(log).select(
        "userId", "level", quality.play_timestamp_text("ts").alias("timestamp")
    )
    return quality.frequent_values(plays, ["userId", "level", "timestamp"], 5)


def blank_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-blank, blank and NULL counts of the six inspected text columns."""
    return quality.blank_profile(catalog, "song_records", CATALOG_PROFILE_COLUMNS).unionByName(
        quality.blank_profile(star.plays(log), "plays", PLAY_PROFILE_COLUMNS)
    )


def null_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Present and missing values of the play time and the star tables' required columns.

    The songplays figures come from weighted plays: each play stands for
    the fact rows it produces, so the fact is never materialised here.
    """
    plays = star.plays(log)
    songs = star.songs_dimension(catalog)
    artists = star.artists_dimension(catalog)
    time = star.time_dimension(log)
    weighted = _weighted_fact_columns(log, catalog)
    return (
        quality.null_profile(plays, "plays", ["ts"])
        .unionByName(quality.null_profile(songs, "songs", ["title", "artist_id"]))
        .unionByName(quality.null_profile(artists, "artists", ["name"]))
        .unionByName(quality.null_profile(time, "time", ["start_time"]))
        .unionByName(
            quality.null_profile(
                weighted, "songplays", ["start_time", "user_id", "level", "session_id"], weight="weight"
            )
        )
    )


def _weighted_fact_columns(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where the fact columns of the null profile are filled (1) or NULL, weighted by fact rows.

    Plays are counted per artist and combination before they meet the catalog.
    """
    columns = {
        "start_time": event_time("ts"),
        "user_id": parse_user_id("userId"),
        "level": F.col("level"),
        "session_id": F.col("sessionId"),
    }
    filled = [F.when(value.isNotNull(), F.lit(1)).alias(name) for name, value in columns.items()]
    counted = star.eligible_plays(log).groupBy("artist", *filled).agg(F.count(F.lit(1)).alias("plays"))
    joined = counted.join(reports.catalog_weights(catalog), "artist")
    return joined.withColumn("weight", F.col("plays") * F.col("weight"))


def contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared rule on the five star tables (19 rules)."""
    out = None
    for contract in STAR_TABLES:
        part = quality.check_contract(tables[contract.name], contract)
        out = part if out is None else out.unionByName(part)
    return out


# (spark, data_dir) jobs ---------------------------------------------------


def catalog_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two commonest values of song_id, title, artist_id and artist_name in the catalog."""
    prepare(spark)
    return catalog_frequent(read_catalog(spark, data_dir))


def play_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five commonest user ids, levels and play times (UTC, milliseconds) among plays."""
    prepare(spark)
    return play_frequent(read_events(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing values of the play time and of the star tables' required columns."""
    prepare(spark)
    return null_counts(read_events(spark, data_dir), read_catalog(spark, data_dir))


def check_star_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the star tables as the ETL stored them from the current inputs."""
    root = stored_star_root(spark, data_dir)
    return contract_violations({c.name: read_star(spark, root, c.name) for c in STAR_TABLES})


def play_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per level, NULL and '' as their own values, plus a grand-total row."""
    prepare(spark)
    return quality.level_cube(star.plays(read_events(spark, data_dir)))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines and lines repeating an identical line."""
    prepare(spark)
    return quality.duplicate_lines(read_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, lines from before the file's date and the largest lag in days."""
    prepare(spark)
    return quality.late_lines(read_events(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column of the raw catalog and log."""
    prepare(spark)
    return quality.approx_cardinality(read_catalog(spark, data_dir), "song_records").unionByName(
        quality.approx_cardinality(read_events(spark, data_dir), "listen_events")
    )


def validate_catalog(spark: SparkSession, catalog: DataFrame, out_root: str) -> DataFrame:
    """Tag each catalog record with its outcome, store the quarantined ones, count outcomes.

    Quarantined records keep all their fields plus outcome and track_path
    under `out_root/quarantine`; the counts are read back from the source.
    """
    tagged = catalog.withColumn("outcome", quality.catalog_outcome())
    tagged.where(F.col("outcome") != "accepted").write.mode("overwrite").parquet(f"{out_root}/quarantine")
    return quality.outcome_counts(tagged)


def validate_events(spark: SparkSession, log: DataFrame, out_root: str) -> DataFrame:
    """Tag each log line with its outcome and store all lines split by outcome.

    `out_root/lines/outcome=accepted` holds the accepted lines; every other
    outcome folder is quarantine, each line with its log_file.  The counts
    are computed from what was stored.  A partitioned write sorts its rows, so only
    the quarantine is written that way, not the many accepted lines.
    """
    tagged = log.withColumn("outcome", quality.event_outcome())
    path = f"{out_root}/lines"
    tagged.where("outcome <> 'accepted'").write.mode("overwrite").partitionBy("outcome").parquet(path)
    tagged.where("outcome = 'accepted'").drop("outcome").write.mode("overwrite").parquet(f"{path}/outcome=accepted")
    stored = spark.read.schema(tagged.schema).parquet(path)
    return quality.outcome_counts(stored)


def validate_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of catalog validation; quarantined records are stored with their outcome."""
    prepare(spark)
    root = job_root(spark, data_dir, "validate_catalog_records")
    return validate_catalog(spark, read_catalog(spark, data_dir), root)


def validate_and_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of log-line validation; lines are stored split by outcome."""
    prepare(spark)
    root = job_root(spark, data_dir, "validate_and_quarantine_events")
    return validate_events(spark, read_events(spark, data_dir), root)


def audit_star(spark: SparkSession, star_root: str) -> DataFrame:
    """Per stored table: rows read back, data files holding them and the column names read back."""
    parts = []
    for contract in STAR_TABLES:
        table = read_star(spark, star_root, contract.name, file_column="_file")
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("_file").alias("files"),
            ).select(
                F.lit(contract.name).alias("table"),
                "rows",
                "files",
                F.lit(",".join(c for c in table.columns if c != "_file")).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star tables, then audit what storage holds."""
    return audit_star(spark, stored_star_root(spark, data_dir))


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality entry job: all quality counts in one long table (check, source, column, value, count)."""
    prepare(spark)
    log, catalog = read_events(spark, data_dir), read_catalog(spark, data_dir)
    root = stored_star_root(spark, data_dir)
    freq = catalog_frequent(catalog).select(
        F.lit("frequent").alias("check"), F.lit("song_records").alias("source"), "column", "value", "count"
    ).unionByName(
        play_frequent(log).select(
            F.lit("frequent").alias("check"), F.lit("plays").alias("source"), "column", "value", "count"
        )
    )
    blanks = blank_counts(log, catalog)
    blank_rows = None
    for check in ("nonblank", "blank", "nulls"):
        part = blanks.select(
            F.lit(check).alias("check"), "source", "column", F.lit(None).cast("string").alias("value"),
            F.col(check).cast("bigint").alias("count"),
        )
        blank_rows = part if blank_rows is None else blank_rows.unionByName(part)
    nulls = null_counts(log, catalog)
    null_rows = None
    for check in ("non_null", "nulls"):
        part = nulls.select(
            F.lit(check).alias("check"), F.col("table").alias("source"), "column",
            F.lit(None).cast("string").alias("value"), F.col(check).cast("bigint").alias("count"),
        )
        null_rows = part if null_rows is None else null_rows.unionByName(part)
    table_rows = star_row_counts(spark, root).select(
        F.lit("rows").alias("check"), F.col("table").alias("source"),
        F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"),
        F.col("rows").cast("bigint").alias("count"),
    )
    return freq.unionByName(blank_rows).unionByName(null_rows).unionByName(table_rows)
