"""Report jobs over landed inputs and over stored star tables.

The report queries over raw inputs use the weighted form of
`tunelake.operators.reports`: counts equal those over the songplays fact,
but the fan-out of plays to catalog records is never materialised.
`analytics_reports` is the analysis entry job and reads the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import reports, star
from tunelake.plans.star_jobs import stored_star_root
from tunelake.session import prepare
from tunelake.sources.tables import read_catalog, read_events, read_star


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return reports.counted_plays(read_events(spark, data_dir), read_catalog(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact rows per weekday, busiest first."""
    return reports.busiest_days(_weighted(spark, data_dir))


def busiest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact rows per half-hour label from 05:00 on."""
    return reports.busiest_periods(_weighted(spark, data_dir))


def busiest_periods_from_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half-hour report from 01:00 on."""
    return reports.busiest_periods(_weighted(spark, data_dir), lo="01:00")


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday's share of fact rows with running start and end shares."""
    return reports.weekday_shares(busiest_days(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles with the most songplays fact rows."""
    prepare(spark)
    log, catalog = read_events(spark, data_dir), read_catalog(spark, data_dir)
    counts = reports.title_counts(reports.song_weights(log, catalog), star.songs_dimension(catalog))
    return reports.top_titles(counts)


def top_songs_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles with the most true plays (one catalog song per play)."""
    prepare(spark)
    log, catalog = read_events(spark, data_dir), read_catalog(spark, data_dir)
    counts = reports.title_counts(reports.song_weights_by_play(log, catalog), star.songs_dimension(catalog))
    return reports.top_titles(counts)


def sessions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listening sessions per weekday."""
    prepare(spark)
    matched = star.matched_plays(read_events(spark, data_dir), read_catalog(spark, data_dir))
    return reports.sessions_by_day(matched)


def reports_over_star(spark: SparkSession, star_root: str) -> DataFrame:
    """The three business reports in long form over stored songs and songplays tables."""
    fact = read_star(spark, star_root, "songplays")
    songs = read_star(spark, star_root, "songs")
    weighted = reports.fact_as_weighted(fact)
    days = reports.busiest_days(weighted)
    periods = reports.busiest_periods(weighted)
    titles = reports.top_songs_from_fact(fact, songs)
    return (
        reports.long_form("busiest_days", days, "day", reports.day_order())
        .unionByName(reports.long_form("busiest_periods", periods, "period", [F.asc("period")]))
        .unionByName(reports.long_form("top_songs", titles, "title", [F.desc("count"), F.asc("title")]))
    )


def analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis entry job: build and store the star tables, then report from the stored copies."""
    root = stored_star_root(spark, data_dir)
    return reports_over_star(spark, root)
