"""Reports answered from stored summaries of the log, so a new day costs one day's scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.expressions import event_time, is_play, parse_user_id
from tunelake.operators import quality, reports, star
from tunelake.plans.quality_jobs import CATALOG_PROFILE_COLUMNS, PLAY_PROFILE_COLUMNS
from tunelake.session import job_root, prepare
from tunelake.sources.markers import input_job_root
from tunelake.sources.summaries import log_summary
from tunelake.sources.tables import read_catalog

# 2**16 registers estimate a distinct count with a standard error of 0.4 %.
SKETCH_SIZE = 16
# Counts of an artist are off by at most about 1 / 1,400 of a day's plays, and exact up to this many artists a day.
ARTISTS_TRACKED = 5_000
EARLIER_DELIVERIES = 7


def listener_sketches(log: DataFrame) -> DataFrame:
    """(day, listeners): a sketch of the people who played a song on each date."""
    users = star.plays(log).where("ts IS NOT NULL").select(
        F.to_date(event_time("ts")).alias("day"), parse_user_id("userId").alias("user_id")
    )
    return users.where("user_id IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("listeners"))


def listeners_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct listeners of every date, of the 7 dates that end with it and of the 28."""
    days = sketches.groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ahead")
    reached = days.select("listeners", "day", ahead).withColumn("day", F.date_add("day", F.col("ahead")))

    def within(period: int, name: str):
        sketch = F.hll_union_agg(F.when(F.col("ahead") < period, F.col("listeners")))
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(name)

    periods = reached.groupBy("day").agg(within(1, "daily"), within(7, "weekly"), within(28, "monthly"))
    return periods.join(days.select("day"), "day", "left_semi")


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who listened on each date, in the 7 dates up to it and in the 28, within 3 %."""
    prepare(spark)
    root = job_root(spark, data_dir, "listener_sketches")
    return listeners_per_period(log_summary(spark, data_dir, root, listener_sketches))


def file_figures(log: DataFrame) -> DataFrame:
    """Per log file: its lines, the accepted ones, the plays, and how often their text columns are filled or blank."""
    return log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(quality.event_outcome() == "accepted").alias("accepted"),
        F.count_if(is_play("page")).alias("plays"),
        *quality.blank_counters(PLAY_PROFILE_COLUMNS, is_play("page")),
    )


def stored_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of all landed log files; a file that was spread over several deliveries has several rows."""
    return log_summary(spark, data_dir, job_root(spark, data_dir, "file_figures"), file_figures)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read from the log and the plays among them."""
    prepare(spark)
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("rows", "events"), ("plays", "plays"))]
    return stored_figures(spark, data_dir).agg(*total)


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank, blank and NULL counts of four catalog and two play text columns."""
    prepare(spark)
    figures = stored_figures(spark, data_dir)
    total = figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures.columns if "__" in c])
    return quality.blank_profile(read_catalog(spark, data_dir), "song_records", CATALOG_PROFILE_COLUMNS).unionByName(
        quality.blank_rows(total, "plays", PLAY_PROFILE_COLUMNS)
    )


def delivery_report(figures: DataFrame) -> DataFrame:
    """Figures per delivery date, and whether its accepted lines are far from the usual number.

    Usual is the median of the seven deliveries before; without seven it is NULL and nothing is unusual.
    """
    days = figures.groupBy(quality.file_date().alias("day")).agg(
        F.count_distinct("log_file").alias("files"), F.sum("rows").alias("rows"), F.sum("accepted").alias("accepted")
    ).where("day IS NOT NULL")
    # one row per delivery date, so a window over all of them stays small
    earlier = F.collect_list("accepted").over(Window.orderBy("day").rowsBetween(-EARLIER_DELIVERIES, -1))
    middle = F.array_sort(earlier)[EARLIER_DELIVERIES // 2]
    report = days.withColumn("usual", F.when(F.size(earlier) == EARLIER_DELIVERIES, middle))
    far = (F.col("accepted") * 2 < F.col("usual")) | (F.col("accepted") > F.col("usual") * 2)
    return report.withColumn("unusual", F.coalesce(far, F.lit(False)))


def watch_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and accepted lines of the log per delivery date, with unusual dates marked."""
    prepare(spark)
    return delivery_report(stored_figures(spark, data_dir))


def approx_sessions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per weekday, merged from a sketch per date and within 3 %."""
    prepare(spark)
    catalog = read_catalog(spark, data_dir)

    def sketches(log: DataFrame) -> DataFrame:
        sessions = reports.weekday_sessions(star.matched_plays(log, catalog), "ts")
        return sessions.groupBy(F.to_date(event_time("ts")).alias("date"), "day").agg(
            F.hll_sketch_agg("session_id", SKETCH_SIZE).alias("sessions")
        )

    # which plays reach the fact depends on the catalog, so another catalog has its own summary
    root = input_job_root(spark, data_dir, "session_sketches", ["song_records"])
    merged = log_summary(spark, data_dir, root, sketches).groupBy("day").agg(F.hll_union_agg("sessions").alias("sessions"))
    return merged.select("day", F.hll_sketch_estimate("sessions").alias("sessions")).orderBy(F.desc("sessions"), F.asc("day"))


def artist_summaries(log: DataFrame) -> DataFrame:
    """(day, artists): a summary of the most-played artists of each date."""
    played = star.eligible_plays(log).where("artist IS NOT NULL").groupBy(F.to_date(event_time("ts")).alias("day"))
    return played.agg(F.expr(f"approx_top_k_accumulate(artist, {ARTISTS_TRACKED})").alias("artists"))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-played titles with estimated counts, from the stored summaries of each date's artists."""
    prepare(spark)
    summaries = log_summary(spark, data_dir, job_root(spark, data_dir, "artist_summaries"), artist_summaries)
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(artists, {ARTISTS_TRACKED}), {ARTISTS_TRACKED})")
    artists = summaries.agg(top.alias("top")).select(F.inline("top").alias("artist", "plays"))
    catalog = read_catalog(spark, data_dir)
    weights = reports.song_weights_of_artists(artists, catalog)
    return reports.top_titles(reports.title_counts(weights, star.songs_dimension(catalog)))
