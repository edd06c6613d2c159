"""Builders of the five star tables and the variants of the fact table.

All builders are DataFrame -> DataFrame and lazy.  Inputs are the raw
catalog (song_records columns) and the raw event log (listen_events
columns); the output column orders are the contracts' orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.contracts import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from tunelake.functions.expressions import (
    all_filled,
    calendar_parts,
    event_time,
    is_filled,
    is_play,
    parse_user_id,
)
from tunelake.operators.dedupe import first_per_key
from tunelake.operators.dense_ids import with_dense_ids

FACT_COLUMNS = [c for c in SONGPLAYS.columns if c != "songplay_id"]
# About the most catalog records that one row carries.
LISTED_RECORDS = 1_000


def plays(log: DataFrame) -> DataFrame:
    """Log lines whose page is exactly 'NextSong'."""
    return log.where(is_play("page"))


def eligible_plays(log: DataFrame) -> DataFrame:
    """Plays that can enter the fact table: a time and a non-blank session."""
    return plays(log).where(F.col("ts").isNotNull() & is_filled("sessionId"))


def songs_dimension(catalog: DataFrame) -> DataFrame:
    """One valid catalog record per song id.

    Records need a non-blank song_id, title and artist_id; validation comes
    before choosing, so a blank copy never displaces a good one.  Among the
    valid records of a song the first by title, artist_id, year, duration
    (NULLs last) wins; values are copied unchanged.
    """
    valid = catalog.where(all_filled("song_id", "title", "artist_id"))
    return first_per_key(valid, ["song_id"], ["title", "artist_id", "year", "duration"]).select(
        *SONGS.columns
    )


def artists_dimension(catalog: DataFrame) -> DataFrame:
    """One valid catalog record per artist id (non-blank artist_id and artist_name).

    The first record by name, location, latitude, longitude (NULLs last)
    supplies the attributes.  Artists sharing a name keep separate rows.
    """
    valid = catalog.where(all_filled("artist_id", "artist_name"))
    first = first_per_key(
        valid,
        ["artist_id"],
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).select(*ARTISTS.columns)


def latest_user_rows(log: DataFrame) -> DataFrame:
    """Per userId text, its latest play: ts descending (NULL last), then names, gender, level.

    Returns userId, ts and the chosen attributes; this is also the state a
    stream or an incremental load keeps per user.
    """
    candidates = plays(log).where(is_filled("userId"))
    return first_per_key(
        candidates,
        ["userId"],
        ["ts", "firstName", "lastName", "gender", "level"],
        descending=("ts",),
    )


def users_from_latest(latest: DataFrame, *extra: str) -> DataFrame:
    """Project per-user latest rows to the users table, with `extra` columns behind."""
    return latest.select(
        parse_user_id("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *extra,
    ).select(*USERS.columns, *extra)


def users_dimension(log: DataFrame) -> DataFrame:
    """One row per distinct userId text among plays, with its latest play's attributes.

    user_id is the text read as a decimal bigint ('07' gives 7, other text
    gives NULL), so '7' and '07' are two rows with user_id 7.
    """
    return users_from_latest(latest_user_rows(log))


def with_calendar(df: DataFrame, ts_col: str = "start_time") -> DataFrame:
    """Add the time dimension's calendar parts of a timestamp column."""
    return df.withColumns(calendar_parts(ts_col))


def time_from_instants(instants: DataFrame) -> DataFrame:
    """Time rows for a frame with one start_time column (duplicates allowed)."""
    return with_calendar(instants.select("start_time").distinct()).select(*TIME.columns)


def time_dimension(log: DataFrame) -> DataFrame:
    """Calendar parts of every distinct play instant, matched to the catalog or not."""
    timed = plays(log).where(F.col("ts").isNotNull())
    return time_from_instants(timed.select(event_time("ts").alias("start_time")))


def _play_columns(p: DataFrame) -> DataFrame:
    """Fact columns that come from the play side, plus the match keys."""
    return p.select(
        event_time("ts").alias("start_time"),
        parse_user_id("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "song",
    )


def _finish_fact(rows: DataFrame) -> DataFrame:
    st = F.col("start_time")
    return rows.withColumns({"year": F.year(st), "month": F.month(st)}).select(*FACT_COLUMNS)


def fact_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays rows without ids: every eligible play paired with every catalog record of its artist.

    The match is on exact artist text only, titles are not compared, so one
    play yields one row per catalog record of its artist (repeated records
    included) and unmatched plays yield none.
    """
    p = _play_columns(eligible_plays(log))
    c = catalog.select(
        F.col("artist_name").alias("artist"), "song_id", "artist_id"
    ).where(F.col("artist").isNotNull())
    return _finish_fact(p.join(c, "artist", "inner"))


def number_fact(
    rows: DataFrame, lead_weights: DataFrame | None = None, copies: str | None = None, folded: str | None = None
) -> DataFrame:
    """Add songplay_id: dense from 1 by start_time, then every other column, NULLs last.

    `lead_weights` (start_time, weight) may state the rows per instant more
    cheaply than the rows themselves; `copies` names a column saying how
    many identical rows each row stands for, and `folded` one with lists of catalog records.
    """
    return with_dense_ids(rows, "songplay_id", FACT_COLUMNS, lead_weights, copies=copies, folded=folded).select(
        *SONGPLAYS.columns
    )


def fact_rows_per_instant(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(start_time, weight): fact rows per play instant, from plays weighted by fan-out."""
    per_artist = (
        catalog.where(F.col("artist_name").isNotNull())
        .groupBy(F.col("artist_name").alias("artist"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return (
        eligible_plays(log)
        .select("artist", event_time("ts").alias("start_time"))
        .join(per_artist, "artist", "inner")
        .select("start_time", "weight")
    )


def record_lists(catalog: DataFrame) -> DataFrame:
    """(artist, _records): the distinct song and artist ids of each artist text, sorted, with their counts.

    An artist with very many records has several lists.
    """
    ids = ["song_id", "artist_id"]
    records = (
        catalog.select(F.col("artist_name").alias("artist"), *ids)
        .where(F.col("artist").isNotNull())
        .groupBy("artist", *ids)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # at most one row per LISTED_RECORDS of the catalog
    long = records.groupBy("artist").agg(F.count(F.lit(1)).alias("_songs")).where(F.col("_songs") > LISTED_RECORDS)
    lists = F.coalesce(F.ceil(F.col("_songs") / LISTED_RECORDS), F.lit(1))
    placed = records.join(F.broadcast(long), "artist", "left").withColumn("_list", F.pmod(F.xxhash64(*ids), lists))
    earlier = (
        Window.partitionBy("artist", "_list")
        .orderBy(*[F.asc_nulls_last(c) for c in ids])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = placed.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    element = F.struct("_before", "_rows", *ids)
    return counted.groupBy("artist", "_list").agg(F.sort_array(F.collect_list(element)).alias("_records")).drop("_list")


def plays_with_records(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays with `_plays`, how often each occurs, and `_records`, the catalog records of its artist.

    Identical plays and identical catalog records are counted on their own
    (both counts combine map-side) before the join, so repeated rows are never
    shuffled one by one, and the texts of a play not once per record.
    """
    p = _play_columns(eligible_plays(log)).drop("song")
    play_groups = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("_plays"))
    st = F.col("start_time")
    joined = play_groups.join(record_lists(catalog), "artist", "inner").drop("artist")
    return joined.withColumns({"year": F.year(st), "month": F.month(st)})


def songplays_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplays fact table with dense surrogate keys.

    The ids are placed from per-instant counts of weighted plays.  Plays are sorted and
    numbered with the list of their catalog records, and become fact rows after that.
    """
    return number_fact(
        plays_with_records(log, catalog), fact_rows_per_instant(log, catalog), copies="_plays", folded="_records"
    )


def song_per_artist_title(catalog: DataFrame) -> DataFrame:
    """One catalog song per (artist_name, title): smallest song_id, then smallest artist_id."""
    keyed = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    return first_per_key(keyed, ["artist_name", "title"], ["song_id", "artist_id"])


def by_song_rows(log: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    """Eligible plays joined ('inner' or 'left') to one catalog song per (artist, title), without ids."""
    p = _play_columns(eligible_plays(log))
    c = song_per_artist_title(catalog).select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), "song_id", "artist_id"
    )
    return _finish_fact(p.join(c, ["artist", "song"], how))


def _instants(plays_df: DataFrame, weight=None) -> DataFrame:
    """(start_time, weight) per play: the output rows each play stands for, for placing ids."""
    return plays_df.select(
        event_time("ts").alias("start_time"),
        (weight if weight is not None else F.lit(1).cast("bigint")).alias("weight"),
    )


def songplays_by_song(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact variant: each eligible play matched on artist and title to at most one song."""
    keys = song_per_artist_title(catalog).select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song")
    )
    matched = eligible_plays(log).join(keys, ["artist", "song"], "left_semi")
    return number_fact(by_song_rows(log, catalog, "inner"), _instants(matched))


def songplays_keep_unmatched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact variant with exactly one row per eligible play; unmatched plays get NULL ids."""
    return number_fact(by_song_rows(log, catalog, "left"), _instants(eligible_plays(log)))


def strict_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact with every declared required-field test applied, renumbered densely."""
    strict_log = log.where(
        is_filled("userId") & parse_user_id("userId").isNotNull() & is_filled("level")
    )
    return songplays_fact(strict_log, catalog)


def matched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Eligible plays whose artist has at least one catalog record (a semi-join, no fan-out)."""
    artists = catalog.select(F.col("artist_name").alias("artist")).where(F.col("artist").isNotNull())
    return eligible_plays(log).join(artists, "artist", "left_semi")


def time_dimension_fact_only(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Time rows for the instants that occur in the songplays fact only."""
    return time_from_instants(matched_plays(log, catalog).select(event_time("ts").alias("start_time")))
