"""Declared shape of every table the lake reads or writes.

One contract per table drives reading (schemas are given, never inferred),
writing (partition columns) and checking (keys, required columns, length
limits).  Raw inputs keep every field nullable; the star tables keep the
column order that downstream readers and the relational export expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw song catalog: one JSON record per track file.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.FloatType()),
        T.StructField("artist_longitude", T.FloatType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.FloatType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Raw page-event log: one JSON line per event.  registration is epoch
# milliseconds and is read as double so that it keeps full precision.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.FloatType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

LOG_FIELDS = [f.name for f in LOG_SCHEMA.fields]
CATALOG_FIELDS = [f.name for f in CATALOG_SCHEMA.fields]

# Landed copies of the raw inputs carry the file each record came from.
SONG_RECORDS_SCHEMA = T.StructType(
    CATALOG_SCHEMA.fields + [T.StructField("track_path", T.StringType())]
)
CATALOG_UPDATES_SCHEMA = T.StructType(
    SONG_RECORDS_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())]
)
LISTEN_EVENTS_SCHEMA = T.StructType(
    LOG_SCHEMA.fields + [T.StructField("log_file", T.StringType())]
)

SONGS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.FloatType()),
    ]
)
ARTISTS_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
    ]
)
USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)
TIME_SCHEMA = T.StructType(
    [
        T.StructField("start_time", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
    ]
)
SONGPLAYS_SCHEMA = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class TableContract:
    """Columns, key, required columns, length limits and storage layout of a star table."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    single_file: bool = False

    @property
    def columns(self) -> list[str]:
        """Column names in declared order."""
        return [f.name for f in self.schema.fields]


SONGS = TableContract(
    "songs", SONGS_SCHEMA, key="song_id", required=("title", "artist_id"),
    partition_by=("year", "artist_id"),
)
ARTISTS = TableContract("artists", ARTISTS_SCHEMA, key="artist_id", required=("name",))
USERS = TableContract(
    "users", USERS_SCHEMA, key="user_id", required=("level",),
    max_length={"gender": 1}, single_file=True,
)
TIME = TableContract("time", TIME_SCHEMA, key="start_time", partition_by=("year", "month"))
SONGPLAYS = TableContract(
    "songplays", SONGPLAYS_SCHEMA, key="songplay_id",
    required=("start_time", "user_id", "level", "session_id"),
    partition_by=("year", "month"),
)

# The five star tables in the order they are built and reported.
STAR_TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)
STAR_BY_NAME = {c.name: c for c in STAR_TABLES}

# Raw inputs as landed Parquet tables, by name.
INPUT_SCHEMAS = {
    "song_records": SONG_RECORDS_SCHEMA,
    "catalog_updates": CATALOG_UPDATES_SCHEMA,
    "listen_events": LISTEN_EVENTS_SCHEMA,
}
