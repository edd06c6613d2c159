"""Reference SQL (DuckDB dialect) stating what each quality job returns."""

from tunelake.plans.star_sql import (
    ARTISTS_DIMENSION_SQL,
    FACT_CTE,
    FACT_ROWS_CTE,
    SONGS_CTE,
    START_TIME_SQL,
    STAR_ROW_COUNTS_SQL,
    TIME_DIMENSION_SQL,
    USER_ID_SQL,
    USERS_DIMENSION_SQL,
)


def _frequent_sql(source: str, columns: list[tuple[str, str]], k: int) -> str:
    parts = " UNION ALL ".join(
        f"""SELECT '{name}' AS "column", CAST({expr} AS VARCHAR) AS value FROM {source}""" for name, expr in columns
    )
    return f"""
WITH long AS ({parts}),
counts AS (
  SELECT "column", value, CAST(count(*) AS BIGINT) AS count FROM long
  WHERE value IS NOT NULL AND value NOT IN ('NONE', 'Adjustment')
  GROUP BY "column", value
)
SELECT "column", value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rn FROM counts
) WHERE rn <= {k}
"""


CATALOG_FREQUENT_VALUES_SQL = _frequent_sql(
    "song_records", [(c, c) for c in ("song_id", "title", "artist_id", "artist_name")], 2
)

PLAYS_SQL = "(SELECT * FROM listen_events WHERE page = 'NextSong')"

PLAY_FREQUENT_VALUES_SQL = _frequent_sql(
    PLAYS_SQL,
    [("userId", "userId"), ("level", "level"),
     ("timestamp", f"strftime({START_TIME_SQL}, '%Y-%m-%d %H:%M:%S.%g')")],
    5,
)


def _blank_sql(source_name: str, source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{source_name}' AS source, '{c}' AS "column",
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS BIGINT) AS nonblank,
  CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls
FROM {source}"""
        for c in columns
    )


BLANK_PROFILE_SQL = (
    _blank_sql("song_records", "song_records", ["song_id", "title", "artist_id", "artist_name"])
    + " UNION ALL "
    + _blank_sql("plays", PLAYS_SQL, ["userId", "level"])
)


def _null_sql(table: str, source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS "table", '{c}' AS "column",
  CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) - count({c}) AS BIGINT) AS nulls
FROM {source}"""
        for c in columns
    )


NULL_PROFILE_SQL = f"""
WITH {FACT_ROWS_CTE.strip()}, {SONGS_CTE.strip()},
artists AS ({ARTISTS_DIMENSION_SQL}),
time AS ({TIME_DIMENSION_SQL})
{_null_sql('plays', PLAYS_SQL, ['ts'])}
UNION ALL {_null_sql('songs', 'songs', ['title', 'artist_id'])}
UNION ALL {_null_sql('artists', 'artists', ['name'])}
UNION ALL {_null_sql('time', 'time', ['start_time'])}
UNION ALL {_null_sql('songplays', 'fact_rows', ['start_time', 'user_id', 'level', 'session_id'])}
"""


def _unique_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS "table", 'unique' AS rule, '{key}' AS "column",
  CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"""


def _not_null_sql(table: str, col: str) -> str:
    return f"""SELECT '{table}', 'not_null', '{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {table}"""


CHECK_STAR_CONTRACTS_SQL = f"""
WITH {FACT_CTE.strip()}, {SONGS_CTE.strip()},
artists AS ({ARTISTS_DIMENSION_SQL}),
users AS ({USERS_DIMENSION_SQL}),
time AS ({TIME_DIMENSION_SQL}),
songplays AS (SELECT * FROM fact)
{_unique_sql('songs', 'song_id')}
UNION ALL {_not_null_sql('songs', 'song_id')}
UNION ALL {_not_null_sql('songs', 'title')}
UNION ALL {_not_null_sql('songs', 'artist_id')}
UNION ALL {_unique_sql('artists', 'artist_id')}
UNION ALL {_not_null_sql('artists', 'artist_id')}
UNION ALL {_not_null_sql('artists', 'name')}
UNION ALL {_unique_sql('users', 'user_id')}
UNION ALL {_not_null_sql('users', 'user_id')}
UNION ALL {_not_null_sql('users', 'level')}
UNION ALL SELECT 'users', 'max_length_1', 'gender', CAST(count(*) FILTER (WHERE length(gender) > 1) AS BIGINT) FROM users
UNION ALL {_unique_sql('time', 'start_time')}
UNION ALL {_not_null_sql('time', 'start_time')}
UNION ALL {_unique_sql('songplays', 'songplay_id')}
UNION ALL {_not_null_sql('songplays', 'songplay_id')}
UNION ALL {_not_null_sql('songplays', 'start_time')}
UNION ALL {_not_null_sql('songplays', 'user_id')}
UNION ALL {_not_null_sql('songplays', 'level')}
UNION ALL {_not_null_sql('songplays', 'session_id')}
"""

INGEST_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM listen_events
"""

PLAY_LEVEL_CUBE_SQL = f"""
SELECT level, false AS is_total, CAST(count(*) AS BIGINT) AS count FROM {PLAYS_SQL} GROUP BY level
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT) FROM {PLAYS_SQL}
"""

LOG_COLUMNS = (
    "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, "
    "registration, sessionId, song, status, ts, userAgent, userId, log_file"
)

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT log_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated
FROM (SELECT {LOG_COLUMNS}, count(*) AS n FROM listen_events GROUP BY ALL)
GROUP BY log_file
"""

LATE_EVENT_REPORT_SQL = f"""
WITH lines AS (
  SELECT log_file,
         CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) AS file_day,
         CAST({START_TIME_SQL} AS DATE) AS ts_day, ts
  FROM listen_events
)
SELECT log_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND ts_day < file_day) AS BIGINT) AS late,
       CAST(coalesce(max(file_day - ts_day) FILTER (WHERE ts IS NOT NULL AND ts_day < file_day), 0) AS INTEGER)
         AS max_days_late
FROM lines GROUP BY log_file
"""

VALIDATE_CATALOG_RECORDS_SQL = """
SELECT outcome, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE
    WHEN song_id IS NULL OR song_id = '' THEN 'no_song_id'
    WHEN title IS NULL OR title = '' THEN 'no_title'
    WHEN artist_id IS NULL OR artist_id = '' THEN 'no_artist_id'
    WHEN artist_name IS NULL OR artist_name = '' THEN 'no_artist_name'
    ELSE 'accepted' END AS outcome
  FROM song_records
) GROUP BY outcome
"""

EVENT_OUTCOME_SQL = f"""CASE
    WHEN artist IS NULL AND auth IS NULL AND firstName IS NULL AND gender IS NULL AND itemInSession IS NULL
     AND lastName IS NULL AND length IS NULL AND level IS NULL AND location IS NULL AND method IS NULL
     AND page IS NULL AND registration IS NULL AND sessionId IS NULL AND song IS NULL AND status IS NULL
     AND ts IS NULL AND userAgent IS NULL AND userId IS NULL THEN 'unparseable'
    WHEN page IS DISTINCT FROM 'NextSong' THEN 'accepted'
    WHEN ts IS NULL THEN 'no_time'
    WHEN sessionId IS NULL OR sessionId = '' THEN 'no_session'
    WHEN ({USER_ID_SQL}) IS NULL THEN 'bad_user'
    WHEN level IS NULL OR level = '' THEN 'no_level'
    ELSE 'accepted' END"""

VALIDATE_AND_QUARANTINE_EVENTS_SQL = f"""
SELECT outcome, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT {EVENT_OUTCOME_SQL} AS outcome FROM listen_events
) GROUP BY outcome
"""

AUDIT_COLUMNS = {
    "songs": "song_id,title,artist_id,year,duration",
    "artists": "artist_id,name,location,latitude,longitude",
    "users": "user_id,first_name,last_name,gender,level",
    "time": "start_time,hour,day,week,month,year,weekday",
    "songplays": "songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,user_agent,year,month",
}

# Row counts of the stored tables, the figures the audit and the quality report read back.
STAR_ROWS_SQL = STAR_ROW_COUNTS_SQL

STAR_QUALITY_REPORT_SQL = f"""
SELECT 'frequent' AS "check", 'song_records' AS source, "column", value, count FROM ({CATALOG_FREQUENT_VALUES_SQL})
UNION ALL SELECT 'frequent', 'plays', "column", value, count FROM ({PLAY_FREQUENT_VALUES_SQL})
UNION ALL SELECT 'nonblank', source, "column", NULL, nonblank FROM ({BLANK_PROFILE_SQL})
UNION ALL SELECT 'blank', source, "column", NULL, blank FROM ({BLANK_PROFILE_SQL})
UNION ALL SELECT 'nulls', source, "column", NULL, nulls FROM ({BLANK_PROFILE_SQL})
UNION ALL SELECT 'non_null', "table", "column", NULL, non_null FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'nulls', "table", "column", NULL, nulls FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'rows', "table", NULL, NULL, rows FROM ({STAR_ROW_COUNTS_SQL})
"""
