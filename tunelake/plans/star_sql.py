"""Reference SQL (DuckDB dialect) stating what each star-table query returns.

Each constant is a self-contained query over the landed tables registered
as views `song_records`, `catalog_updates` and `listen_events`.  The tests
run them in DuckDB and compare their rows with the Spark jobs' rows; they
state results with plain windows and joins, not with the jobs' designs.
"""

# Shared pieces: the play filter, the parsed user id and the play instant.
USER_ID_SQL = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS BIGINT) END"
START_TIME_SQL = "make_timestamp(ts * 1000)"

ELIGIBLE_PLAYS_CTE = """
eligible AS (
  SELECT * FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL AND sessionId <> ''
)"""

SONGS_CTE = """
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (
      PARTITION BY song_id ORDER BY title, artist_id, year NULLS LAST, duration NULLS LAST) AS rn
    FROM song_records
    WHERE song_id <> '' AND title <> '' AND artist_id <> ''
  ) WHERE rn = 1
)"""

FACT_ROWS_CTE = f"""
{ELIGIBLE_PLAYS_CTE.strip()},
fact_rows AS (
  SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level,
         s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent,
         CAST(year({START_TIME_SQL}) AS INTEGER) AS year, CAST(month({START_TIME_SQL}) AS INTEGER) AS month
  FROM eligible e JOIN song_records s ON e.artist = s.artist_name
)"""

FACT_ORDER = "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, year, month"

FACT_CTE = f"""
{FACT_ROWS_CTE.strip()},
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY {FACT_ORDER}) AS BIGINT) AS songplay_id, *
  FROM fact_rows
)"""

SONGS_DIMENSION_SQL = f"WITH {SONGS_CTE.strip()} SELECT * FROM songs"

ARTISTS_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY artist_name, artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn
  FROM song_records WHERE artist_id <> '' AND artist_name <> ''
) WHERE rn = 1
"""

USERS_DIMENSION_SQL = f"""
SELECT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC NULLS LAST, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
) WHERE rn = 1
"""

TIME_PARTS = """
  start_time,
  CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year,
  CAST(dayofweek(start_time) + 1 AS VARCHAR) AS weekday"""

TIME_DIMENSION_SQL = f"""
SELECT {TIME_PARTS}
FROM (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

TIME_DIMENSION_FACT_ONLY_SQL = f"""
WITH {FACT_ROWS_CTE.strip()}
SELECT {TIME_PARTS}
FROM (SELECT DISTINCT start_time FROM fact_rows)
"""

SONGPLAYS_FACT_SQL = f"WITH {FACT_CTE.strip()} SELECT * FROM fact"

BY_SONG_CTE = f"""
{ELIGIBLE_PLAYS_CTE.strip()},
one_song AS (
  SELECT artist_name, title, song_id, artist_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_name, title ORDER BY song_id NULLS LAST, artist_id NULLS LAST) AS rn
    FROM song_records WHERE artist_name IS NOT NULL AND title IS NOT NULL
  ) WHERE rn = 1
)"""


def _by_song_sql(join: str) -> str:
    return f"""
WITH {BY_SONG_CTE.strip()},
rows AS (
  SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level,
         s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent,
         CAST(year({START_TIME_SQL}) AS INTEGER) AS year, CAST(month({START_TIME_SQL}) AS INTEGER) AS month
  FROM eligible e {join} one_song s ON e.artist = s.artist_name AND e.song = s.title
)
SELECT CAST(row_number() OVER (ORDER BY {FACT_ORDER}) AS BIGINT) AS songplay_id, * FROM rows
"""


SONGPLAYS_BY_SONG_SQL = _by_song_sql("JOIN")
SONGPLAYS_KEEP_UNMATCHED_SQL = _by_song_sql("LEFT JOIN")

STRICT_SONGPLAYS_SQL = f"""
WITH {FACT_ROWS_CTE.strip()},
strict_rows AS (
  SELECT * FROM fact_rows WHERE user_id IS NOT NULL AND level <> ''
)
SELECT CAST(row_number() OVER (ORDER BY {FACT_ORDER}) AS BIGINT) AS songplay_id, * FROM strict_rows
"""

SONGPLAYS_FROM_OCTOBER_SQL = f"WITH {FACT_CTE.strip()} SELECT * FROM fact WHERE year = 2018 AND month >= 10"

TIME_FROM_OCTOBER_SQL = f"SELECT * FROM ({TIME_DIMENSION_SQL}) WHERE year = 2018 AND month >= 10"

STAR_ROW_COUNTS_SQL = f"""
WITH {FACT_CTE.strip()}, {SONGS_CTE.strip()}
SELECT 'songs' AS "table", CAST(count(*) AS BIGINT) AS rows FROM songs
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({ARTISTS_DIMENSION_SQL}))
UNION ALL SELECT 'users', (SELECT count(*) FROM ({USERS_DIMENSION_SQL}))
UNION ALL SELECT 'time', (SELECT count(*) FROM ({TIME_DIMENSION_SQL}))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
"""
