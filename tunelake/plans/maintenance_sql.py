"""Reference SQL (DuckDB dialect) for refreshed, erased and checked star tables."""

from tunelake.plans.star_sql import (
    ARTISTS_DIMENSION_SQL,
    SONGPLAYS_FACT_SQL,
    SONGS_DIMENSION_SQL,
    START_TIME_SQL,
    TIME_DIMENSION_SQL,
    USER_ID_SQL,
    USERS_DIMENSION_SQL,
)

# Without songplay_id, whose values are open after a refresh.
REFRESHED_SONGPLAYS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (track_path) track_path, artist_name, song_id, artist_id
  FROM catalog_updates ORDER BY track_path, loaded_at DESC
), corrected AS (
  SELECT artist_name, song_id, artist_id FROM latest
  UNION ALL
  SELECT artist_name, song_id, artist_id FROM song_records
  WHERE track_path NOT IN (SELECT track_path FROM latest)
)
SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level, c.song_id, c.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent,
       CAST(year({START_TIME_SQL}) AS INTEGER) AS year, CAST(month({START_TIME_SQL}) AS INTEGER) AS month
FROM listen_events e JOIN corrected c ON e.artist = c.artist_name
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.sessionId <> ''
"""

SONGPLAYS_WITHOUT_CANCELLED_SQL = f"""
SELECT * FROM ({SONGPLAYS_FACT_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM listen_events WHERE page = 'Cancellation Confirmation' AND {USER_ID_SQL} = f.user_id)
"""

# Users with one id are published once, so the distinct valid ids tell the counts.
CONSTRAINT_OUTCOMES_SQL = f"""
WITH judged AS (
  SELECT 'songs' AS t, song_id IS NULL OR title IS NULL OR artist_id IS NULL AS missing, false AS long, NULL AS id
  FROM ({SONGS_DIMENSION_SQL})
  UNION ALL SELECT 'artists', artist_id IS NULL OR name IS NULL, false, NULL FROM ({ARTISTS_DIMENSION_SQL})
  UNION ALL SELECT 'time', start_time IS NULL, false, NULL FROM ({TIME_DIMENSION_SQL})
  UNION ALL SELECT 'songplays', start_time IS NULL OR user_id IS NULL OR level IS NULL OR session_id IS NULL, false, NULL
  FROM ({SONGPLAYS_FACT_SQL})
  UNION ALL SELECT 'users', user_id IS NULL OR level IS NULL, coalesce(length(gender) > 1, false), user_id
  FROM ({USERS_DIMENSION_SQL})
), counts AS (
  SELECT t, count(*) FILTER (missing) AS missing, count(*) FILTER (NOT missing AND long) AS long,
         count(*) FILTER (NOT missing AND NOT long) AS valid,
         CASE WHEN t = 'users' THEN count(DISTINCT id) FILTER (NOT missing AND NOT long)
              ELSE count(*) FILTER (NOT missing AND NOT long) END AS published
  FROM judged GROUP BY t
)
SELECT t AS "table", 'published' AS outcome, published AS rows FROM counts
UNION ALL SELECT t, 'missing_value', missing FROM counts WHERE missing > 0
UNION ALL SELECT t, 'too_long', long FROM counts WHERE long > 0
UNION ALL SELECT t, 'repeated_key', valid - published FROM counts WHERE valid > published
"""


def _changes_sql(table: str, sql: str) -> str:
    """Rows of one star table from the raw and the corrected catalog, and those without an equal row in the other."""
    versions = {1: f"({sql})", 2: f"({sql.replace('song_records', 'corrected_records')})"}
    return " UNION ALL ".join(
        f"""SELECT CAST({version} AS INTEGER) AS version, '{table}' AS "table", (SELECT count(*) FROM {versions[version]}) AS rows,
        (SELECT count(*) FROM (FROM {versions[version]} EXCEPT ALL FROM {versions[3 - version]})) AS changed"""
        for version in versions
    )


_WITHOUT_ID = f"SELECT * EXCLUDE (songplay_id) FROM ({SONGPLAYS_FACT_SQL})"
_COMPARED = [
    ("songs", SONGS_DIMENSION_SQL), ("artists", ARTISTS_DIMENSION_SQL), ("users", USERS_DIMENSION_SQL),
    ("time", TIME_DIMENSION_SQL), ("songplays", _WITHOUT_ID),
]
STAR_CHANGES_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (track_path) * EXCLUDE (loaded_at) FROM catalog_updates ORDER BY track_path, loaded_at DESC
), corrected_records AS (
  FROM latest UNION ALL BY NAME SELECT * FROM song_records WHERE track_path NOT IN (SELECT track_path FROM latest)
)
{' UNION ALL '.join(_changes_sql(table, sql) for table, sql in _COMPARED)}
"""
