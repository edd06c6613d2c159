"""Reference SQL (DuckDB dialect) for the catalog merges: newest valid version per key."""

VERSIONS_CTE = """
versions AS (
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS v_loaded_at FROM song_records
  UNION ALL BY NAME
  SELECT * EXCLUDE (loaded_at), loaded_at AS v_loaded_at FROM catalog_updates
)"""

CATALOG_UPSERT_SQL = f"""
WITH {VERSIONS_CTE.strip()}
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (
    PARTITION BY song_id
    ORDER BY v_loaded_at DESC NULLS LAST, track_path DESC NULLS LAST,
             title, artist_id, year NULLS LAST, duration NULLS LAST) AS rn
  FROM versions WHERE song_id <> '' AND title <> '' AND artist_id <> ''
) WHERE rn = 1
"""

ARTISTS_UPSERT_SQL = f"""
WITH {VERSIONS_CTE.strip()}
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY v_loaded_at DESC NULLS LAST, track_path DESC NULLS LAST,
             artist_name, artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn
  FROM versions WHERE artist_id <> '' AND artist_name <> ''
) WHERE rn = 1
"""
