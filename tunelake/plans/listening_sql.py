"""Reference SQL (DuckDB dialect) for sessions, subscription periods, related songs and unmatched artists."""

from tunelake.plans.star_sql import SONGPLAYS_BY_SONG_SQL, SONGS_DIMENSION_SQL, START_TIME_SQL, USER_ID_SQL

LISTENING_SESSIONS_SQL = f"""
SELECT {USER_ID_SQL} AS user_id, sessionId AS session_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       coalesce(sum(CAST(length AS DOUBLE)) FILTER (page = 'NextSong'), 0) AS seconds
FROM listen_events
WHERE {USER_ID_SQL} IS NOT NULL AND sessionId NOT IN ('', 'NONE', 'Adjustment')
GROUP BY 1, 2 HAVING count(*) FILTER (page = 'NextSong') > 0
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH levels AS (
  SELECT {USER_ID_SQL} AS user_id, {START_TIME_SQL} AS since, min(level) AS level
  FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND level <> '' AND {USER_ID_SQL} IS NOT NULL
  GROUP BY 1, 2
),
starts AS (
  SELECT * FROM levels
  QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY since)
)
SELECT user_id, level, since AS valid_from, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS valid_to FROM starts
"""

# A name's UTF-8 bytes, each read as one ISO-8859-1 character.
MISREAD_NAME_SQL = """array_to_string(list_transform(
  range(0, CAST(length(hex(encode(artist_name))) / 2 AS BIGINT)),
  lambda i: chr(CAST('0x' || substr(hex(encode(artist_name)), CAST(2 * i + 1 AS BIGINT), 2) AS INTEGER))), '')"""

UNMATCHED_ARTISTS_SQL = f"""
WITH names AS (
  SELECT DISTINCT artist_name, trim(lower(artist_name)) AS folded, {MISREAD_NAME_SQL} AS misread
  FROM song_records WHERE artist_name <> ''
),
missing AS (
  SELECT artist, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND artist IS NOT NULL
    AND artist NOT IN (SELECT artist_name FROM song_records WHERE artist_name IS NOT NULL)
  GROUP BY 1
)
SELECT artist, any_value(plays) AS plays, min(artist_name) AS suggestion
FROM missing LEFT JOIN names ON folded = trim(lower(artist)) OR misread = artist
GROUP BY artist
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT user_id, session_id, song_id FROM ({SONGPLAYS_BY_SONG_SQL})
  WHERE song_id IS NOT NULL AND user_id IS NOT NULL AND session_id NOT IN ('NONE', 'Adjustment')
), totals AS (SELECT song_id, count(*) AS total FROM held GROUP BY 1
), pairs AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions
  FROM held a JOIN held b USING (user_id, session_id) WHERE a.song_id <> b.song_id GROUP BY 1, 2
), scored AS (
  SELECT p.*, p.sessions / CAST(t.total + o.total - p.sessions AS DOUBLE) AS score
  FROM pairs p JOIN totals t ON t.song_id = p.song_id JOIN totals o ON o.song_id = p.other_song_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY song_id ORDER BY score DESC, sessions DESC, other_song_id) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH counted AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week, song_id, count(*) AS plays
  FROM ({SONGPLAYS_BY_SONG_SQL}) WHERE song_id IS NOT NULL GROUP BY 1, 2
), chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INTEGER) AS position
  FROM counted QUALIFY position <= 100
)
SELECT c.week, c.position, c.song_id, any_value(s.title) AS title, c.plays,
       max(e.position) FILTER (e.week = c.week - 7) AS previous_position,
       min(e.position) AS peak_position, CAST(count(*) AS INTEGER) AS weeks_on_chart
FROM chart c JOIN chart e ON e.song_id = c.song_id AND e.week <= c.week
LEFT JOIN ({SONGS_DIMENSION_SQL}) s ON s.song_id = c.song_id
GROUP BY c.week, c.position, c.song_id, c.plays
"""

RECOMMEND_SONGS_SQL = f"""
WITH known AS (
  SELECT DISTINCT user_id, song_id FROM ({SONGPLAYS_BY_SONG_SQL}) WHERE song_id IS NOT NULL AND user_id IS NOT NULL
), scored AS (
  SELECT k.user_id, t.other_song_id AS song_id, round(sum(t.score), 9) AS score
  FROM known k JOIN ({SONGS_PLAYED_TOGETHER_SQL}) t ON t.song_id = k.song_id
  WHERE (k.user_id, t.other_song_id) NOT IN (SELECT (user_id, song_id) FROM known)
  GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
"""
