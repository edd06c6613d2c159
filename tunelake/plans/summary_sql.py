"""Reference SQL (DuckDB dialect) for the reports over stored summaries, counted exactly and at once."""

from tunelake.plans.quality_sql import EVENT_OUTCOME_SQL
from tunelake.plans.star_sql import START_TIME_SQL, USER_ID_SQL

LOG_DELIVERIES_SQL = f"""
WITH days AS (
  SELECT CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) AS day,
         count(DISTINCT log_file) AS files, count(*) AS rows,
         count(*) FILTER (({EVENT_OUTCOME_SQL}) = 'accepted') AS accepted
  FROM listen_events GROUP BY 1
), judged AS (
  SELECT *, CASE WHEN count(*) OVER before = 7 THEN CAST(median(accepted) OVER before AS BIGINT) END AS usual
  FROM days WINDOW before AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(2 * accepted < usual OR accepted > 2 * usual, false) AS unusual FROM judged
"""

ACTIVE_LISTENERS_SQL = f"""
WITH plays AS (
  SELECT DISTINCT CAST({START_TIME_SQL} AS DATE) AS day, {USER_ID_SQL} AS user_id
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND {USER_ID_SQL} IS NOT NULL
)
SELECT d.day, count(DISTINCT p.user_id) FILTER (p.day = d.day) AS daily,
       count(DISTINCT p.user_id) FILTER (p.day > d.day - 7) AS weekly, count(DISTINCT p.user_id) AS monthly
FROM (SELECT DISTINCT day FROM plays) d JOIN plays p ON p.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
"""
