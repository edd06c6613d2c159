"""Reference SQL (DuckDB dialect) stating what each report returns.

Reports are stated over the songplays fact materialised in full, the
plain reading of their definition; the Spark jobs compute the same counts
without materialising it.
"""

from tunelake.plans.star_sql import BY_SONG_CTE, FACT_ROWS_CTE, SONGS_CTE

PERIOD_SQL = "strftime(start_time, '%H') || CASE WHEN minute(start_time) > 30 THEN ':30' ELSE ':00' END"

BUSIEST_DAYS_SQL = f"""
WITH {FACT_ROWS_CTE.strip()}
SELECT dayname(start_time) AS day, CAST(count(*) AS BIGINT) AS count
FROM fact_rows WHERE session_id NOT IN ('NONE', 'Adjustment')
GROUP BY 1 ORDER BY count DESC, day
"""


def _periods_sql(lo: str) -> str:
    return f"""
WITH {FACT_ROWS_CTE.strip()}
SELECT * FROM (
  SELECT {PERIOD_SQL} AS period, CAST(count(*) AS BIGINT) AS count
  FROM fact_rows WHERE user_id IS NOT NULL GROUP BY 1
) WHERE period BETWEEN '{lo}' AND '23:59' ORDER BY period
"""


BUSIEST_PERIODS_SQL = _periods_sql("05:00")
BUSIEST_PERIODS_FROM_ONE_SQL = _periods_sql("01:00")

TOP_SONGS_SQL = f"""
WITH {FACT_ROWS_CTE.strip()}, {SONGS_CTE.strip()}
SELECT s.title, CAST(count(*) AS BIGINT) AS count
FROM fact_rows f JOIN songs s ON f.song_id = s.song_id
WHERE f.song_id NOT IN ('NONE', 'Adjustment')
GROUP BY s.title ORDER BY count DESC, title LIMIT 10
"""

TOP_SONGS_BY_PLAY_SQL = f"""
WITH {BY_SONG_CTE.strip()}, {SONGS_CTE.strip()},
rows AS (
  SELECT s.song_id FROM eligible e JOIN one_song s ON e.artist = s.artist_name AND e.song = s.title
)
SELECT s.title, CAST(count(*) AS BIGINT) AS count
FROM rows r JOIN songs s ON r.song_id = s.song_id
WHERE r.song_id NOT IN ('NONE', 'Adjustment')
GROUP BY s.title ORDER BY count DESC, title LIMIT 10
"""

WEEKDAY_SHARES_SQL = f"""
WITH days AS ({BUSIEST_DAYS_SQL}),
shares AS (
  SELECT day, count, count / sum(count) OVER () AS share FROM days
),
running AS (
  SELECT *, sum(share) OVER (ORDER BY count DESC, day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_share
  FROM shares
)
SELECT day, count, CAST(share AS DOUBLE) AS share, CAST(end_share - share AS DOUBLE) AS start_share,
       CAST(end_share AS DOUBLE) AS end_share
FROM running ORDER BY count DESC, day
"""

SESSIONS_BY_DAY_SQL = f"""
WITH {FACT_ROWS_CTE.strip()}
SELECT dayname(start_time) AS day, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM fact_rows WHERE session_id NOT IN ('NONE', 'Adjustment')
GROUP BY 1 ORDER BY sessions DESC, day
"""

ANALYTICS_REPORTS_SQL = f"""
WITH d AS ({BUSIEST_DAYS_SQL}), p AS ({BUSIEST_PERIODS_SQL}), t AS ({TOP_SONGS_SQL})
SELECT 'busiest_days' AS report, day AS label, count,
       CAST(row_number() OVER (ORDER BY count DESC, day) AS INTEGER) AS rank FROM d
UNION ALL
SELECT 'busiest_periods', period, count, CAST(row_number() OVER (ORDER BY period) AS INTEGER) FROM p
UNION ALL
SELECT 'top_songs', title, count, CAST(row_number() OVER (ORDER BY count DESC, title) AS INTEGER) FROM t
"""
