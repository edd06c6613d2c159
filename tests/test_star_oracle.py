"""Star tables and fact variants equal their reference SQL at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from support import assert_same_rows
from tunelake.plans import star_jobs, star_sql

CASES = [
    (star_jobs.songs_dimension, star_sql.SONGS_DIMENSION_SQL),
    (star_jobs.artists_dimension, star_sql.ARTISTS_DIMENSION_SQL),
    (star_jobs.users_dimension, star_sql.USERS_DIMENSION_SQL),
    (star_jobs.time_dimension, star_sql.TIME_DIMENSION_SQL),
    (star_jobs.time_dimension_fact_only, star_sql.TIME_DIMENSION_FACT_ONLY_SQL),
    (star_jobs.songplays_fact, star_sql.SONGPLAYS_FACT_SQL),
    (star_jobs.songplays_by_song, star_sql.SONGPLAYS_BY_SONG_SQL),
    (star_jobs.songplays_keep_unmatched, star_sql.SONGPLAYS_KEEP_UNMATCHED_SQL),
    (star_jobs.strict_songplays, star_sql.STRICT_SONGPLAYS_SQL),
    (star_jobs.songplays_from_october, star_sql.SONGPLAYS_FROM_OCTOBER_SQL),
    (star_jobs.time_from_october, star_sql.TIME_FROM_OCTOBER_SQL),
    (star_jobs.build_star_schema, star_sql.STAR_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
