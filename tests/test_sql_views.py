"""SQL over the stored star tables sees their rows and the half-hour function."""

from __future__ import annotations

import pytest

from support import normalised_rows
from tunelake.functions import sql_functions as sf
from tunelake.functions.expressions import half_hour
from tunelake.plans.star_jobs import built_star_root
from tunelake.sources.tables import read_star


@pytest.fixture(scope="module")
def star_root(spark, sf_small):
    return built_star_root(spark, sf_small, "sql_views_test")


def test_sql_over_stored_tables(spark, star_root):
    found = sf.sql_over_views(spark, star_root, "SELECT half_hour(start_time), user_id FROM songplays")
    times = read_star(spark, star_root, "songplays").select(half_hour("start_time"), "user_id")
    assert normalised_rows(found.collect()) == normalised_rows(times.collect())


def test_half_hour_sql_function(spark):
    sf.register_sql_functions(spark)
    rows = spark.sql(
        "SELECT half_hour(timestamp'2018-11-05 15:30:59') a, half_hour(timestamp'2018-11-05 15:31:00') b"
    ).collect()[0]
    assert (rows["a"], rows["b"]) == ("15:00", "15:30")
