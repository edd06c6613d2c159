"""Physical plans: no Python evaluation, filters and columns pushed to the scan, partition pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from tunelake.operators import star
from tunelake.plans import quality_jobs, report_jobs, star_jobs, summary_jobs
from tunelake.sources.tables import read_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.busiest_days,
        report_jobs.busiest_periods,
        report_jobs.top_songs,
        report_jobs.sessions_by_day,
        summary_jobs.blank_profile,
        quality_jobs.null_profile,
        quality_jobs.catalog_frequent_values,
        quality_jobs.duplicate_event_report,
        star_jobs.songplays_by_song,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_play_filter_and_columns_reach_the_scan(spark, sf_small):
    text = plan_text(report_jobs.busiest_days(spark, sf_small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text
    log_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "page" in line]
    assert log_scan and "userAgent" not in log_scan[0] and "registration" not in log_scan[0]


def test_month_slice_prunes_partitions(spark, sf_small):
    text = plan_text(star_jobs.time_from_october(spark, sf_small))
    assert "PartitionFilters: [isnotnull(year" in text and "(month#" in text and ">= 10)" in text


def test_dimension_dedup_combines_before_the_shuffle(spark, sf_small):
    text = plan_text(star.users_dimension(read_events(spark, sf_small)))
    assert "partial_min" in text and "Window" not in text
