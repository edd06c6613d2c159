"""Jobs over the stored star tables follow the inputs: changed inputs are rebuilt, unchanged reused."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from support import duckdb_rows
from tunelake.plans import report_jobs, star_jobs
from tunelake.plans.report_sql import BUSIEST_DAYS_SQL
from tunelake.sources.tables import read_star


def test_reports_follow_changed_inputs(spark, sf_small, scratch_dir):
    data = scratch_dir + "/inputs"
    os.makedirs(data)
    for name in ("song_records", "catalog_updates", "listen_events"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{data}/{name}.parquet")
    star_jobs.build_star_schema(spark, data).collect()
    first = star_jobs.stored_star_root(spark, data)
    versions = star_jobs.etl_versions(spark, data)
    assert first == versions.star_root(versions.in_use())

    fewer = spark.read.parquet(f"{sf_small}/listen_events.parquet").where(F.col("ts") % 2 == 0)
    fewer.write.mode("overwrite").parquet(f"{scratch_dir}/half")
    target = Path(data) / "listen_events.parquet"
    target.unlink()  # the test's own copy, replaced by the smaller log
    shutil.copytree(f"{scratch_dir}/half", target)

    days = report_jobs.analytics_reports(spark, data).where("report = 'busiest_days'").orderBy("rank")
    _, expected = duckdb_rows(data, BUSIEST_DAYS_SQL)
    assert [(r["label"], r["count"]) for r in days.collect()] == [tuple(e) for e in expected]


def test_a_failed_build_leaves_the_old_tables(spark, odd_dir, scratch_dir, monkeypatch):
    data = scratch_dir + "/inputs"
    shutil.copytree(odd_dir, data)
    first = star_jobs.stored_star_root(spark, data)
    fact = read_star(spark, first, "songplays")
    rows, files = fact.count(), fact.inputFiles()

    def fail(*args):
        raise RuntimeError("no space left")

    monkeypatch.setattr(star_jobs.star, "time_dimension", fail)
    with pytest.raises(RuntimeError, match="no space"):
        star_jobs.run_etl(spark, data)
    assert star_jobs.stored_star_root(spark, data) == first
    assert read_star(spark, first, "songplays").inputFiles() == files and fact.count() == rows
    monkeypatch.undo()
    # a build beside the tables in use, which then changes all of them at once
    assert star_jobs.run_etl(spark, data) == star_jobs.stored_star_root(spark, data) != first
    assert fact.count() == rows
