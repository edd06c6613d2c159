"""Catalog merges equal the newest-valid-version definition and are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, normalised_rows
from tunelake.plans import upsert_jobs, upsert_sql
from tunelake.sources.tables import read_catalog, read_updates


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (upsert_jobs.catalog_upsert, upsert_sql.CATALOG_UPSERT_SQL),
        (upsert_jobs.songs_compaction, upsert_sql.CATALOG_UPSERT_SQL),
        (upsert_jobs.artists_upsert, upsert_sql.ARTISTS_UPSERT_SQL),
    ],
    ids=["songs", "compacted_songs", "artists"],
)
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_reapplying_updates_changes_nothing(spark, odd_dir):
    first = normalised_rows(upsert_jobs.catalog_upsert(spark, odd_dir).collect())
    table = upsert_jobs.songs_table(spark, upsert_jobs.merge_root(spark, odd_dir, "catalog_upsert"))
    table.apply(read_updates(spark, odd_dir))
    table.apply(read_updates(spark, odd_dir))
    assert normalised_rows(upsert_jobs.songs_view(table).collect()) == first


def test_updates_merge_after_compaction_as_before_it(spark, odd_dir, scratch_dir):
    expected = normalised_rows(upsert_jobs.catalog_upsert(spark, odd_dir).collect())
    updates = read_updates(spark, odd_dir)
    middle = updates.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    table = upsert_jobs.songs_table(spark, f"{scratch_dir}/first")
    table.create(read_catalog(spark, odd_dir))
    table.apply(updates.where(F.col("loaded_at") >= middle))
    compacted = table.compact(f"{scratch_dir}/second")
    compacted.apply(updates.where(F.col("loaded_at") < middle))  # older than what the base holds
    assert normalised_rows(upsert_jobs.songs_view(compacted).collect()) == expected
    again = compacted.compact(f"{scratch_dir}/third")
    assert normalised_rows(upsert_jobs.songs_view(again).collect()) == expected
