"""Quality jobs equal their reference SQL; sketches stay within their error allowances."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duckdb_rows
from tunelake.plans import quality_jobs, quality_sql, summary_jobs

CASES = [
    (quality_jobs.catalog_frequent_values, quality_sql.CATALOG_FREQUENT_VALUES_SQL),
    (quality_jobs.play_frequent_values, quality_sql.PLAY_FREQUENT_VALUES_SQL),
    (summary_jobs.blank_profile, quality_sql.BLANK_PROFILE_SQL),
    (quality_jobs.null_profile, quality_sql.NULL_PROFILE_SQL),
    (quality_jobs.check_star_contracts, quality_sql.CHECK_STAR_CONTRACTS_SQL),
    (summary_jobs.ingest_counts, quality_sql.INGEST_COUNTS_SQL),
    (quality_jobs.play_level_cube, quality_sql.PLAY_LEVEL_CUBE_SQL),
    (quality_jobs.duplicate_event_report, quality_sql.DUPLICATE_EVENT_REPORT_SQL),
    (quality_jobs.late_event_report, quality_sql.LATE_EVENT_REPORT_SQL),
    (quality_jobs.validate_catalog_records, quality_sql.VALIDATE_CATALOG_RECORDS_SQL),
    (quality_jobs.validate_and_quarantine_events, quality_sql.VALIDATE_AND_QUARANTINE_EVENTS_SQL),
    (quality_jobs.star_quality_report, quality_sql.STAR_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_check_has_nineteen_rules(spark, sf_small):
    assert quality_jobs.check_star_contracts(spark, sf_small).count() == 19


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_cardinality_sketch_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["table"], r["column"]): r["distinct"] for r in quality_jobs.approx_column_cardinality(spark, data_dir).collect()}
    assert len(got) == 30
    for table in ("song_records", "listen_events"):
        cols, _ = duckdb_rows(data_dir, f"SELECT * FROM {table} LIMIT 0")
        exact_sql = ", ".join(f"count(DISTINCT {c})" for c in cols)
        _, rows = duckdb_rows(data_dir, f"SELECT {exact_sql} FROM {table}")
        for c, n in zip(cols, rows[0]):
            assert abs(got[(table, c)] - n) <= 0.05 * n, (table, c, got[(table, c)], n)


def test_quarantine_is_stored(spark, sf_mid):
    from tunelake.session import job_root

    counts = {r["outcome"]: r["rows"] for r in quality_jobs.validate_and_quarantine_events(spark, sf_mid).collect()}
    root = job_root(spark, sf_mid, "validate_and_quarantine_events")
    stored = spark.read.parquet(f"{root}/lines")
    quarantined = stored.where("outcome <> 'accepted'")
    assert quarantined.count() == sum(n for o, n in counts.items() if o != "accepted")
    assert quarantined.where("log_file IS NULL").count() == 0


def test_audit_reads_back_the_stored_tables(spark, sf_mid):
    from tunelake.plans.quality_sql import AUDIT_COLUMNS

    _, expected = duckdb_rows(sf_mid, quality_sql.STAR_ROWS_SQL)
    rows = {r["table"]: r for r in quality_jobs.audit_star_tables(spark, sf_mid).collect()}
    assert {t: r["rows"] for t, r in rows.items()} == dict(expected)
    for table, r in rows.items():
        assert r["columns"] == AUDIT_COLUMNS[table]
        assert r["files"] >= (1 if r["rows"] else 0)
