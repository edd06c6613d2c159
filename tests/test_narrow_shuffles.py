"""Jobs over the whole log shuffle no more of each line than they need, with the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tunelake.contracts import INPUT_SCHEMAS
from tunelake.operators import quality, star
from tunelake.operators.dense_ids import with_dense_ids

LOG = INPUT_SCHEMAS["listen_events"]


def _log(spark, lines):
    return spark.createDataFrame([tuple({"log_file": "a", **line}.get(f.name) for f in LOG.fields) for line in lines], LOG)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_lines_are_compared_by_value_through_a_digest(spark):
    lines = [
        {"artist": "1", "auth": "2"}, {"artist": "12"}, {"auth": "12"}, {"artist": "", "auth": "12"},
        {"length": 0.0}, {"length": -0.0}, {"length": float("nan")}, {"length": float("nan")}, {"length": None},
    ]
    report = quality.duplicate_lines(_log(spark, lines))
    assert [tuple(r) for r in report.collect()] == [("a", 9, 2)]
    assert "Aggregate [log_file" in _plan(report) and "userAgent#" not in _plan(report).split("Project")[0]


def test_repeated_plays_of_the_strict_fact_are_counted_before_the_join(spark):
    play = {"page": "NextSong", "ts": 1, "sessionId": "1", "userId": "7", "level": "free", "artist": "A"}
    catalog_schema = INPUT_SCHEMAS["song_records"]
    record = tuple({"artist_name": "A", "song_id": "S", "track_path": "p"}.get(f.name) for f in catalog_schema.fields)
    fact = star.strict_songplays(_log(spark, [play] * 3 + [{**play, "level": ""}]), spark.createDataFrame([record] * 2, catalog_schema))
    assert sorted(r["songplay_id"] for r in fact.collect()) == [1, 2, 3, 4, 5, 6]
    assert "_plays" in _plan(fact)


def test_no_task_numbers_more_rows_than_it_can_sort_in_memory(spark):
    instants = spark.range(100).selectExpr("id AS t", "500000L AS n")
    numbered = with_dense_ids(instants, "id", ["t"], copies="n")  # stands for 50 million rows, which are not built
    tasks = re.findall(r"RepartitionByExpression \[.*\], (\d+)", _plan(numbered))
    assert tasks and 50_000_000 / min(map(int, tasks)) < 1_500_000


@pytest.mark.parametrize("group_rows", [1 << 20, 100])
def test_plays_are_numbered_with_a_list_of_their_catalog_records(spark, monkeypatch, group_rows):
    monkeypatch.setattr(star, "LISTED_RECORDS", 5)
    n = F.col("id")
    made_up = {
        "artist": F.concat(F.lit("A"), (n % 4).cast("string")), "page": F.lit("NextSong"), "ts": F.floor(n / 9) % 60 * 1000,
        "userId": F.when(n % 5 > 0, (n % 3).cast("string")), "level": F.when(n % 7 > 0, F.lit("free")),
        "sessionId": (n % 11).cast("string"), "location": F.when(n % 2 == 0, F.lit("here")),
    }
    log = spark.range(700).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG])
    log = log.unionByName(log.where("ts < 9000"))
    # artist A3 has more records than one list takes; A0 has none
    records = [(f"A{1 + i % 2}" if i < 8 else "A3", None if i % 6 == 5 else f"S{i % 23}", f"R{i % 2}") for i in range(40)]
    catalog = spark.createDataFrame(records, "artist_name string, song_id string, artist_id string")

    plays, weights = star.plays_with_records(log, catalog), star.fact_rows_per_instant(log, catalog)
    order = star.FACT_COLUMNS
    numbered = with_dense_ids(plays, "id", order, weights, copies="_plays", folded="_records", group_rows=group_rows, chunk_rows=500)
    ranked = ", ".join(f"{c} NULLS LAST" for c in order)
    expected = star.fact_rows(log, catalog).selectExpr(f"row_number() OVER (ORDER BY {ranked}) AS id", *order)
    assert sorted(map(str, numbered.collect())) == sorted(map(str, expected.collect()))
    shuffled = _plan(star.songplays_fact(log, catalog)).split("RepartitionByExpression")[1].splitlines()[1]
    assert "_records#" in shuffled and "song_id#" not in shuffled
