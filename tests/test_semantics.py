"""Small hand-built inputs that pin the semantics of the builders, reports and checks.

All catalog records, artists, users and log lines below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunelake.contracts import CATALOG_FIELDS, LOG_FIELDS, SONG_RECORDS_SCHEMA, LISTEN_EVENTS_SCHEMA
from tunelake.operators import quality, star


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC time written 'YYYY-MM-DD HH:MM:SS'."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def song(song_id, title, artist_id="AR1", artist_name="Ann", year=2000, duration=200.0, path=None):
    row = dict.fromkeys(CATALOG_FIELDS)
    row.update(
        num_songs=1, artist_id=artist_id, artist_name=artist_name, song_id=song_id, title=title,
        year=year, duration=duration,
    )
    row["track_path"] = path or f"song_data/A/B/C/TR{song_id}.json"
    return row


def play(ts, artist="Ann", song_title="One", user="7", session="10", level="free", page="NextSong", first="Jo"):
    row = dict.fromkeys(LOG_FIELDS)
    row.update(
        artist=artist if page == "NextSong" else None, auth="Logged In", firstName=first, lastName="Doe",
        gender="F", level=level, page=page, sessionId=session, song=song_title if page == "NextSong" else None,
        ts=ts, userId=user, location="Town, ZZ", userAgent='"Agent (a, b)"', itemInSession=0, status=200,
        method="PUT",
    )
    row["log_file"] = "log_data/2018/11/2018-11-05-events-000.json"
    return row


@pytest.fixture
def frames(spark):
    def build(songs, plays):
        catalog = spark.createDataFrame(
            [tuple(r[f.name] for f in SONG_RECORDS_SCHEMA.fields) for r in songs], SONG_RECORDS_SCHEMA
        )
        log = spark.createDataFrame(
            [tuple(r[f.name] for f in LISTEN_EVENTS_SCHEMA.fields) for r in plays], LISTEN_EVENTS_SCHEMA
        )
        return log, catalog

    return build


def test_fact_fans_out_by_artist_and_variants_match_titles(spark, frames):
    log, catalog = frames(
        [song("S1", "One"), song("S2", "Two"), song("S3", "Other", artist_id="AR2", artist_name="Bo")],
        [play(ms("2018-11-05 10:00:00"), song_title="One"), play(ms("2018-11-05 11:00:00"), artist="ann")],
    )
    fact = star.songplays_fact(log, catalog).collect()
    assert sorted(r["song_id"] for r in fact) == ["S1", "S2"]
    assert [r["songplay_id"] for r in sorted(fact, key=lambda r: r["songplay_id"])] == [1, 2]
    assert [r["song_id"] for r in star.songplays_by_song(log, catalog).collect()] == ["S1"]
    kept = star.songplays_keep_unmatched(log, catalog).orderBy("songplay_id").collect()
    assert [(r["song_id"], r["artist_id"]) for r in kept] == [("S1", "AR1"), (None, None)]
    assert star.users_dimension(log).count() == 1
    assert star.time_dimension(log).count() == 2


def test_latest_play_sets_the_user_level_and_null_time_counts_last(spark, frames):
    log, catalog = frames(
        [song("S1", "One")],
        [
            play(ms("2018-11-01 10:00:00"), level="free"),
            play(ms("2018-11-20 10:00:00"), level="paid"),
            play(None, level="free", user="8"),
            play(None, level="free", first="Al", user="9"),
            play(ms("2018-11-02 10:00:00"), level="paid", user="9"),
        ],
    )
    users = {r["user_id"]: r["level"] for r in star.users_dimension(log).collect()}
    assert users == {7: "paid", 8: "free", 9: "paid"}
    assert star.fact_rows(log, catalog).count() == 3
    assert star.time_dimension(log).count() == 3


def test_validation_comes_before_choosing_a_song(spark, frames):
    _, catalog = frames([song("S1", ""), song("S1", "Titled"), song("S1", "Zed")], [])
    assert [(r["song_id"], r["title"]) for r in star.songs_dimension(catalog).collect()] == [("S1", "Titled")]


def test_iso_week_with_calendar_year(spark, frames):
    log, _ = frames([], [play(ms("2024-12-30 12:00:00"))])
    row = star.time_dimension(log).collect()[0]
    assert (row["week"], row["year"], row["weekday"], row["month"]) == (1, 2024, "2", 12)


def test_ids_do_not_depend_on_partitioning(spark, frames):
    songs = [song(f"S{i}", f"T{i}", artist_name="Ann" if i % 2 else "Bo") for i in range(6)]
    plays = [play(ms("2018-11-05 10:00:00") + (i % 4) * 1000, artist="Ann" if i % 3 else "Bo", user=str(i)) for i in range(30)]
    log, catalog = frames(songs, plays)
    one = star.songplays_fact(log.coalesce(1), catalog).collect()
    seven = star.songplays_fact(log.repartition(7), catalog.repartition(3)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, seven))
    assert sorted(r["songplay_id"] for r in one) == list(range(1, len(one) + 1))
    ordered = sorted(one, key=lambda r: r["songplay_id"])
    keys = [tuple("" if v is None else v for v in list(r)[1:]) for r in ordered]
    assert keys == sorted(keys)


def test_frequent_values_and_blank_profile(spark):
    df = spark.createDataFrame([("a",), ("a",), ("",), (None,), ("NONE",)], "c string")
    top = {(r["value"], r["count"]) for r in quality.frequent_values(df, ["c"], 2).collect()}
    assert top == {("a", 2), ("", 1)}
    prof = quality.blank_profile(df, "t", ["c"]).collect()[0]
    assert (prof["nonblank"], prof["blank"], prof["nulls"]) == (3, 1, 1)


def test_user_id_text_forms_and_contract_check(spark, frames):
    log, _ = frames([], [play(ms("2018-11-05 10:00:00"), user=u) for u in ("7", "07", "x")])
    users = sorted((r["user_id"] is None, r["user_id"]) for r in star.users_dimension(log).collect())
    assert [u for _, u in users] == [7, 7, None]
    from tunelake.contracts import USERS as contract

    checks = {(r["rule"], r["column"]): r["violations"] for r in quality.check_contract(star.users_dimension(log), contract).collect()}
    assert checks[("unique", "user_id")] == 2 and checks[("not_null", "user_id")] == 1


def test_non_play_pages_reach_no_table(spark, frames):
    log, catalog = frames([song("S1", "One")], [play(ms("2018-11-05 10:00:00"), page="Home")])
    assert star.users_dimension(log).count() == 0
    assert star.time_dimension(log).count() == 0
    assert star.fact_rows(log, catalog).count() == 0


def test_large_groups_of_copies_are_numbered_in_chunks(spark):
    from tunelake.operators.dense_ids import with_dense_ids

    rows = [(1, "hot")] * 50 + [(0, "a"), (2, "b"), (1, "cold"), (None, "n")]
    df = spark.createDataFrame(rows, "t long, v string").repartition(5)
    numbered = with_dense_ids(df, "id", ["t", "v"], chunk_rows=7, num_buckets=3).collect()
    assert sorted(r["id"] for r in numbered) == list(range(1, len(rows) + 1))
    by_id = [(r["t"], r["v"]) for r in sorted(numbered, key=lambda r: r["id"])]
    assert by_id == [(0, "a"), (1, "cold")] + [(1, "hot")] * 50 + [(2, "b"), (None, "n")]


@pytest.mark.parametrize("hot", [5, None])
def test_different_rows_of_one_instant_are_numbered_in_many_tasks(spark, hot):
    from tunelake.operators.dense_ids import with_dense_ids

    df = spark.range(4000).select(
        F.when(F.col("id") % 10 < 8, F.lit(hot)).otherwise(F.col("id") % 9).alias("t"),
        F.when(F.col("id") % 7 > 0, F.md5((F.col("id") % 3500).cast("string"))).alias("v"),
        (F.col("id") % 3).alias("w"),
    )
    order = ["t", "v", "w"]
    numbered = with_dense_ids(df, "id", order, group_rows=100, num_buckets=6).withColumn("task", F.spark_partition_id())
    expected = df.selectExpr("row_number() OVER (ORDER BY t NULLS LAST, v NULLS LAST, w NULLS LAST) AS id", *order)
    assert sorted(map(tuple, numbered.drop("task").collect())) == sorted(map(tuple, expected.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows of a test would fit in one task
    try:
        tasks = [r["n"] for r in numbered.where(F.col("t").eqNullSafe(F.lit(hot))).groupBy("task").agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(tasks) < 1600
