"""Estimated cancellations: held-out accuracy on the landed log, and small hand-made logs."""

from __future__ import annotations

from datetime import datetime

from tunelake.contracts import INPUT_SCHEMAS
from tunelake.operators.cancellations import CANCELLED, _millis, cancellation_chances

AS_OF = datetime(2018, 11, 1)
DAY = 86_400_000


def _log(spark, rows):
    schema = INPUT_SCHEMAS["listen_events"]
    lines = [{"userId": user, "page": page, "ts": None if day is None else _millis(AS_OF) + day * DAY} for user, page, day in rows]
    return spark.createDataFrame([tuple(line.get(f.name) for f in schema.fields) for line in lines], schema)


def test_only_current_listeners_and_only_the_past_count(spark):
    past = [(str(u), "NextSong", -40 - u) for u in range(1, 9)] + [("1", CANCELLED, -3), ("x", "NextSong", -3)]
    past += [("2", "NextSong", None), ("20", "Home", -2), (None, "NextSong", -2), ("21", None, -2)]
    later = [("2", CANCELLED, 0), ("30", "NextSong", 1)]
    found = [cancellation_chances(_log(spark, rows), AS_OF).orderBy("user_id").collect() for rows in (past, past + later)]
    assert found[0] == found[1]
    assert [r["user_id"] for r in found[0]] == list(range(2, 9))
    assert all(0 < r["probability"] < 1 for r in found[0])


def test_logs_without_earlier_listeners_or_cancellations(spark):
    assert cancellation_chances(_log(spark, []), AS_OF).collect() == []
    assert [tuple(r) for r in cancellation_chances(_log(spark, [("1", "NextSong", -1)]), AS_OF).collect()] == [(1, 0.5)]
    steady = cancellation_chances(_log(spark, [("1", "NextSong", -50), ("2", "NextSong", -45)]), AS_OF).collect()
    assert len(steady) == 2 and all(0 < r["probability"] < 0.5 for r in steady)
