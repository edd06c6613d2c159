"""How likely each listener is to cancel soon, learned from who cancelled before."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.expressions import is_play, parse_user_id
from tunelake.operators.listening import DAY_MILLIS

CANCELLED = "Cancellation Confirmation"
FEATURES = ["active_days", "recent_plays", "idle_days"]


def _millis(moment: datetime) -> int:
    return int(moment.replace(tzinfo=timezone.utc).timestamp() * 1000)


def current_listeners(log: DataFrame, at: datetime, days: int) -> DataFrame:
    """Users with a play and no cancellation before `at`, with their activity in the `days` (at most 63) before.

    The active days are one bit each of a number, so a user costs one small row per task.
    """
    end = _millis(at)
    days_ago = F.floor((F.lit(end - 1) - F.col("ts")) / DAY_MILLIS).cast("int")
    recent = days_ago < days
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), days_ago)
    lines = log.select(parse_user_id("userId").alias("user_id"), "ts", "page").where(
        F.col("user_id").isNotNull() & (F.col("ts") < end)
    )
    return (
        lines.groupBy("user_id")
        .agg(
            F.count_if(is_play("page")).alias("plays"),
            F.count_if(F.col("page") == CANCELLED).alias("cancelled"),
            F.bit_count(F.coalesce(F.bit_or(F.when(recent, day_bit)), F.lit(0))).alias("active_days"),
            F.log1p(F.count_if(recent & is_play("page"))).alias("recent_plays"),
            F.log1p(F.least(F.min(days_ago), F.lit(days))).alias("idle_days"),
        )
        .where("plays > 0 AND cancelled = 0")
        .select("user_id", *FEATURES)
    )


def cancellation_chances(log: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """(user_id, probability) that each current listener cancels within `days` from `as_of` on.

    A logistic regression learns from the period of the same length before `as_of`: who
    was a listener at its start, and who of them cancelled in it.  Nothing at or after
    `as_of` is read.  Every learning user also counts a little with the opposite
    outcome, half a user in all, so the estimate stays between 0 and 1 when nobody has cancelled.
    Without any earlier listener the probability is 0.5.
    """
    start = as_of - timedelta(days=days)
    gone = (
        log.where((F.col("page") == CANCELLED) & (F.col("ts") >= _millis(start)) & (F.col("ts") < _millis(as_of)))
        .select(parse_user_id("userId").alias("user_id"), F.lit(1.0).alias("left"))
        .distinct()
    )
    earlier = current_listeners(log, start, days).join(gone, "user_id", "left").fillna(0.0, ["left"])
    now = current_listeners(log, as_of, days)
    users = earlier.count()
    if not users:
        return now.select("user_id", F.lit(0.5).alias("probability"))
    outcomes = F.array(
        F.struct(F.col("left").alias("label"), F.lit(1.0).alias("weight")),
        F.struct((1 - F.col("left")).alias("label"), F.lit(0.5 / users).alias("weight")),
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learning = vectors.transform(earlier.select(*FEATURES, F.inline(outcomes)))
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(learning)
    chances = vector_to_array("probability")[1].alias("probability")
    return model.transform(vectors.transform(now)).select("user_id", chances)
