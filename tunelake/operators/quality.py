"""Data-quality operators: profiles, frequent values, contract checks and line validation.

Each profile is a single aggregation pass (many counters in one `agg`), and
the per-column results are turned into rows afterwards, so profiling N
columns never scans the input N times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.contracts import LOG_FIELDS, TableContract
from tunelake.functions.expressions import (
    event_time,
    is_filled,
    not_play,
    not_sentinel,
    parse_user_id,
)


def _rows_from_pairs(pairs: Sequence[tuple[str, Column]], names: Sequence[str]) -> Column:
    """A `stack` expression emitting one row per (label, value, ...) tuple."""
    parts = []
    for label, *values in pairs:
        parts.append(F.lit(label))
        parts.extend(values)
    return F.stack(F.lit(len(pairs)), *parts).alias(*names)


def frequent_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The k commonest values per column: (column, value, count).

    NULL and the placeholder texts 'NONE' and 'Adjustment' are ignored, ''
    counts as a value, ties go to the smaller value (code point order).
    Values are counted per (column, value) with a map-side combined
    aggregate, and the top-k filter is applied per task before the final
    exchange, so no column's distinct values ever meet in one task.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cv")
    ).select("cv.column", "cv.value")
    counts = (
        long.where(not_sentinel("value"))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("column", "value", "count")
    )


def blank_counters(columns: Sequence[str], among: Column | None = None) -> list[Column]:
    """Aggregates that count non-blank (neither NULL nor ''), blank ('') and NULL values of each column.

    With `among`, only rows for which it holds are counted.
    """
    counted = F.lit(True) if among is None else among
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(counted & is_filled(c)).alias(f"{c}__nonblank"),
            F.count_if(counted & (F.col(c) == "")).alias(f"{c}__blank"),
            F.count_if(counted & F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    return aggs


def blank_rows(wide: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """The counts of one row of `blank_counters` as one row per column."""
    pairs = [(c, F.col(f"{c}__nonblank"), F.col(f"{c}__blank"), F.col(f"{c}__nulls")) for c in columns]
    return wide.select(_rows_from_pairs(pairs, ["column", "nonblank", "blank", "nulls"])).select(
        F.lit(source).alias("source"), "column", "nonblank", "blank", "nulls"
    )


def blank_profile(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """Per column: non-blank (neither NULL nor ''), blank ('') and NULL counts, in one pass."""
    return blank_rows(df.agg(*blank_counters(columns)), source, columns)


def null_profile(df: DataFrame, table: str, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per column: non-NULL and NULL row counts ('' is not NULL), in one pass.

    With `weight`, each input row stands for that many table rows (used to
    profile the fact from weighted plays without materialising it).
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.sum(w).alias("__rows")]
    aggs += [F.sum(F.when(F.col(c).isNotNull(), w).otherwise(0)).alias(f"{c}__non_null") for c in columns]
    wide = df.agg(*aggs)
    pairs = [(c, F.col(f"{c}__non_null")) for c in columns]
    return wide.select(_rows_from_pairs(pairs, ["column", "non_null"]), "__rows").select(
        F.lit(table).alias("table"),
        "column",
        F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
        (F.coalesce(F.col("__rows"), F.lit(0)) - F.coalesce(F.col("non_null"), F.lit(0))).cast("bigint").alias("nulls"),
    )


def check_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Violations per declared rule of a table: (table, rule, column, violations).

    Rules: 'unique' and 'not_null' on the key, 'not_null' on each required
    column and 'max_length_N' on limited columns.  A 'unique' violation is
    a row whose non-NULL key occurs in more than one row.
    """
    key = contract.key
    singles = [F.count_if(F.col(key).isNull()).alias(f"not_null__{key}")]
    singles += [F.count_if(F.col(c).isNull()).alias(f"not_null__{c}") for c in contract.required]
    singles += [
        F.count_if(F.length(F.col(c)) > n).alias(f"max_length_{n}__{c}") for c, n in contract.max_length.items()
    ]
    per_row = df.agg(*singles)
    pairs = [(n.split("__")[0], F.lit(n.split("__", 1)[1]), F.col(n)) for n in per_row.columns]
    row_rules = per_row.select(_rows_from_pairs(pairs, ["rule", "column", "violations"]))
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        .select(F.lit("unique").alias("rule"), F.lit(key).alias("column"), "violations")
    )
    return repeated.unionByName(row_rules).select(
        F.lit(contract.name).alias("table"), "rule", "column", F.col("violations").cast("bigint")
    )


def catalog_outcome() -> Column:
    """First failing test of a catalog record, or 'accepted'."""
    return (
        F.when(~is_filled("song_id"), "no_song_id")
        .when(~is_filled("title"), "no_title")
        .when(~is_filled("artist_id"), "no_artist_id")
        .when(~is_filled("artist_name"), "no_artist_name")
        .otherwise("accepted")
    )


def event_outcome() -> Column:
    """Outcome of a log line: 'unparseable', 'accepted' or the first failing play test."""
    all_null = F.lit(True)
    for c in LOG_FIELDS:
        all_null = all_null & F.col(c).isNull()
    return (
        F.when(all_null, "unparseable")
        .when(not_play("page"), "accepted")
        .when(F.col("ts").isNull(), "no_time")
        .when(~is_filled("sessionId"), "no_session")
        .when(parse_user_id("userId").isNull(), "bad_user")
        .when(~is_filled("level"), "no_level")
        .otherwise("accepted")
    )


def outcome_counts(tagged: DataFrame) -> DataFrame:
    """Rows per outcome that occurs."""
    return tagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).orderBy("outcome")


def duplicate_lines(log: DataFrame) -> DataFrame:
    """Per log file: its lines and how many of them repeat an identical earlier line.

    Lines are identical when all columns are equal, NULL matching NULL and
    floats compared by value.  Lines are compared by the SHA-256 of all their values, so the
    shuffle carries a short digest instead of every text.
    """

    def value(field: T.StructField) -> Column:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0)  # -0.0 becomes 0.0
        text = c.cast("string")
        # the length in front keeps neighbouring values apart
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    digest = F.unhex(F.sha2(F.concat(*[value(f) for f in log.schema.fields]).cast("binary"), 256))
    copies = log.groupBy("log_file", digest.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("log_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated"),
    )


def file_date(log_file: str | Column = "log_file") -> Column:
    """The YYYY-MM-DD that precedes '-events' in a log file name, as a date."""
    c = F.col(log_file) if isinstance(log_file, str) else log_file
    text = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})-events", 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def late_lines(log: DataFrame) -> DataFrame:
    """Per log file: lines, lines whose event day is before the file's date, and the largest lag in days."""
    days_late = F.datediff(file_date(), F.to_date(event_time("ts")))
    late = F.col("ts").isNotNull() & (days_late > 0)
    return log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def level_cube(plays: DataFrame) -> DataFrame:
    """Plays per level (NULL and '' as their own values) plus a grand-total row marked is_total."""
    return (
        plays.cube("level")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping("level").alias("_g"))
        .select("level", (F.col("_g") == 1).alias("is_total"), "count")
    )


def approx_cardinality(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of every column from HyperLogLog++ sketches, one pass.

    Columns are unpivoted to (column, value) and sketched per column key:
    one narrow keyed aggregate that combines map-side, instead of one very
    wide aggregate holding a large sketch per column.  Values are compared
    as text; floating-point values are normalised first so -0.0 and 0.0
    count as one value.
    """
    values = []
    for f in df.schema.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            value = value.cast("double") + F.lit(0.0)
        values.append(F.struct(F.lit(f.name).alias("column"), value.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*values)).alias("cv")).select("cv.column", "cv.value")
    return long.groupBy("column").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct")).select(
        F.lit(table).alias("table"), "column", "distinct"
    )


def play_timestamp_text(ts: str | Column = "ts") -> Column:
    """Play time as UTC text with milliseconds: 'YYYY-MM-DD HH:MM:SS.mmm'."""
    return F.date_format(event_time(ts), "yyyy-MM-dd HH:mm:ss.SSS")
