"""Keyed deduplication without windows.

Picking "the first row of each key by some order" is written as a min() over
an ordering struct instead of row_number() over a window.  The aggregate
combines map-side, so a key that holds a third of all rows is reduced inside
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.expressions import order_key


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct `keys`: the first by `order` ascending, NULLs last.

    The result holds the key columns followed by the `order` columns of the
    chosen row.  Columns in `descending` (numeric only) sort largest first.
    Rows that tie on every order column are equal in every returned column,
    so the choice is deterministic.
    """
    order = list(order)
    agg = df.groupBy(*keys).agg(
        F.min(order_key(*order, descending=tuple(descending))).alias("_first")
    )
    picked = []
    for i, c in enumerate(order):
        value = F.col(f"_first.v{i}_{c}")
        if c in descending:
            value = -value
        picked.append(value.alias(c))
    return agg.select(*keys, *picked)


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the payload of the row with the largest `version` tuple.

    NULL sorts below any value in each version column, so rows without a
    version lose to every versioned row.  The version tuple must identify a
    row's payload (equal versions carry equal payloads), which makes the
    result deterministic.
    """
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*version)).alias("_newest")
    )
    return agg.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in payload])
