"""Dense surrogate keys 1..n in a total order, computed without a global window.

A row_number() over an unpartitioned window runs in a single task.  Here the
rows are cut into contiguous ranges ("buckets") of the leading order column
at approximate quantiles; consecutive buckets are merged into groups of
about equal size, and a row's id is

    (rows in all earlier groups) + (its position inside its group).

Each group is numbered by one task of a window partitioned by group; the
only unpartitioned data is one count per bucket, bounded by the bucket
count (the shuffle-partition setting, or more for a table of many groups).  Rows equal on
the leading column always share a bucket, so the ids equal a global
row_number whatever the quantiles turn out to be: the quantiles and groups
only balance the work.

One leading value can hold more rows than a task should number, such as an
instant at which very many listeners pressed play.  The rows of such a group are cut
again, into ranges over all order columns, and each range is numbered on its own.

Bucket counts can come from a smaller frame than the rows themselves: a
frame of (lead value, weight) pairs whose weights sum, per lead value, to
the number of rows with that value.  The fact uses its plays weighted by
fan-out, so the counting pass never touches the fanned-out rows.

Rows that differ only in some columns can also come folded into one row with a list.
Where nothing else has the same leading values, the list stays folded while rows are
shuffled and sorted, and is opened when the ids are given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.session import ensure_checkpoint_dir


# More tasks than one load or batch has.
MOST_TASKS = 1 << 17


def ids_after(last: int) -> Column:
    """Unique ids above `last` without a count of the rows; they stay close to it.

    The rows of all tasks take turns, so the ids reach MOST_TASKS times the rows of the largest task.
    """
    place = F.monotonically_increasing_id()
    task, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    too_many = F.raise_error(F.lit(f"ids are given to at most {MOST_TASKS} tasks")).cast("bigint")
    return F.when(task < MOST_TASKS, F.lit(last + 1) + row * MOST_TASKS + task).otherwise(too_many)


def _lead_as_double(df: DataFrame, lead: str) -> Column:
    """The lead column as a double; NULL becomes NaN, which the bucketizer places last."""
    dtype = df.schema[lead].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # Epoch microseconds fit a double exactly (below 2**53).
        value = F.unix_micros(F.col(lead).cast("timestamp")).cast("double")
    else:
        value = F.col(lead).cast("double")
    return F.coalesce(value, F.lit(float("nan")))


def _bucketize(df: DataFrame, splits: list[float]) -> DataFrame:
    # handleInvalid="keep" puts NaN (a NULL lead) in one extra bucket after all others.
    # The bucket becomes an int: a double key would be normalised (NaN, -0.0) by the
    # window and the join, which no longer matches the repartitioning and costs a second shuffle.
    out = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket_d", handleInvalid="keep").transform(df)
    return out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d")


def _cut_on_all_columns(rows: DataFrame, order: Sequence[str], copies: str, ranges: int) -> DataFrame:
    """Cut the rows of large groups into `ranges` parts by all order columns.

    `rows` has `_group` and `_offset`, the rows before the group.  In the result each
    part is a group of its own.  The parts are kept in the checkpoint folder, since
    Spark would choose other ranges when it read the rows again.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = rows.repartitionByRange(ranges, *[F.asc_nulls_last(c) for c in order])
    parts = parts.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("_group", "_part").agg(F.sum(copies).cast("bigint").alias("_rows"))
    # one row per part: bounded by the number of ranges and groups
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"))
    return (
        parts.join(F.broadcast(offsets), ["_group", "_part"])
        .withColumns({"_offset": F.col("_offset") + F.col("_earlier"), "_group": F.struct("_group", "_part")})
        .drop("_part", "_earlier")
    )


def _one_each(lists: str) -> Column:
    """The elements of a list, each in a list of its own."""
    return F.transform(lists, lambda element: F.array(element))


def _open_shared(rows: DataFrame, leading: Sequence[str], folded: str) -> DataFrame:
    """Give each list element a row of its own where several rows of a `_group` agree in all `leading` columns."""
    key = F.struct(*leading)
    nearby = Window.partitionBy("_group").orderBy(*[F.asc_nulls_last(c) for c in leading])
    shared = key.eqNullSafe(F.lag(key).over(nearby)) | key.eqNullSafe(F.lead(key).over(nearby))
    lists = F.when(F.col("_shared"), _one_each(folded)).otherwise(F.array(folded))
    return rows.withColumn("_shared", shared).withColumn(folded, F.explode(lists)).drop("_shared")


def with_dense_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[str],
    lead_weights: DataFrame | None = None,
    num_buckets: int | None = None,
    copies: str | None = None,
    chunk_rows: int = 1 << 22,
    group_rows: int = 1 << 20,
    folded: str | None = None,
) -> DataFrame:
    """Prepend `id_col` numbering rows densely from 1 by `order` ascending, NULLs last.

    `order` must hold every column of `df` except `copies` and `folded`, and `order[0]`
    must be numeric or a timestamp.

    Identical rows are interchangeable, so they are numbered as one group:
    with `copies`, each input row stands for that many identical rows (the
    caller has collapsed them already); without it, identical rows are
    collapsed here by a map-side combined count.  Each distinct row gets the
    id range (rows before it, rows before it + copies] from a running sum in
    its bucket, and is then expanded to one row per id.  A group larger than
    `chunk_rows` is cut into chunks spread over tasks before expanding, so a
    group of copies holding a third of the data never lands in one task.
    A task numbers about `group_rows` rows, few enough to be sorted in memory, also
    when a partitioned write sorts them again.

    `folded` names a column of lists; it needs `copies` and `lead_weights`.  Its row stands for one row
    per element.  An element has the order columns that `df` lacks, `_rows` (how many
    times it counts) and `_before` (the `_rows` before it in its list, which is sorted).

    `lead_weights`, if given, has columns (order[0], weight) and states how
    many output rows carry each lead value.  The ids do not depend on how the
    input is partitioned.
    """
    spark = df.sparkSession
    lead = order[0]
    if copies is None:
        df = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_copies"))
        copies = "_copies"
    if lead_weights is None:
        lead_weights = df.select(lead, F.col(copies).cast("bigint").alias("weight"))

    buckets = num_buckets
    if buckets is None:
        rows = lead_weights.agg(F.sum("weight")).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // group_rows))
    values = lead_weights.select(_lead_as_double(lead_weights, lead).alias("_lead"), "weight")
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = values.where(~F.isnan("_lead")).approxQuantile("_lead", probabilities, 1.0 / (4 * buckets))
    # The bucketizer needs one finite split at least; any value is correct, it only balances work.
    splits = [float("-inf")] + (sorted(set(cuts)) or [0.0]) + [float("inf")]

    # One count per bucket: bounded by the bucket count, whatever the data size.
    per_bucket = sorted(
        (int(r["_bucket"]), int(r["_rows"]))
        for r in _bucketize(values, splits).groupBy("_bucket").agg(F.sum("weight").alias("_rows")).collect()
    )
    # Consecutive buckets merge into groups of about equal rows: as many groups as cores, or more
    # when the data needs them (about group_rows each), never more than the buckets.
    total = sum(rows for _, rows in per_bucket)
    wanted = min(len(per_bucket), max(spark.sparkContext.defaultParallelism, -(-total // group_rows)))
    target = max(1, -(-total // max(wanted, 1)))
    mapping, group_rows_seen, group, group_offset, running = [], [], 0, 0, 0
    for bucket, rows in per_bucket:
        if running > group_offset and running - group_offset + rows > target:
            group_rows_seen.append(running - group_offset)
            group, group_offset = group + 1, running
        mapping.append((bucket, group, group_offset))
        running += rows
    if per_bucket:
        group_rows_seen.append(running - group_offset)
    groups = max(len(group_rows_seen), 1)
    offset_frame = spark.createDataFrame(mapping, "_bucket int, _group int, _offset long")

    with_bucket = _bucketize(df.withColumn("_lead", _lead_as_double(df, lead)), splits)
    within = (
        Window.partitionBy("_group")
        .orderBy(*[F.asc_nulls_last(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    listed = [c for c in order if c not in df.columns]
    weight = "_weight" if folded else copies

    def weighed(rows: DataFrame) -> DataFrame:
        """Rows with lists take the place of their first element and count as all of them."""
        if not folded:
            return rows
        first, last = F.col(folded)[0], F.element_at(folded, -1)
        size = last["_before"] + last["_rows"] - first["_before"]
        return rows.withColumns({**{c: first[c] for c in listed}, weight: F.col(copies) * size})

    def grouped(rows: DataFrame) -> DataFrame:
        rows = rows.repartitionById(groups, "_group")
        leading = order[: min(order.index(c) for c in listed)] if folded else order
        return weighed(_open_shared(rows, leading, folded) if folded else rows)

    def id_ranges(spread: DataFrame) -> DataFrame:
        ranges = spread.withColumn("_last", F.sum(weight).over(within)).select(
            *order,
            *([folded, copies] if folded else []),
            (F.col("_offset") + F.col("_last") - F.col(weight) + 1).cast("bigint").alias("_from"),
            (F.col("_offset") + F.col("_last")).cast("bigint").alias("_to"),
        )
        if not folded:
            return ranges
        start = F.col("_from") - F.col(folded)[0]["_before"] * F.col(copies)
        opened = ranges.select(*[c for c in order if c not in listed], copies, start.alias("_start"), F.inline(folded))
        return opened.select(
            *order,
            (F.col("_start") + F.col("_before") * F.col(copies)).alias("_from"),
            (F.col("_start") + (F.col("_before") + F.col("_rows")) * F.col(copies) - 1).alias("_to"),
        )

    def expand(ranges: DataFrame) -> DataFrame:
        return ranges.select(F.explode(F.sequence("_from", "_to")).alias(id_col), *order)

    # A group of chunk_rows copies or more can only sit in a group holding that many rows.
    hot = [g for g, rows in enumerate(group_rows_seen) if rows >= chunk_rows]
    placed = with_bucket.join(F.broadcast(offset_frame), "_bucket")
    large = [g for g, rows in enumerate(group_rows_seen) if rows > 2 * group_rows]
    if large:
        parts = sum(-(-group_rows_seen[g] // group_rows) for g in large)
        # stated on the leading column itself, so that only these rows are built a second time
        bounds = [(splits[bucket], splits[bucket + 1]) if bucket < len(splits) - 1 else None for bucket, g, _ in mapping if g in large]
        lead_value = _lead_as_double(df, lead)
        inside = F.lit(False)
        for bound in bounds:
            inside = inside | (F.isnan(lead_value) if bound is None else (lead_value >= bound[0]) & (lead_value < bound[1]))
        crowded = _bucketize(df.where(inside).withColumn("_lead", lead_value), splits)
        crowded = crowded.join(F.broadcast(offset_frame), "_bucket")
        if folded:
            crowded = crowded.withColumn(folded, F.explode(_one_each(folded)))
        ranges = id_ranges(grouped(placed.where(~F.col("_group").isin(large)))).unionByName(
            id_ranges(_cut_on_all_columns(weighed(crowded), order, weight, parts))
        )
    else:
        ranges = id_ranges(grouped(placed))
    columns = order if folded else [c for c in df.columns if c != copies]
    if not hot:
        return expand(ranges).select(id_col, *columns)

    size = F.col("_to") - F.col("_from") + 1
    small = ranges.where(size < chunk_rows)
    # Large groups are cut into chunks and spread over tasks before being expanded.  Both parts
    # read the same numbered rows, whose shuffle is done once.
    large = ranges.where(size >= chunk_rows)
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_to") - F.col("_from")) / chunk_rows)))
    pieces = (
        large.select(*order, "_from", "_to", chunk.alias("_chunk"))
        .select(
            *order,
            (F.col("_from") + F.col("_chunk") * chunk_rows).alias("_from"),
            F.least(F.col("_from") + (F.col("_chunk") + 1) * chunk_rows - 1, F.col("_to")).alias("_to"),
        )
        .repartition(groups, "_from")
    )
    return expand(small.unionByName(pieces)).select(id_col, *columns)
