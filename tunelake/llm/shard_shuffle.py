"""Global shuffle of a dataset into equal shards, in two passes that never hold it whole.

The first pass scatters the rows uniformly into buckets small enough for memory;
the second gives each bucket a Fisher-Yates shuffle and writes it.  The written
buckets in order are one random permutation of the dataset, and consecutive
equal stretches of it are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.scratch import stored

SHARDS = 8
BUCKET_BYTES = 24 << 20


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (none for null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(
    rows: DataFrame, text_column: str = "text", shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle all rows and deal them into `shards` whose row counts differ by one at most.

    Returns every input column with `shard` (from 0) and `slot` (the row's place in
    its shard, from 0 without gaps), read from the shuffled files.  Input columns
    of these names are replaced.  `text_column` only serves to size the buckets.

    Rows are scattered by a seeded hash of their position in the input, so equal
    rows, repeated or null ids and hot keys spread like any others.  The same files
    read in the same splits give the same shuffle.  An empty input gives no rows.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.agg(F.sum(text_bytes(text_column))).first()[0] or 0
    buckets = total // bucket_bytes + 1

    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = rows.select(F.struct(*columns).alias("row"), place.alias("place")).select(
        "row", "place", F.pmod("place", F.lit(buckets)).cast("int").alias("bucket")
    )
    shuffled = stored(
        scattered.repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket", "place")  # the order in which rows arrive varies
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
        .select("bucket", F.posexplode("rows").alias("position", "row")),  # a struct, whose columns may have any name
        "shuffled",
    )
    # one row per bucket
    sizes = shuffled.groupBy("bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    count = shuffled.count()
    small, larger = count // shards, count % shards
    edge = larger * (small + 1)
    at = F.col("start") + F.col("position")
    shard = F.when(at < edge, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - edge) / max(small, 1)))
    slot = F.when(at < edge, at % (small + 1)).otherwise((at - edge) % max(small, 1))
    return shuffled.join(F.broadcast(starts), "bucket").select(
        *[F.col("row")[c].alias(c) for c in columns], shard.cast("int").alias("shard"), slot.cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts, with each text's size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shuffle_into_shards(docs).select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
