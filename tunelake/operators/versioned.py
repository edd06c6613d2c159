"""Keyed tables updated by newer versions, stored merge-on-read on plain Parquet.

A table lives under one root:

- `base/`: the snapshot built from the original catalog, one row per key,
  with the version columns `loaded_at` (NULL: older than any update) and
  `track_path` next to the payload; optionally partitioned.
- `changes/batch=<signature>/`: for each applied batch of updates, the rows
  whose newest valid version changed.  The signature is a hash of the
  batch's content, so applying the same batch again rewrites the same
  folder with the same rows.

The current table is the newest version per key over base and changes,
ordered by (loaded_at, track_path) with NULL loaded_at oldest.  Applying a
batch writes only the changed keys, never the whole table, and no folder of
an earlier run is removed by this code.  Compaction folds base and changes
into the base of a new root; it keeps the version columns, so updates can
still be merged there in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.expressions import all_filled
from tunelake.operators.dedupe import newest_per_key
from tunelake.sources.folders import read_folders, write_folders
from tunelake.sources.markers import has_subfolders

VERSION = ["loaded_at", "track_path"]


def versions(
    records: DataFrame,
    updates: DataFrame | None,
    key: str,
    payload: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Valid versions: original records (loaded_at NULL) and updates, rows with every required text filled."""
    cols = [key, *payload, *VERSION]
    base = records.withColumn("loaded_at", F.lit(None).cast("timestamp")).select(*cols)
    out = base if updates is None else base.unionByName(updates.select(*cols))
    return out.where(all_filled(*required))


def newest(versions_df: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """One row per key: the version with the largest (loaded_at, track_path).

    Versions equal in (loaded_at, track_path) are copies of one delivery, so
    the choice is deterministic.
    """
    return newest_per_key(versions_df, [key], VERSION, [*payload, *VERSION])


def batch_signature(df: DataFrame) -> str:
    """A content hash of a batch of rows, independent of row order and partitioning."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"),
        F.sum(F.hash(*df.columns).cast("decimal(38,0)")).alias("g"),
    ).collect()[0]
    return f"{row['n']}_{row['h'] or 0}_{row['g'] or 0}".replace("-", "m")


class VersionedTable:
    """A merge-on-read keyed table under `root` (see the module docstring)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        payload: Sequence[str],
        required: Sequence[str],
        types: T.StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.payload = list(payload)
        self.required = list(required)
        self.partition_by = list(partition_by)
        self.columns = [key, *self.payload, *VERSION]
        self.schema = T.StructType([types[c] for c in self.columns])

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*self.columns)
        if not self.partition_by:
            df.write.mode("overwrite").parquet(path)
            return
        write_folders(df, path, self.partition_by)

    def create(self, records: DataFrame) -> None:
        """Replace the base snapshot with the newest valid original record per key."""
        base = newest(versions(records, None, self.key, self.payload, self.required), self.key, self.payload)
        self._write(base, f"{self.root}/base")

    def _stored(self, skip_batch: str | None = None) -> DataFrame:
        schema = self.schema
        base = f"{self.root}/base"
        if self.partition_by:
            parts = [read_folders(self.spark, base, schema, self.partition_by)]
        else:
            parts = [self.spark.read.schema(schema).parquet(base)]
        changes = f"{self.root}/changes"
        if has_subfolders(self.spark, changes):
            with_batch = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
            stored = self.spark.read.schema(with_batch).option("basePath", changes).parquet(changes)
            if skip_batch is not None:
                stored = stored.where(F.col("batch") != skip_batch)
            parts.append(stored.select(*[stored[c].cast(schema[c].dataType) for c in self.columns]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        """The newest version per key, with version columns; a base without changes is read as it is."""
        stored = self._stored()
        if not has_subfolders(self.spark, f"{self.root}/changes"):
            return stored
        return newest(stored, self.key, self.payload)

    def compact(self, root: str) -> VersionedTable:
        """Write the current table as the base of a new table under `root`, with no changes pending."""
        if root.rstrip("/") == self.root:
            raise ValueError("a table is compacted into another folder than its own")
        compacted = VersionedTable(
            self.spark, root, self.key, self.payload, self.required, self.schema, self.partition_by
        )
        compacted._write(self.current(), f"{compacted.root}/base")
        return compacted

    def apply(self, updates: DataFrame) -> str:
        """Merge a batch of newer versions; writes only keys whose newest version changes.

        Returns the batch signature.  Applying the same batch again leaves the
        current table unchanged.
        """
        signature = batch_signature(updates.select(*self.columns))
        incoming = updates.select(*self.columns).where(all_filled(*self.required))
        touched = incoming.select(self.key).distinct()
        # Only the touched keys are kept, so the table is read once however often they are used.
        stored = self._stored(skip_batch=signature).join(touched, self.key, "left_semi").select(*self.columns)
        before = newest(stored, self.key, self.payload).persist()
        candidates = before.unionByName(incoming)
        winners = newest(candidates, self.key, self.payload)
        same = None
        for c in self.columns:
            cond = winners[c].eqNullSafe(before[c])
            same = cond if same is None else same & cond
        changed = winners.join(before, same, "left_anti")
        try:
            changed.select(*self.columns).write.mode("overwrite").parquet(f"{self.root}/changes/batch={signature}")
        finally:
            before.unpersist()
        return signature
