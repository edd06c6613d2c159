"""Tables with one folder per partition value and very many small partitions.

Where Hadoop's native library is missing, its local file system starts a process for
every file it creates, which takes far longer than writing a few rows.  Spark's readers list
all folders before a query starts and plan a scan file by file.  On local and mounted file
systems the tasks therefore write, list and read the files themselves.  The folders are those of
Spark's own partitioned writer, which serves every other file system, as its reader does.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources.markers import local_path, write_marker

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def folder_name(column: str) -> Column:
    """The folder of each row's value in `column`, as Spark's partitioned writer names it."""
    characters = F.split(F.col(column).cast("string"), "")
    escaped = F.transform(
        characters, lambda c: F.when(c.rlike(ESCAPED), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c)
    )
    text = F.nullif(F.array_join(escaped, ""), F.lit(""))
    return F.concat(F.lit(f"{column}="), F.coalesce(text, F.lit(NO_VALUE)))


def _file_writer(path: str, run: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows sorted by their last column, the folder: one file per folder and batch.

    A repeated task replaces its files.  The function calls nothing else of this package, so
    executors need not be able to import it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for number, batch in enumerate(batches):
            name = f"part-{task.partitionId():05d}-{number}-{run}.parquet"
            rows = pa.Table.from_batches([batch])
            stored = rows.select(rows.column_names[:-1])
            start = 0
            for folder, group in groupby(rows[-1].to_pylist()):
                count = len(list(group))
                target = f"{path}/{folder}"
                draft = f"{target}/.{name}-{task.taskAttemptId()}"
                os.makedirs(target, exist_ok=True)
                # written at once from memory, which for a few rows takes half the time
                content = pa.BufferOutputStream()
                pq.write_table(stored.slice(start, count), content, use_dictionary=False, store_schema=False)
                with open(draft, "wb") as out:
                    out.write(content.getvalue())
                os.replace(draft, f"{target}/{name}")
                start += count
            yield pa.record_batch([pa.array([start], pa.int64())], names=["rows"])

    return write


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the table at `path` by the rows of `df`, in one folder per value of `partition_by`.

    The rows of a folder go to one task.  The number of folders drives the cost, not the
    bytes, so the shuffle is sized to the cluster's cores; adaptive coalescing
    would let one task write every folder of a small table.
    """
    spark = df.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    local = local_path(spark, path)
    if local is None:
        placed = df.repartition(tasks, *partition_by).sortWithinPartitions(*partition_by)
        placed.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    emptied = spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*partition_by)
    emptied.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    stored = [c for c in df.columns if c not in partition_by]
    placed = df.select(*stored, F.concat_ws("/", *map(folder_name, partition_by)).alias("_folder"))
    placed = placed.repartition(tasks, "_folder").sortWithinPartitions("_folder")
    placed.mapInArrow(_file_writer(local, uuid.uuid4().hex), "rows long").agg(F.sum("rows")).collect()
    write_marker(spark, f"{path}/_SUCCESS", "")


def _subfolders(path: str, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the folders of `column`'s values inside each given folder."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                names = [f"{folder}/{name}" for name in os.listdir(f"{path}{folder}") if name.startswith(f"{column}=")]
                for start in range(0, len(names), 10_000):
                    yield pa.record_batch([pa.array(names[start : start + 10_000], pa.string())], names=["folder"])

    return listed


def _file_reader(path: str, columns: list[str], levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the rows of each given folder, with the values in the folder's name and the file as texts behind them."""
    no_value, files_at_once = NO_VALUE, 2_000

    def joined(tables: list[pa.Table], places: list[list[str | None]]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(tables).combine_chunks()
        source = pa.array([number for number, table in enumerate(tables) for _ in range(len(table))], pa.int64())
        for level in range(levels + 1):
            texts = pa.array([place[level] for place in places], pa.string())
            rows = rows.append_column(f"_place{level}", texts.take(source))
        yield from rows.to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, places = [], []
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                values = [unquote(name.split("=", 1)[1]) for name in folder.split("/")[1:]]
                for name in os.listdir(f"{path}{folder}"):
                    if name.startswith((".", "_")):
                        continue
                    file = f"{path}{folder}/{name}"
                    with open(file, "rb") as content:
                        stored = pq.ParquetFile(pa.BufferReader(content.read()))
                    tables.append(stored.read(columns, use_threads=False).select(columns))
                    places.append([*[None if value == no_value else value for value in values], file])
                    if len(tables) == files_at_once:
                        yield from joined(tables, places)
                        tables, places = [], []
        if tables:
            yield from joined(tables, places)

    return read


def read_folders(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str], file_column: str | None = None
) -> DataFrame:
    """The rows that `write_folders` stored at `path`, typed by `schema`.

    `file_column` names a further column for the data file of each row.
    """
    local = local_path(spark, path)
    if local is None:
        rows = spark.read.schema(schema).parquet(path)
        files = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
        return rows.select(*schema.names, *files)
    tasks = spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([("",)], "folder string")
    for column in partition_by:
        folders = folders.mapInArrow(_subfolders(local, column), "folder string").repartition(tasks, "folder")
    stored = [f for f in schema if f.name not in partition_by]
    places = [T.StructField(f"_place{level}", T.StringType()) for level in range(len(partition_by) + 1)]
    reader = _file_reader(local, [f.name for f in stored], len(partition_by))
    rows = folders.mapInArrow(reader, T.StructType([*stored, *places]))
    values = {column: F.col(f"_place{level}").cast(schema[column].dataType) for level, column in enumerate(partition_by)}
    files = [F.col(f"_place{len(partition_by)}").alias(file_column)] if file_column else []
    return rows.select(*[values.get(name, F.col(name)).alias(name) for name in schema.names], *files)
