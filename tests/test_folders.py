"""Tables of very many small partitions: the same folders and rows as Spark's own partitioned writer gives."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tunelake.sources.folders import read_folders, write_folders
from tunelake.sources.storage import write_star
from tunelake.sources.tables import read_star

SCHEMA = "song_id string, title string, artist_id string, year int, duration float"
ARTISTS = ["AR1", " ", "a/b=c", "50%", "é#ü", "[x]{y}^", "it's", 'say "hi"', "tab\there", "back\\slash", "q?*:", None, ""]


def folders(root: str) -> set[str]:
    return {str(f.parent.relative_to(root)) for f in Path(root).rglob("*.parquet") if not f.name.startswith(".")}


def test_folders_and_rows_are_those_of_the_partitioned_writer(spark, scratch_dir):
    rows = [(f"S{i}", "Ünder", artist, year, 1.5) for i, artist in enumerate(ARTISTS) for year in (None, 0, 1999)]
    df = spark.createDataFrame(rows, SCHEMA)
    ours, theirs = f"{scratch_dir}/ours", f"{scratch_dir}/theirs"
    write_folders(df.union(df), ours, ["year", "artist_id"])
    write_folders(df, ours, ["year", "artist_id"])
    df.write.partitionBy("year", "artist_id").parquet(theirs)
    assert folders(ours) == folders(theirs)
    read = [sorted(spark.read.schema(SCHEMA).parquet(path).collect(), key=str) for path in (ours, theirs)]
    assert read[0] == read[1] and len(read[0]) == len(rows)
    # Hadoop's local file system leaves a checksum file, and starts a process, for every file that it creates
    assert not list(Path(ours).rglob("year=*/**/*.crc"))


def test_an_empty_table_replaces_the_earlier_one(spark, scratch_dir):
    df = spark.createDataFrame([("S1", "One", "AR1", 2000, 1.0)], SCHEMA)
    write_folders(df, f"{scratch_dir}/songs", ["year", "artist_id"])
    write_folders(df.limit(0), f"{scratch_dir}/songs", ["year", "artist_id"])
    assert spark.read.schema(SCHEMA).parquet(f"{scratch_dir}/songs").count() == 0


def test_rows_and_files_are_those_of_the_partitioned_reader(spark, scratch_dir):
    rows = [(f"S{i}", None if i % 3 else "Ünder", artist, year, 1.5) for i, artist in enumerate(ARTISTS) for year in (None, 0, 1999)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_folders(df.union(df), f"{scratch_dir}/songs", ["year", "artist_id"])
    theirs = spark.read.schema(SCHEMA).parquet(f"{scratch_dir}/songs")
    ours = read_folders(spark, f"{scratch_dir}/songs", theirs.schema, ["year", "artist_id"], file_column="file")
    assert sorted(ours.drop("file").collect(), key=str) == sorted(theirs.collect(), key=str)
    assert ours.drop("file").schema == theirs.schema
    assert ours.select("file").distinct().count() == theirs.select(F.col("_metadata.file_path")).distinct().count()


def test_songs_are_found_and_read_inside_tasks(spark, scratch_dir):
    df = spark.createDataFrame([("S1", "One", "AR1", 2000, 1.0)], SCHEMA)
    write_star(df, scratch_dir, "songs")
    songs = read_star(spark, scratch_dir, "songs")
    # a list of files made before the query starts would hold one for every year and artist
    assert songs.collect() == df.collect() and songs.inputFiles() == []
    write_star(df.limit(0), scratch_dir, "songs")
    assert read_star(spark, scratch_dir, "songs").count() == 0
