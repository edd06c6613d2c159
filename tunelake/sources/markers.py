"""Small progress records kept as files on the job's file system.

Jobs that must resume after a stop record each finished unit of work as a
tiny file.  The files are written and listed through the Hadoop FileSystem
API of the session, so they live next to the data on any file system Spark
can write to (local, HDFS, object stores).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from tunelake.session import job_root


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file; readers see the old text or the new one, never a part."""
    folder, name = path.rsplit("/", 1)
    draft, fs = _path(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it; None on file systems that only Hadoop reaches."""
    p, fs = _path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def has_subfolders(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds at least one folder (a partitioned table with data)."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and any(s.isDirectory() for s in fs.listStatus(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern."""
    p, fs = _path(spark, pattern)
    return [str(s.getPath().toString()) for s in fs.globStatus(p) or []]


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder (empty when the folder does not exist)."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
    return sorted(name for name in names if not name.startswith("_draft-"))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every data file under `path`, by file."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return {}
    found, files = fs.listFiles(p, True), {}
    while found.hasNext():
        status = found.next()
        if not str(status.getPath().getName()).startswith(("_", ".")):
            files[str(status.getPath().toString())] = f"{status.getLen()}:{status.getModificationTime()}"
    return files


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the names, sizes and modification times of every file under `paths`."""
    digest = hashlib.sha1()
    for path in paths:
        p, fs = _path(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}:missing".encode())
            continue
        found = fs.listFiles(p, True)
        entries = []
        while found.hasNext():
            status = found.next()
            entries.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()


def input_job_root(spark: SparkSession, data_dir: str, job: str, tables: list[str]) -> str:
    """Output folder of a job over the present files of its input tables.

    The same files give the same folder, so a job resumes there; changed inputs
    start from an empty one.
    """
    files = files_fingerprint(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables])
    return f"{job_root(spark, data_dir, job)}/inputs-{files[:16]}"
