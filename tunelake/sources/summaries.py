"""Summaries of the landed event log that grow with it.

A summary holds what a report needs of the log in a form that can be merged: counts,
or sketches of distinct or frequent values.  When data files have landed, only they
are read; their summary rows are stored beside the earlier ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources.markers import data_files, read_marker, write_marker
from tunelake.sources.tables import read_event_files

# Beyond this many writes, the next one stores all rows together again.
MOST_WRITES = 100


def log_summary(spark: SparkSession, data_dir: str, root: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `summarise` over the whole landed log, calculated for new data files only.

    `summarise` takes log lines.  Its rows for two sets of data files must together say as
    much as its rows for both at once.  The summary is kept under `root`.  When a data file that was summarised
    has changed or gone, the summary starts anew.
    """
    note = f"{root.rstrip('/')}/_SUMMARISED"
    landed = data_files(spark, f"{data_dir.rstrip('/')}/listen_events.parquet")
    known = json.loads(read_marker(spark, note) or '{"files": {}, "writes": []}')
    if not known["files"].items() <= landed.items():
        known = {"files": {}, "writes": []}
    new = sorted(landed.keys() - known["files"].keys())
    if new or not known["writes"]:
        rows, writes = summarise(read_event_files(spark, new or sorted(landed))), known["writes"]
        if len(writes) >= MOST_WRITES:
            rows, writes = rows.unionByName(spark.read.parquet(*writes)), []
        write = f"{root.rstrip('/')}/rows-{uuid.uuid4().hex}"
        rows.write.parquet(write)
        known = {"files": landed, "writes": [*writes, write]}
        write_marker(spark, note, json.dumps(known))
    return spark.read.parquet(*known["writes"])
