"""Tables that survive a stopped load: every load writes new folders, one log row makes them count.

A load writes each of its tables to ``<root>/<table>/load=<load>`` and, once all of
them are complete and checked, appends its row to a log under the same root. Readers
take only the loads that the log names. A load that stops half-way therefore changes
nothing, and running it again is safe. Folders of stopped or superseded loads stay
until their owner removes them. One load at a time may write to a root.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_COLUMN = "load"


def new_load() -> str:
    """A name for a load that no other load has."""
    return f"load-{uuid.uuid4().hex}"


def load_folder(root: str, table: str, load: str) -> str:
    """Where ``load`` keeps its rows of ``table``."""
    return os.path.join(root, table, f"{LOAD_COLUMN}={load}")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path``; no rows before the first load is finished."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_to_log(entries: DataFrame, path: str) -> None:
    """Append ``entries`` as one file, so that they appear all at once.

    They are computed by as many tasks as they have partitions, and only then brought together.
    """
    entries.repartition(1).write.mode("append").parquet(path)


def commit_entry(spark: SparkSession, path: str, name: str, entry: dict) -> None:
    """Add ``entry`` to the ledger folder ``path`` as the JSON file ``name``, whole or not at all.

    The file is written under a name that readers skip and then renamed. A ``name``
    that is there already stays as it is.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, draft = hadoop.Path(path, name), hadoop.Path(path, f"_{name}-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    out = files.create(draft)
    try:
        out.write(json.dumps(entry).encode())
    finally:
        out.close()
    if not files.rename(draft, target):
        raise OSError(f"{target} could not be written")


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All entries of a ledger folder; no rows before the first one."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def read_loads(spark: SparkSession, root: str, table: str, loads: list[str],
               schema: str | None = None, where: Column | None = None) -> DataFrame:
    """Rows of ``table`` that ``loads`` wrote; other folders are not opened.

    ``schema`` (without the load column) is needed where a table may hold no file at all.
    ``where`` may also name the load column.
    """
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, {LOAD_COLUMN} string")
    rows = reader.parquet(os.path.join(root, table)).where(F.col(LOAD_COLUMN).isin(loads))
    return (rows if where is None else rows.where(where)).drop(LOAD_COLUMN)
