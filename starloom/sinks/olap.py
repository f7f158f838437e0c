"""Writing marts to a columnar analytics store, each with its declared sort key.

Over JDBC the sort key becomes the target's table clause (``ENGINE =
MergeTree() ORDER BY (...)``) and the table is replaced on every run. For a
file target the same key lays the rows out: a range partitioning on the key
plus a sort inside each file, which gives files with disjoint, ordered key
ranges that readers can skip by their min/max statistics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import marts as M
from starloom.plans.star import Star
from starloom.sinks.files import counts_frame, write_counted
from starloom.sinks.loads import append_to_log, load_folder, new_load, read_log

OLAP_MARTS = list(M.OLAP_SORT_KEYS)

LOG, LOG_SCHEMA = "loads", "number bigint, load string"


def table_clause(sort_key: list[str]) -> str:
    """The columnar store's table clause for ``sort_key`` (an unsorted table when empty)."""
    order = f"({', '.join(sort_key)})" if sort_key else "tuple()"
    return f"ENGINE = MergeTree() ORDER BY {order}"


def write_olap_jdbc(df: DataFrame, url: str, table: str, sort_key: list[str],
                    properties: dict[str, str]) -> None:
    """Replace ``table`` in the store with ``df``, declaring ``sort_key`` on it."""
    (df.write.mode("overwrite")
     .option("createTableOptions", table_clause(sort_key))
     .jdbc(url, table, properties=properties))


def sorted_layout(df: DataFrame, sort_key: list[str], files: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``sort_key`` for a file target."""
    if not sort_key:
        return df
    parts = files or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(parts, *sort_key).sortWithinPartitions(*sort_key)


def write_olap_files(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Replace the six columnar marts under ``root``; (mart, sort key, rows written).

    Readers (:func:`olap_mart`) find the former marts until all new ones are written.
    """
    load, rows = new_load(), []
    for name in OLAP_MARTS:
        key = M.OLAP_SORT_KEYS[name]
        written = write_counted(sorted_layout(M.MARTS[name](star), key), load_folder(root, name, load))
        rows.append((name, ", ".join(key), written))
    log = os.path.join(root, LOG)
    number = read_log(spark, log, LOG_SCHEMA).count() + 1
    append_to_log(spark.createDataFrame([(number, load)], LOG_SCHEMA), log)
    return spark.createDataFrame(rows, "mart_name string, sort_key string, rows bigint")


def olap_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The columnar mart ``name`` as the last finished :func:`write_olap_files` left it."""
    last = read_log(spark, os.path.join(root, LOG), LOG_SCHEMA).orderBy(F.desc("number")).first()
    return spark.read.parquet(load_folder(root, name, last.load))


__all__ = ["OLAP_MARTS", "counts_frame", "olap_mart", "sorted_layout", "table_clause", "write_olap_files",
           "write_olap_jdbc"]
