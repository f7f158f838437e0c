"""Parquet table writes that report their row counts, and the shared work folder.

Row counts come from an :class:`~pyspark.sql.Observation` attached to the
written frame, so they are gathered by the write itself instead of by a
second ``count()`` job over the same data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh private folder, which is
    then registered as its checkpoint folder; a cluster session without it
    is an error, since a folder on one machine is not visible to executors.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables inside the shared folder."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored_once(frame: DataFrame) -> DataFrame:
    """``frame`` as read back from a fresh folder, so that it is computed once however often it is used."""
    folder = new_run_folder(frame.sparkSession, "once")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet to ``path``, a new folder unless ``mode`` is append; the number of rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def counts_frame(spark: SparkSession, rows: list[tuple[str, int]], name_col: str = "table_name",
                 count_col: str = "rows") -> DataFrame:
    """A small frame of (name, count) pairs reported by a job."""
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")
