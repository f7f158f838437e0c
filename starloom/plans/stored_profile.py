"""The column profile of a table that grows batch by batch, kept without reading old rows again.

Every batch leaves one row: its own counts, extremes and sketches. The profile of the
whole table is the merge of these rows, a few hundred kilobytes each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.profile import merged_profile, partial_profile
from starloom.sinks.loads import append_to_log, folder_exists

PROFILES = "profiles"


def add_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: str) -> None:
    """Store the profile of ``batch`` under ``root``; a ``batch_id`` that is there already changes nothing."""
    path = os.path.join(root, PROFILES)
    if folder_exists(spark, path) and not spark.read.parquet(path).where(F.col("batch_id") == batch_id).isEmpty():
        return
    append_to_log(partial_profile(batch).withColumn("batch_id", F.lit(batch_id)), path)


def stored_profile(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The profile of all batches together; ``schema`` is that of the table."""
    return merged_profile(spark.read.parquet(os.path.join(root, PROFILES)), schema)
