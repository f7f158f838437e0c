"""The history of customer attributes, with the period in which each version held.

Stored is one row per customer and sale date: the attributes stated on that date.
A later batch, late sales included, only adds rows of its own. The periods follow
from the stored days when the history is read, so a late sale splits or moves them,
and a batch that is added twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.schemas import CUSTOMER
from starloom.sinks.loads import append_to_log, load_folder, new_load, read_loads, read_log

DAYS, LOG = "customer_days", "customer_loads"


def _one_per_day(days: DataFrame) -> DataFrame:
    """One state per customer and date; of different ones the greatest."""
    return days.groupBy("customer_id", "valid_from").agg(F.max("state").alias("state"))


def add_sales(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Add the customer attributes that the sales in ``raw`` state to the history under ``root``."""
    state = F.struct(*[F.col(source).alias(name) for name, source in CUSTOMER.attributes])
    dated = raw.where(F.col(CUSTOMER.source_key).isNotNull() & F.col("sale_date").isNotNull())
    load = new_load()
    _one_per_day(dated.select(
        F.col(CUSTOMER.source_key).alias("customer_id"), F.col("sale_date").alias("valid_from"),
        state.alias("state"))).write.parquet(load_folder(root, DAYS, load))
    append_to_log(spark.createDataFrame([(load,)], "load string"), os.path.join(root, LOG))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer and version: its period, whether it is the current one, and the attributes."""
    loads = [row.load for row in read_log(spark, os.path.join(root, LOG), "load string").collect()]
    ordered = Window.partitionBy("customer_id").orderBy("valid_from")
    # The first day has no state before it, which differs from a state without any value.
    versions = (_one_per_day(read_loads(spark, root, DAYS, loads))
                .withColumn("_before", F.lag("state").over(ordered))
                .where(~F.col("state").eqNullSafe(F.col("_before"))))
    until = F.date_sub(F.lead("valid_from").over(ordered), 1)
    return versions.withColumn("valid_to", until).select(
        "customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "state.*")
