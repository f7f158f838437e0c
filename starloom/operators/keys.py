"""Dense surrogate keys and row ids without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DIGITS = 3


def key_bucket(key: str, digits: int = DEFAULT_BUCKET_DIGITS) -> Column:
    """Hash bucket of a key: the first ``digits`` hex digits of its MD5."""
    return F.substring(F.md5(F.col(key).cast("string")), 1, digits)


def with_surrogate_key(
    df: DataFrame,
    key: str,
    sk: str,
    offset: Column | int = 0,
    digits: int = DEFAULT_BUCKET_DIGITS,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``sk`` = offset + 1..N to a frame holding one row per distinct ``key``.

    The number of a key is its rank in the order (MD5 bucket, key). Keys are
    spread over ``16**digits`` buckets by hash, numbered inside each bucket by a
    window partitioned by bucket, and shifted by the running total of the
    bucket sizes. Only the bucket-size table (at most ``16**digits`` rows) is
    broadcast, no partition ever holds more than its bucket, and rerunning on
    the same keys gives the same numbers.

    The bucket sizes need a pass of their own. ``keys``, a frame with the same keys
    that costs less than ``df``, spares computing ``df`` twice.
    """
    bucketed = df.withColumn("_sk_bucket", key_bucket(key, digits))
    counted = df if keys is None else keys
    sizes = counted.select(key_bucket(key, digits).alias("_sk_bucket")).groupBy("_sk_bucket").agg(F.count(F.lit(1)).alias("_sk_size"))
    # A window without partition is fine here: it runs over the bucket-size
    # table, whose row count is bounded by 16**digits.
    running = Window.orderBy("_sk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_sk_bucket", F.coalesce(F.sum("_sk_size").over(running), F.lit(0)).alias("_sk_start")
    )
    inside = Window.partitionBy("_sk_bucket").orderBy(F.col(key).asc_nulls_last())
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        bucketed.withColumn("_sk_pos", F.row_number().over(inside))
        .join(F.broadcast(starts), "_sk_bucket")
        .withColumn(sk, (offset_col + F.col("_sk_start") + F.col("_sk_pos")).cast("bigint"))
        .drop("_sk_bucket", "_sk_start", "_sk_pos")
    )


def with_row_ids(df: DataFrame, col: str, offset: Column | int = 0) -> DataFrame:
    """Add ``col`` = offset + 1..N, one distinct number per row, copies included.

    Rows are numbered by their input partition and their position inside it,
    then shifted by the running total of the partition sizes. Nothing is
    shuffled except the per-partition counts (one row per input partition).
    ``df`` must reproduce the same partitions on every evaluation, which holds
    for a file scan followed by narrow operations; put a checkpoint in front of
    anything else.
    """
    tagged = df.withColumn("_rid_part", F.spark_partition_id()).withColumn(
        "_rid_mono", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_rid_part").agg(F.count(F.lit(1)).alias("_rid_size"))
    running = Window.orderBy("_rid_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_rid_part", F.coalesce(F.sum("_rid_size").over(running), F.lit(0)).alias("_rid_start")
    )
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    # monotonically_increasing_id = partition index * 2**33 + row index.
    row_index = F.col("_rid_mono") - F.shiftleft(F.col("_rid_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(starts), "_rid_part")
        .withColumn(col, (offset_col + F.col("_rid_start") + row_index + 1).cast("bigint"))
        .drop("_rid_part", "_rid_mono", "_rid_start")
    )
