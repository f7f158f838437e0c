"""Exact duplicates by merging runs of digests in a tree.

Each scan task makes a run: one row per different text with the identifier to
keep and the number of rows. Runs are merged in rounds, ``FAN_IN`` into one,
until one run is left. A text that fills a third of the corpus is one row per
task from the start, and a run is spread over all tasks by digest, so no task
sees a whole group or a whole run.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sinks.files import new_run_folder

RUNS = 64
FAN_IN = 8


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def merge_runs(rows: DataFrame, same: list[str], key: str, largest: bool) -> DataFrame:
    """One row per distinct ``same`` columns: ``keep`` (an extreme ``key``) and ``group_size``.

    The identifiers are compared as structs, which Spark aggregates by sorting:
    every task sorts its run by digest and merges the sorted runs it receives.
    """
    extreme = F.max if largest else F.min
    runs = rows.select(
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"), *same,
        F.struct(F.col(key).isNull() != F.lit(largest), F.col(key).alias("id")).alias("keep"),
        F.lit(1).cast("bigint").alias("group_size"))
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (runs.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), *same)
                .agg(extreme("keep").alias("keep"), F.sum("group_size").alias("group_size")))
    return runs.select(*same, F.col("keep.id").alias("keep"), "group_size")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 largest: bool = False) -> DataFrame:
    """Per row of ``docs``: key, digest (SHA-256), keep_id, group_size, kept.

    Texts are equal when they are identical after lower-casing A-Z. NULL counts
    as empty. The row with the smallest key of a group stays, or the largest if
    ``largest``; a NULL key stays only when its group has no other. Rows that
    repeat the kept key with the same text are all marked as kept. Two texts
    count as equal only if their lengths and a second hash agree as well.
    """
    spark = docs.sparkSession
    normal = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    folder = new_run_folder(spark, "digests")
    (docs.select(F.col(key).alias("key"), normal.alias("text"))
     .select("key", F.unhex(F.sha2("text", 256)).alias("digest"),
             F.octet_length("text").alias("size"), F.xxhash64("text").alias("check"))
     .write.parquet(folder))
    digests = spark.read.parquet(folder)
    same = ["digest", "size", "check"]
    # Only repeated texts need a partner. Stored, they join as a plain table, whose
    # frequent keys Spark can split.
    merge_runs(digests, same, "key", largest).filter("group_size > 1").write.parquet(folder + "-groups")
    groups = spark.read.parquet(folder + "-groups")
    alone = F.col("group_size").isNull()
    return digests.join(groups, same, "left").select(
        F.col("key").alias(key), "digest",
        F.when(alone, F.col("key")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | F.col("key").eqNullSafe(F.col("keep"))).alias("kept"))
