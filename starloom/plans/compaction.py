"""Merging the many small files that frequent loads leave in the stored sales fact.

Every load adds files to each month it has sales in. A merge writes the sales of such
months once more, in files of about a given size, and its row in the log puts them in
the place of the small files: readers find every sale once, before and after. Rows keep
their keys and the name of their batch, so batches stay known and stored totals hold. The
small files are no longer read; like those of stopped loads, they are left for their owner
to remove once no reader that started earlier needs them (:func:`unread_folders` names them).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.jobs import COMPACTION, FACT_PARTITIONS, StoredStar, month_number
from starloom.sinks.files import write_counted
from starloom.sinks.loads import folder_exists, load_folder, new_load

FILE_BYTES = 128 * 1024 * 1024


def stored_months(stored: StoredStar) -> DataFrame:
    """Per month of the stored fact: sales, batches with a sale, files, their bytes and the loads that wrote them."""
    files = stored.read("fact_sales").groupBy(
        *FACT_PARTITIONS, "batch_id", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))
    # A merged file holds several batches but counts once.
    per_file = files.groupBy(*FACT_PARTITIONS, "file", "bytes").agg(
        F.sum("rows").alias("rows"), F.collect_set("batch_id").alias("batches"))
    return per_file.groupBy(*FACT_PARTITIONS).agg(
        F.sum("rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("batches")))).cast("bigint").alias("loads"),
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.collect_set(F.regexp_extract("file", "/load=([^/]+)/", 1)).alias("folders"))


def compact_sales(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of months that hold more of them than their size needs; every month before and after.

    A month that one merge wrote as a whole is left alone, so a second run writes nothing.
    A merge that stops half-way changes nothing. Of the data, only a row per month comes to the driver.
    """
    stored = StoredStar(spark, root)
    before = stored_months(stored).checkpoint()
    needed = F.ceil(F.col("bytes") / file_bytes)
    merged_before = F.array(*[F.lit(row.load) for row in stored.compactions]).cast("array<string>")
    whole = (F.size("folders") == 1) & F.arrays_overlap("folders", merged_before)
    plan = before.where((F.col("files") > needed) & ~whole).select(
        month_number().alias("number"), needed.cast("int").alias("parts")).orderBy("number").collect()
    if plan:
        first, starts = 0, []
        for month in plan:
            starts.append((month.number, first, month.parts))
            first += month.parts
        places = spark.createDataFrame(starts, "number int, first int, parts int")
        months = [month.number for month in plan]
        sales = stored.read("fact_sales").where(month_number().isin(months))
        # One task per new file: a month that holds a third of all sales is spread by its row ids.
        placed = sales.join(F.broadcast(places), month_number() == F.col("number")).repartitionById(
            first, (F.col("first") + F.col("sale_sk") % F.col("parts")).cast("int")).drop("number", "first", "parts")
        load = new_load()
        written = write_counted(placed, load_folder(root, "fact_sales", load), partition_by=FACT_PARTITIONS)
        expected = before.where(month_number().isin(months)).agg(F.sum("rows")).first()[0]
        if written != expected:
            raise RuntimeError(f"{written} sales merged of {expected}")
        stored.finish(COMPACTION, "", load, months=months)
    after = stored_months(StoredStar(spark, root)).select(*FACT_PARTITIONS, F.col("files").alias("files_after"))
    return before.join(after, FACT_PARTITIONS).select(
        *FACT_PARTITIONS, "rows", "loads", F.col("files").alias("files_before"), "files_after")


def unread_folders(spark: SparkSession, root: str) -> list[str]:
    """Month folders of the fact whose sales have been merged or replaced since."""
    stored = StoredStar(spark, root)
    months = [os.path.join(load_folder(root, "fact_sales", row.load), f"year={month // 100}", f"month={month % 100}")
              for row in [*stored.batches, *stored.compactions] for month in stored.months_replaced_after(row)]
    return [folder for folder in months if folder_exists(spark, folder)]
