"""Applying a later raw batch to an existing star.

Type-1 rules: a member's attributes follow its latest sale over everything
loaded so far; existing members keep their surrogate keys and new members
are numbered after the current maximum. The batch's sales are added to the
year-month partitions they belong to; files already there are neither read nor
rewritten. The star remembers its batches, so applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import orphan_summary
from starloom.operators.keys import with_surrogate_key
from starloom.plans import star as S
from starloom.plans.jobs import (
    AUDIT_COLUMN, BATCH, FACT_PARTITIONS, StoredStar, batch_load, month_number, publish_dimension, write_sales,
    write_sales_by_batch,
)
from starloom.schemas import DATE_COLUMNS, MEMBER_DIMS, STAR_TABLES, DimSpec
from starloom.sinks.loads import load_folder, new_load


def max_of(df: DataFrame, col: str) -> Column:
    """Greatest value of ``col`` (0 for an empty frame), as a scalar subquery."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def new_members(existing: DataFrame, batch_raw: DataFrame, spec: DimSpec) -> DataFrame:
    """Members of the batch whose key the existing dimension lacks, numbered after its maximum."""
    incoming = S.members(batch_raw, spec)
    fresh = incoming.join(existing.select(spec.key), spec.key, "left_anti")
    return with_surrogate_key(fresh, spec.key, spec.sk, offset=max_of(existing, spec.sk))


def newer(incoming_date: Column, current_date: Column) -> Column:
    """True when the incoming latest row replaces the current one under type-1 rules.

    A dated row beats an undated one; on equal dates the incoming row wins.
    """
    return (incoming_date.isNotNull() & (current_date.isNull() | (incoming_date >= current_date)))


def with_first_audit(members: DataFrame, existing: DataFrame, sk: str) -> DataFrame:
    """``members`` with the load time that each already has, and the present one for new ones."""
    known = existing.select(sk, F.col(AUDIT_COLUMN).alias("_known"))
    return members.join(known, sk, "left").withColumn(
        AUDIT_COLUMN, F.coalesce("_known", F.current_timestamp())).drop("_known")


def merged_dimension(existing: DataFrame, batch_raw: DataFrame, spec: DimSpec) -> DataFrame:
    """The dimension after the batch: refreshed attributes, same keys, new members appended."""
    incoming = S.members(batch_raw, spec)
    attrs = [a for a, _ in spec.attributes] + ["attr_date"]
    cur = existing.select(spec.sk, spec.key, *attrs)
    inc = incoming.select(spec.key, *[F.col(a).alias(f"_in_{a}") for a in attrs])
    joined = cur.join(inc, spec.key, "left")
    take = newer(F.col("_in_attr_date"), F.col("attr_date"))
    refreshed = joined.select(
        spec.sk, spec.key, *[F.when(take, F.col(f"_in_{a}")).otherwise(F.col(a)).alias(a)
                             for a in attrs])
    added = new_members(existing, batch_raw, spec).select(spec.sk, spec.key, *attrs)
    return refreshed.unionByName(added)


def members_to_refresh(existing_raw: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Existing members that the batch holds a sale for, as recent as their latest one."""
    parts = []
    for spec in MEMBER_DIMS:
        key = spec.source_key
        before = existing_raw.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.max("sale_date").alias("latest_before"))
        after = batch_raw.where(F.col(key).isNotNull() & F.col("sale_date").isNotNull()).groupBy(
            key).agg(F.max("sale_date").alias("_batch_latest"))
        hit = before.join(after, key).where(
            F.col("latest_before").isNull() | (F.col("_batch_latest") >= F.col("latest_before")))
        parts.append(hit.select(
            F.lit(spec.name).alias("dimension"),
            F.col(key).cast("string").alias("business_key"),
            "latest_before",
            F.greatest("latest_before", "_batch_latest").alias("latest_after"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fk_orphans(dims: dict[str, DataFrame], batch_raw: DataFrame) -> DataFrame:
    """Per dimension, batch sales whose key has no member yet, and their distinct keys."""
    sales = S.sales_rows(batch_raw)
    parts = [orphan_summary(sales, spec.source_key, dims[spec.table], spec.key, spec.name)
             for spec in MEMBER_DIMS]
    parts.append(orphan_summary(sales, "sale_date", dims["dim_date"], "sale_date", "date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sale_months(raw: DataFrame) -> DataFrame:
    """The months in which ``raw`` has a sale."""
    return S.sales_rows(raw).select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).distinct()


def _write_merged_dimensions(stored: StoredStar, batch_raw: DataFrame, load: str) -> list[tuple[str, int, int]]:
    """Write all dimensions as they are after ``batch_raw``; (table, rows after, rows added) of each."""
    counts = []
    for spec in MEMBER_DIMS:
        existing = stored.read(spec.table)
        after = publish_dimension(
            with_first_audit(merged_dimension(existing, batch_raw, spec), existing, spec.sk),
            load_folder(stored.root, spec.table, load), spec.table, spec.key, spec.sk)
        counts.append((spec.table, after, after - existing.count()))

    dates = stored.read("dim_date")
    fresh = S.sale_dates(batch_raw).join(dates.select("sale_date"), "sale_date", "left_anti")
    added = S.date_dimension(fresh, offset=max_of(dates, "date_sk"))
    after = publish_dimension(
        with_first_audit(dates.select(*DATE_COLUMNS).unionByName(added), dates, "date_sk"),
        load_folder(stored.root, "dim_date", load), "dim_date", "sale_date", "date_sk")
    counts.append(("dim_date", after, after - dates.count()))
    return counts


def apply_batches(spark: SparkSession, root: str, rows: DataFrame, batch_ids: list[str]) -> list[str]:
    """Apply many small batches to the star stored under ``root`` at once; the batches that were new.

    ``rows`` are raw rows with the ``batch_id`` of each. Every batch becomes a load of its
    own, with its own files and its own row in the log, just as :func:`apply_batch` leaves
    it, but the dimensions are merged once for all of them: a load by itself costs a pass
    over every dimension, however few rows it has. Of a member's rows of the latest date in
    several batches, the one counts that would count in a single batch.
    """
    stored = StoredStar(spark, root)
    known = {row.batch_id for row in stored.batches}
    fresh = [batch_id for batch_id in dict.fromkeys(batch_ids) if batch_id not in known]
    if fresh:
        load = new_load()
        loads = {batch_id: batch_load(load, batch_id) for batch_id in fresh}
        rows = rows.where(F.col("batch_id").isin(fresh))
        last = loads[fresh[-1]]  # readers take the dimensions from the last load
        _write_merged_dimensions(stored, rows, last)
        stored.finish_batches(loads, write_sales_by_batch(rows, root, load, last, stored.last_sale_sk))
    return fresh


def apply_batch(spark: SparkSession, root: str, batch_raw: DataFrame, batch_id: str,
                restates_months: bool = False) -> DataFrame:
    """Apply ``batch_raw`` to the star stored under ``root``; rows after and rows added per table.

    The merged dimensions and the batch's sales go to new folders and become
    part of the star together. A ``batch_id`` that the star already holds is left
    alone, whatever its rows: nothing is written and no row counts as new.

    With ``restates_months`` the batch holds all sales of every month in which it has
    one. They take the place of the sales stored for these months, all in the moment in
    which the batch becomes part of the star; no stored file is changed.
    """
    stored = StoredStar(spark, root)
    counts_type = "table_name string, rows_after bigint, new_rows bigint"
    if stored.holds(batch_id):
        return spark.createDataFrame(
            [(table, stored.read(table).count(), 0) for table in STAR_TABLES], counts_type)

    load = new_load()
    counts = _write_merged_dimensions(stored, batch_raw, load)
    sales, _ = write_sales(batch_raw, root, load, batch_id, after_sk=stored.last_sale_sk)
    months = None
    if restates_months:
        months = sorted(row.month for row in sale_months(batch_raw).select(month_number().alias("month")).collect())
    stored.finish(BATCH, batch_id, load, stored.last_sale_sk, sales, months)
    counts.append(("fact_sales", StoredStar(spark, root).count_sales(), sales))
    return spark.createDataFrame(counts, counts_type)


def late_partitions(spark: SparkSession, root: str, batch_raw: DataFrame, batch_id: str) -> DataFrame:
    """Apply the batch's sales to the stored fact, reporting each touched month before and after."""
    before = partition_counts(spark, root).withColumnRenamed("rows", "rows_before")
    apply_batch(spark, root, batch_raw, batch_id)
    after = partition_counts(spark, root).withColumnRenamed("rows", "rows_after")
    return (
        sale_months(batch_raw).join(before, FACT_PARTITIONS, "left").join(after, FACT_PARTITIONS)
        .select("year", "month", F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                "rows_after")
    )


def replace_months(spark: SparkSession, root: str, restated: DataFrame, batch_id: str) -> DataFrame:
    """Replace the months that ``restated`` has sales in; every month before and after."""
    before = partition_counts(spark, root).withColumnRenamed("rows", "rows_before")
    apply_batch(spark, root, restated, batch_id, restates_months=True)
    after = StoredStar(spark, root).read("fact_sales").groupBy(*FACT_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue_after"))
    replaced = sale_months(restated).withColumn("replaced", F.lit(True))
    return before.join(after, FACT_PARTITIONS, "full").join(replaced, FACT_PARTITIONS, "left").select(
        "year", "month", F.coalesce("replaced", F.lit(False)).alias("replaced"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "revenue_after")


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored (year, month) partition of the fact."""
    return StoredStar(spark, root).read("fact_sales").groupBy(*FACT_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"))


__all__ = ["apply_batch", "apply_batches", "fk_orphans", "late_partitions", "members_to_refresh",
           "merged_dimension", "new_members", "partition_counts", "replace_months"]
