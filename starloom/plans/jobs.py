"""Batch jobs: raw rows to a stored star, and a stored star to stored marts.

These are the only functions that run actions. Every table is written as
Parquet under one root folder, in a new sub-folder per load; the fact is
partitioned by year and month of its sale date. A load counts only once all
its tables are written and checked (see :mod:`starloom.sinks.loads`), so a
stopped job leaves the former star as it was, and reruns never duplicate rows.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import marts as M
from starloom.plans import star as S
from starloom.schemas import DATE_COLUMNS, FACT_COLUMNS, MEMBER_DIMS, RAW_NAMES, STAR_COMMENTS, STAR_TABLES
from starloom.sinks.files import counts_frame, stored_once, write_counted
from starloom.sinks.loads import LOAD_COLUMN, append_to_log, load_folder, new_load, read_loads, read_log

FACT_PARTITIONS = ["year", "month"]

AUDIT_COLUMN = "created_at"

FACT_SCHEMA = (
    "sale_sk bigint, date_sk bigint, customer_sk bigint, seller_sk bigint, product_sk bigint, "
    "store_sk bigint, supplier_sk bigint, sale_quantity int, sale_total_price decimal(12,2), "
    "transaction_unit_price decimal(10,2), created_at timestamp, batch_id string, year int, month int"
)

# One row per finished load: what it was, its batch, the fact row ids it used, and the
# months (as 202103) whose sales in earlier loads it replaced.
LOG = "loads"
LOG_SCHEMA = ("number bigint, kind string, batch_id string, load string, after_sk bigint, rows bigint, "
              "months array<int>")
BUILD, BATCH, MARTS, COMPACTION = "build", "batch", "marts", "compaction"
TOTALS = "member_totals"


def month_number() -> Column:
    """A partition of the stored fact as one number."""
    return F.col("year") * 100 + F.col("month")


def with_audit(df: DataFrame) -> DataFrame:
    """Stamp rows with the load time (one value per query, the same on every row)."""
    return df.withColumn(AUDIT_COLUMN, F.current_timestamp())


def with_comments(df: DataFrame, table: str) -> DataFrame:
    """Attach the star's column comments as field metadata, which Parquet keeps."""
    for t, column, text in STAR_COMMENTS:
        if t == table and column is not None:
            df = df.withMetadata(column, {"comment": text})
    return df


def fact_for_storage(fact: DataFrame) -> DataFrame:
    """Fact rows with the partition columns derived from the sale date."""
    return fact.select(*FACT_COLUMNS, F.year("sale_date").alias("year"),
                       F.month("sale_date").alias("month"))


class ConstraintError(RuntimeError):
    """A star table breaks a key rule and is not published."""


def assert_unique(df: DataFrame, table: str, columns: list[str]) -> None:
    """Raise unless every column in ``columns`` holds distinct non-NULL values.

    One aggregation checks all columns: a column is clean when its non-NULL
    count and its distinct count both equal the row count.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
    r = df.agg(*aggs).first()
    for i, c in enumerate(columns):
        if not r[f"_n{i}"] == r[f"_d{i}"] == r["_rows"]:
            raise ConstraintError(f"{table}.{c}: duplicate or NULL keys "
                                  f"({r['_rows']} rows, {r[f'_n{i}']} set, {r[f'_d{i}']} distinct)")


class StoredStar:
    """A star under ``root`` as its last finished load left it.

    Later loads do not change what an instance reads. ``batches`` holds the log
    rows since the star was last built: the fact and the rejects consist of the
    rows of all these loads, the dimensions are those of the last one. ``compactions``
    hold the same sales again, month by month in fewer files, and take their place.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._log = read_log(spark, os.path.join(root, LOG), LOG_SCHEMA).orderBy("number").collect()
        builds = [row.number for row in self._log if row.kind == BUILD]
        present = [row for row in self._log if builds and row.number >= builds[-1]]
        self.batches = [row for row in present if row.kind in (BUILD, BATCH)]
        self.compactions = [row for row in present if row.kind == COMPACTION]
        self._replaced, months = {}, frozenset()
        for row in reversed(present):
            self._replaced[row.number] = months
            months = months.union(row.months) if row.months else months

    @property
    def last_sale_sk(self) -> int:
        """Greatest fact row id in use."""
        return max((row.after_sk + row.rows for row in self.batches), default=0)

    def holds(self, batch_id: str) -> bool:
        """Whether the batch is part of the star."""
        return any(row.batch_id == batch_id for row in self.batches)

    def folder(self, table: str) -> str:
        """Folder of a dimension's present rows."""
        return load_folder(self.root, table, self.batches[-1].load)

    def read(self, table: str) -> DataFrame:
        loads = [row.load for row in self.batches]
        if table == "fact_sales":
            return self.sales(self.batches)
        if table == "fact_rejects":
            return read_loads(self.spark, self.root, table, loads)
        return self.spark.read.parquet(self.folder(table))

    def months_replaced_after(self, row) -> list[int]:
        """Months whose sales in the load of ``row`` no longer count, as later loads hold them anew."""
        return sorted(self._replaced[row.number])

    def sales(self, batches: list) -> DataFrame:
        """Fact rows that ``batches`` added, without the months that a later load replaced."""
        merged = [row for row in self.compactions if batches and row.number > batches[0].number]
        # Thousands of loads that lost the same months make one condition.
        stands, lost = F.lit(True), defaultdict(list)
        for row in [*batches, *merged]:
            lost[self._replaced[row.number]].append(row.load)
        for months, loads in lost.items():
            if months:
                stands &= ~F.col(LOAD_COLUMN).isin(loads) | ~month_number().isin(sorted(months))
        if merged and len(batches) < len(self.batches):
            stands &= F.col("batch_id").isin([row.batch_id for row in batches])
        # Without sales the folders hold no file to take a schema from.
        return read_loads(self.spark, self.root, "fact_sales", [row.load for row in [*batches, *merged]],
                          FACT_SCHEMA, stands)

    def count_sales(self) -> int:
        """Rows of the fact; only replaced months need a look at the stored files."""
        if any(row.months for row in self.batches):
            return self.read("fact_sales").count()
        return sum(row.rows for row in self.batches)

    def since_marts(self) -> tuple[str | None, list]:
        """The load whose stored totals still hold, and the batches that came after it.

        After a new build or a replaced month no totals hold, and all batches are given.
        """
        marts = [row for row in self._log if row.kind == MARTS and self.batches and row.number > self.batches[0].number]
        later = [row for row in self.batches if marts and row.number > marts[-1].number]
        if not marts or any(row.months for row in later):
            return None, self.batches
        return marts[-1].load, later

    def mart(self, name: str) -> DataFrame:
        """A mart as the last finished :func:`build_marts` wrote it."""
        load = [row.load for row in self._log if row.kind == MARTS][-1]
        return self.spark.read.parquet(load_folder(self.root, os.path.join("marts", name), load))

    def count_tables(self) -> DataFrame:
        """(table_name, rows) of every table."""
        counts = [self.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
                  for table in [*STAR_TABLES, "fact_rejects"]]
        return reduce(DataFrame.unionByName, counts)

    def star(self) -> S.Star:
        dims = {spec.table: self.read(spec.table) for spec in MEMBER_DIMS}
        dims["dim_date"] = self.read("dim_date")
        return S.Star(dims=dims, fact=self.read("fact_sales"), rejects=self.read("fact_rejects"))

    def finish(self, kind: str, batch_id: str, load: str, after_sk: int = 0, rows: int = 0,
               months: list[int] | None = None) -> None:
        """Make a completely written load part of the star."""
        self._append([(kind, batch_id, load, after_sk, rows, months)])

    def finish_batches(self, loads: dict[str, str], rows: dict[str, int]) -> None:
        """Make the completely written ``loads`` of several batches part of the star, all in one moment."""
        entries, after_sk = [], self.last_sale_sk
        for batch_id, load in loads.items():
            entries.append((BATCH, batch_id, load, after_sk, rows.get(batch_id, 0), None))
            after_sk += rows.get(batch_id, 0)
        self._append(entries)

    def _append(self, entries: list[tuple]) -> None:
        first = self._log[-1].number + 1 if self._log else 1
        append_to_log(self.spark.createDataFrame(
            [(number, *entry) for number, entry in enumerate(entries, first)], LOG_SCHEMA), os.path.join(self.root, LOG))


def publish_dimension(dim: DataFrame, path: str, table: str, key: str, sk: str) -> int:
    """Write a dimension that has its load times, with comments, and check its keys as written; its rows.

    No reader sees it before its load is finished, so rows that break a rule are never published.
    """
    rows = write_counted(with_comments(dim, table), path)
    assert_unique(dim.sparkSession.read.parquet(path), table, [key, sk])
    return rows


def _fact_with_written_keys(raw: DataFrame, root: str, load: str, after_sk: int, *extra: str) -> DataFrame:
    def keys(table: str, *columns: str) -> DataFrame:
        return raw.sparkSession.read.parquet(load_folder(root, table, load)).select(*columns)

    dims = {spec.table: keys(spec.table, spec.key, spec.sk) for spec in MEMBER_DIMS}
    return S.fact_from_sales(S.sales_rows(raw), dims, keys("dim_date", "sale_date", "date_sk"),
                             sk_offset=after_sk, extra=extra)


def write_sales(raw: DataFrame, root: str, load: str, batch_id: str, after_sk: int) -> tuple[int, int]:
    """Write the fact rows and rejects of ``raw``; rows of each.

    Surrogate keys come from the dimensions that ``load`` has written. Row ids
    follow ``after_sk``. The fact's row count comes from its write and is
    checked against the number of sales.
    """
    fact = _fact_with_written_keys(raw, root, load, after_sk)
    written = write_counted(
        with_audit(fact_for_storage(fact)).withColumn("batch_id", F.lit(batch_id)),
        load_folder(root, "fact_sales", load), partition_by=FACT_PARTITIONS)
    assert_every_sale_joined(written, S.sales_rows(raw).count())
    rejects = write_counted(with_audit(S.fact_rejects(raw)).withColumn("batch_id", F.lit(batch_id)),
                            load_folder(root, "fact_rejects", load))
    return written, rejects


def batch_load(load: str, batch_id: str) -> str:
    """Name of one batch's own load among several that are written together as ``load``."""
    return f"{load}-{hashlib.md5(batch_id.encode()).hexdigest()}"


def write_sales_by_batch(raw: DataFrame, root: str, load: str, dims_load: str, after_sk: int) -> dict[str, int]:
    """Write the fact rows and rejects of ``raw``, each row to the load of its ``batch_id``; sales per batch.

    Every batch gets folders and files of its own, as if it had been written alone.
    """
    own_load = F.concat(F.lit(f"{load}-"), F.md5("batch_id"))
    fact = _fact_with_written_keys(raw, root, dims_load, after_sk, "batch_id")
    stored = fact.select(*FACT_COLUMNS, F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "batch_id")
    written = write_counted(with_audit(stored).withColumn(LOAD_COLUMN, own_load).repartition(LOAD_COLUMN),
                            os.path.join(root, "fact_sales"), [LOAD_COLUMN, *FACT_PARTITIONS], mode="append")
    sales = {row.batch_id: row["count"] for row in S.sales_rows(raw).groupBy("batch_id").count().toLocalIterator()}
    assert_every_sale_joined(written, sum(sales.values()))
    rejects = raw.where(~S.is_sale()).select(*RAW_NAMES, S.reject_reason().alias("reason"), "batch_id")
    write_counted(with_audit(rejects).withColumn(LOAD_COLUMN, own_load).repartition(LOAD_COLUMN),
                  os.path.join(root, "fact_rejects"), [LOAD_COLUMN], mode="append")
    return sales


INITIAL_BATCH = "initial"


def build_star_schema(spark: SparkSession, raw: DataFrame, root: str, batch_id: str = INITIAL_BATCH,
                      written: Callable[[str], None] = lambda table: None) -> DataFrame:
    """Build the star from ``raw`` and write it under ``root``; rows written per table.

    The members of each dimension are picked in one pass over ``raw`` and stored in
    the shared folder, then numbered, written and checked; the fact looks up the
    surrogate keys in the written dimensions. A star
    already under ``root`` is replaced when all of this is done. ``written`` is
    called with the name of each dimension that is complete; an error that it raises
    stops the build and leaves the former star as it was.
    """
    load = new_load()
    counts: list[tuple[str, int]] = []
    for spec in MEMBER_DIMS:
        counts.append((spec.table, publish_dimension(
            with_audit(S.dimension(raw, spec, stored_once)), load_folder(root, spec.table, load),
            spec.table, spec.key, spec.sk)))
        written(spec.table)
    counts.append(("dim_date", publish_dimension(
        with_audit(S.dim_date(raw, stored_once)), load_folder(root, "dim_date", load),
        "dim_date", "sale_date", "date_sk")))
    sales, rejects = write_sales(raw, root, load, batch_id, after_sk=0)
    counts += [("fact_sales", sales), ("fact_rejects", rejects)]
    StoredStar(spark, root).finish(BUILD, batch_id, load, 0, sales)
    return counts_frame(spark, counts)


def assert_every_sale_joined(fact_rows: int, sales: int) -> None:
    """Raise unless every sale found its six members.

    The fact is made by inner joins with dimensions whose keys were checked
    unique, so a join can drop a sale (missing member) but never duplicate
    one: equal counts prove every fact key refers to an existing member,
    without a pass over the fact per dimension.
    """
    if fact_rows != sales:
        raise ConstraintError(f"{sales - fact_rows} sales found no member for some key")


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Compute the marts over the star stored under ``root`` and write each one.

    One grouping-sets aggregation gives the totals of every product, customer, store,
    supplier and date (one row per member), which all marts share; no mart scans the
    fact. The totals are stored. After a batch only the batch's sales are read and
    added to them; all sales are read again only if months were replaced. The new marts
    replace the former ones together, once all are written.
    """
    stored, load = StoredStar(spark, root), new_load()
    star = stored.star()
    base, fresh = stored.since_marts()
    totals = M.all_member_totals(stored.sales(fresh).select(
        *M.MEMBER_KEYS, "sale_quantity", "sale_total_price", "transaction_unit_price"))
    if base is not None:
        totals = M.added_totals(spark.read.parquet(load_folder(root, TOTALS, base)), totals)
    totals.write.parquet(load_folder(root, TOTALS, load))
    for key, frame in M.totals_by_key(spark.read.parquet(load_folder(root, TOTALS, load))).items():
        star.extra[f"totals:{key}"] = frame
    counts = []
    for name, mart in M.MARTS.items():
        counts.append((name, write_counted(
            mart(star), load_folder(root, os.path.join("marts", name), load))))
    stored.finish(MARTS, stored.batches[-1].batch_id, load)
    return counts_frame(spark, counts, "mart_name")


def register_star(spark: SparkSession, root: str, database: str) -> None:
    """Register the stored star tables in the catalog with the star's table comments."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, '_catalog')}'")
    table_comments = {t: text for t, c, text in STAR_COMMENTS if c is None}
    stored = StoredStar(spark, root)
    for table in [spec.table for spec in MEMBER_DIMS] + ["dim_date"]:
        _register(spark, database, table, stored.folder(table), table_comments.get(table))


def _register(spark: SparkSession, database: str, table: str, path: str,
              comment: str | None) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    clause = "" if comment is None else " COMMENT '" + comment.replace("'", "''") + "'"
    spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{path}'{clause}")


def star_comments(spark: SparkSession, database: str) -> DataFrame:
    """Table and column comments read back from the catalog entries of the star tables."""
    rows = []
    for t in [spec.table for spec in MEMBER_DIMS] + ["dim_date"]:
        entry = spark.catalog.getTable(f"{database}.{t}")
        if entry.description:
            rows.append((t, None, entry.description))
        for col in spark.catalog.listColumns(f"{database}.{t}"):
            if col.description:
                rows.append((t, col.name, col.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


__all__ = [
    "AUDIT_COLUMN", "DATE_COLUMNS", "StoredStar", "build_marts", "build_star_schema",
    "register_star", "star_comments", "with_audit",
]
