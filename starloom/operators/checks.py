"""Constraint checks on star tables and raw rows.

Each check returns one summary row per rule, with zero when the rule holds,
so a clean run still reports what was checked. The offending rows are a
separate function for every rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur more than once, with their count (NULL included if repeated)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1)


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: distinct values of ``column`` seen more than once, plus 1 if it holds a NULL.

    Partial counts are combined per value before the shuffle, so a value
    that fills a third of the table costs one row per map task.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        (F.count_if((F.col("_n") > 1) & F.col(column).isNotNull())
         + F.max(F.col(column).isNull().cast("int")).cast("bigint")).alias("_v")
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def check_unique(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Uniqueness summary for (table, column, frame) rules, one row each.

    Every frame is scanned once for all of its checked columns: each row
    yields one (rule, value) pair per column, and one aggregation counts
    every pair for all rules together, combining partial counts before the
    shuffle. Values are compared as text, which keeps equality for the key
    types of the star (integers, strings, dates). A rule over an empty frame
    reports zero.
    """
    spark = tables[0][2].sparkSession
    frames: dict[int, tuple[DataFrame, list[tuple[int, str]]]] = {}
    for i, (_, column, df) in enumerate(tables):
        frames.setdefault(id(df), (df, []))[1].append((i, column))
    pairs = None
    for df, columns in frames.values():
        part = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_rule"), F.col(c).cast("string").alias("_value"))
            for i, c in columns])))
        pairs = part if pairs is None else pairs.unionByName(part)
    per_value = pairs.groupBy("_rule", "_value").agg(F.count(F.lit(1)).alias("_n"))
    per_rule = per_value.groupBy("_rule").agg(
        (F.count_if((F.col("_n") > 1) & F.col("_value").isNotNull())
         + F.max(F.col("_value").isNull().cast("int")).cast("bigint")).alias("_v"))
    rules = spark.createDataFrame(
        [(i, t, c) for i, (t, c, _) in enumerate(tables)],
        "_rule int, table_name string, column_name string")
    return rules.join(per_rule, "_rule", "left").select(
        "table_name", "column_name",
        F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def null_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                count_col: str = "violations") -> DataFrame:
    """Rows where each column is NULL, one output row per column, in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), name_col, count_col).select(
        name_col, F.col(count_col).cast("bigint").alias(count_col))


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` with a NULL in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def orphans(rows: DataFrame, row_key: str, members: DataFrame, member_key: str) -> DataFrame:
    """Rows whose ``row_key`` matches no ``member_key`` (exact match; NULL keys never match)."""
    keys = members.select(F.col(member_key).alias("_member_key")).distinct()
    return rows.join(keys, rows[row_key] == keys["_member_key"], "left_anti")


def orphan_summary(rows: DataFrame, row_key: str, members: DataFrame, member_key: str,
                   label: str) -> DataFrame:
    """One row: ``label``, orphan rows and distinct orphan keys."""
    return orphans(rows, row_key, members, member_key).agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(F.col(row_key)).alias("distinct_keys"),
    ).select(F.lit(label).alias("dimension"), "orphan_rows", "distinct_keys")
