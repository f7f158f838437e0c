"""Parallel reads of a table in a relational store, in slices over a numeric column.

Spark's JDBC reader runs one query per partition. Slicing by explicit
predicates, rather than by ``partitionColumn``/``lowerBound``/``upperBound``,
lets the first slice also take the rows whose slicing value is NULL, so every
row is read exactly once whatever the number of slices. Bounds come from one
``min``/``max`` query on the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses splitting ``[lower, upper]`` of ``column`` into contiguous slices.

    The first clause also holds ``column IS NULL``; the first and last are
    open-ended so values outside the bounds are not lost either. Every row
    satisfies exactly one clause.
    """
    slices = max(1, slices)
    width = max(1, -(-(upper - lower + 1) // slices))
    cuts = [lower + i * width for i in range(1, slices)]
    cuts = [c for c in cuts if c <= upper]
    if not cuts:
        return [f"{column} IS NOT NULL OR {column} IS NULL"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_sliced(spark: SparkSession, url: str, table: str, column: str, slices: int,
                     properties: dict[str, str]) -> DataFrame:
    """Read ``table`` over JDBC in ``slices`` parallel queries sliced on ``column``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    preds = slice_predicates(column, int(bounds["lo"]), int(bounds["hi"]), slices)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def read_sliced(df: DataFrame, column: str, slices: int) -> DataFrame:
    """The same slicing applied to any table: one filtered scan per slice, unioned.

    Used where the rows sit in files rather than behind a JDBC URL, and to
    check that the slices cover each row exactly once.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds["lo"] is None:
        return df
    parts = [df.where(p) for p in slice_predicates(column, int(bounds["lo"]),
                                                   int(bounds["hi"]), slices)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 10_000,
               partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` in batched inserts, one connection per partition."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.jdbc(url, table, properties=properties)
