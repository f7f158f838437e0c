"""Typed reads of the raw sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import RAW_COLUMNS


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 50 raw columns by name, in layout order, cast to their declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in RAW_COLUMNS])


def read_sales_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw sales table stored as Parquet, conformed to the raw layout."""
    return conform_raw(spark.read.parquet(path))


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` stored as ``<table>.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"
