"""Type-1 "latest row wins" selection per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_order(date_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Total order that puts the winning row first.

    The greatest date wins and dated rows beat undated ones. Rows tied on the
    date are ordered by their own values, so the pick never depends on how the
    input happens to be partitioned.
    """
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def latest_by_key(
    df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    date_alias: str = "attr_date",
) -> DataFrame:
    """One row per non-NULL ``key`` holding ``columns`` of the key's latest row.

    ``row_number() == 1`` over a window partitioned by the key lets Spark plan a
    partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
    most one row per key: a key that holds a third of all rows costs no more
    shuffle than any other. The winning row's date is kept as ``date_alias`` so
    later batches can tell whether they are newer.
    """
    others = [c for c in columns if c not in (key, date_col)]
    w = Window.partitionBy(key).orderBy(*latest_order(date_alias, others))
    return (
        df.where(F.col(key).isNotNull())
        .select(key, *others, F.col(date_col).alias(date_alias))
        .withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )
