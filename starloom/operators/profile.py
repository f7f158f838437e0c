"""Column profile of a table: row, NULL and distinct counts, minimum and maximum.

All columns are profiled in one aggregation over the table; the wide result
row is turned into one row per column with ``unpivot``. Minimum and maximum
use each column's own order (numbers and dates by value, text by code
point) and are rendered as text afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HLL sketch's bucket count: 2**14 buckets give a relative standard
# error of about 0.8 %, so the estimate stays well inside 5 % of the exact
# count. Up to a few hundred values the sketch keeps an exact list of hashed
# coupons, so small counts come out exact.
SKETCH_LG_K = 14


def _as_text(c, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def exact_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column, with one shuffle for all columns.

    Each row is turned into (column, value as text) pairs - text is a
    faithful key for every type here - which are de-duplicated map-side
    before the shuffle and counted per column after it. A value that fills
    a third of a column costs one row per map task.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f.name), f.dataType).alias("v"))
        for f in df.schema.fields
    ])))
    return (pairs.where(F.col("v").isNotNull()).distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values")))


def partial_profile(df: DataFrame) -> DataFrame:
    """The profile of ``df`` as one row that can be stored and merged with others.

    Per column i: NULLs ``n<i>``, least and greatest value ``lo<i>`` and ``hi<i>`` in the
    column's own type, an HLL sketch ``s<i>`` of its values, and for texts whether one is
    empty (``e<i>``), since sketches leave out the empty string.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        sketched = c if isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType)) \
            else _as_text(c, f.dataType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
            F.hll_sketch_agg(sketched, SKETCH_LG_K).alias(f"s{i}"),
        ]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.coalesce(F.bool_or(c == ""), F.lit(False)).alias(f"e{i}"))
    return df.agg(*aggs)


def merged_profile(partials: DataFrame, schema: T.StructType) -> DataFrame:
    """The profile of all rows that went into ``partials``, in any order; no row is read again.

    Same columns as :func:`profile` with ``approx``. ``schema`` is that of the profiled table.
    """
    aggs = [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    for i, f in enumerate(schema.fields):
        distinct = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"s{i}")), F.lit(0))
        if isinstance(f.dataType, T.StringType):
            distinct += F.coalesce(F.bool_or(f"e{i}"), F.lit(False)).cast("int")
        aggs += [F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}"), F.min(f"lo{i}").alias(f"lo{i}"),
                 F.max(f"hi{i}").alias(f"hi{i}"), distinct.alias(f"d{i}")]
    return _one_row_per_column(partials.agg(*aggs), schema).withColumnRenamed("distinct", "approx_distinct")


def _one_row_per_column(wide: DataFrame, schema: T.StructType) -> DataFrame:
    return wide.select(F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col(f"n{i}").cast("bigint").alias("nulls"),
        F.col(f"d{i}").cast("bigint").alias("distinct"),
        _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
        _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
    ) for i, f in enumerate(schema.fields)])))


def profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column of ``df``: type, rows, NULLs, distinct values, min and max as text.

    With ``approx`` the distinct count comes from one HLL sketch per column,
    merged partial-then-final like any other aggregate, so the whole profile
    is one pass with one small shuffle. Otherwise the distinct counts come
    from :func:`exact_distinct`, a second pass whose per-column counts are
    joined to the 50-row profile. Columns that are NULL throughout get 0.
    """
    if approx:
        return merged_profile(partial_profile(df), df.schema).select(
            "column_name", "data_type", "rows", "nulls", "approx_distinct", "min_value", "max_value")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                 F.lit(None).cast("bigint").alias(f"d{i}")]
    # One row per column of the schema: a broadcast bounded by the table's width.
    counted = _one_row_per_column(df.agg(*aggs), df.schema).join(
        F.broadcast(exact_distinct(df)), "column_name", "left")
    return counted.select("column_name", "data_type", "rows", "nulls",
                          F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                          "min_value", "max_value")
