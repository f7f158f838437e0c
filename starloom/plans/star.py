"""Raw sales rows to the star schema: five type-1 dimensions, the calendar and the fact.

Every function here is lazy. Dimensions take the attributes of each business
key's latest sale; surrogate keys come from
:func:`starloom.operators.keys.with_surrogate_key`, so the same input always
gives the same keys. Raw rows that cannot become sales are kept as rejects
with the first missing key as the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.operators.keys import with_row_ids, with_surrogate_key
from starloom.operators.latest import latest_by_key
from starloom.schemas import (
    DATE_COLUMNS, FACT_COLUMNS, MEMBER_DIMS, RAW_NAMES, SALE_KEYS, DimSpec,
)


def is_sale() -> Column:
    """True for a raw row whose date and five business keys are all non-NULL."""
    cond = F.lit(True)
    for col, _ in SALE_KEYS:
        cond = cond & F.col(col).isNotNull()
    return cond


def sales_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that become fact rows; exact copies stay."""
    return raw.where(is_sale())


def reject_reason() -> Column:
    """Name of the first NULL key of a raw row, in the order of SALE_KEYS."""
    expr = None
    for col, reason in SALE_KEYS:
        expr = (F.when(F.col(col).isNull(), F.lit(reason)) if expr is None
                else expr.when(F.col(col).isNull(), F.lit(reason)))
    return expr


def fact_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot become fact rows, unchanged, plus the first ``reason``."""
    return raw.where(~is_sale()).select(*RAW_NAMES, reject_reason().alias("reason"))


def members(raw: DataFrame, spec: DimSpec, wanted: Iterable[str] | None = None) -> DataFrame:
    """One row per non-NULL business key with the attributes of its latest sale.

    Columns: the business key, the attributes, and ``attr_date`` (date of the
    row the attributes come from). With ``wanted`` only these attributes, and those that
    decide before them between rows of one date, are read.
    """
    deciding = spec.deciding(wanted)
    latest = latest_by_key(raw, spec.source_key, "sale_date", [src for _, src in deciding])
    return latest.select(
        F.col(spec.source_key).cast(spec.key_type).alias(spec.key),
        *[F.col(src).alias(dst) for dst, src in spec.attributes if (dst, src) in deciding],
        "attr_date",
    )


def distinct_keys(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """The non-NULL business keys of ``spec``, each once."""
    return raw.where(F.col(spec.source_key).isNotNull()).select(
        F.col(spec.source_key).cast(spec.key_type).alias(spec.key)).distinct()


def dimension(raw: DataFrame, spec: DimSpec, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The type-1 dimension of ``spec`` with surrogate keys 1..N (plus ``attr_date``).

    Members are counted before they are numbered. A job passes ``keep``, which stores a frame
    and gives the stored one, so that ``raw`` is read once; otherwise its keys are read again.
    """
    found = members(raw, spec) if keep is None else keep(members(raw, spec))
    source = raw if keep is None else found.withColumnRenamed(spec.key, spec.source_key)
    keyed = with_surrogate_key(found, spec.key, spec.sk, keys=distinct_keys(source, spec))
    return keyed.select(*spec.columns, "attr_date")


def member_keys(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """(business key, surrogate key) of every member, without picking attributes.

    Numbers depend only on the set of keys, so they equal those of
    :func:`dimension`; the fact's lookups use this narrow frame and skip the
    window over the members' attribute columns.
    """
    return with_surrogate_key(distinct_keys(raw, spec), spec.key, spec.sk)


def sale_dates(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL sale dates."""
    return raw.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()


def date_dimension(dates: DataFrame, offset: Column | int = 0) -> DataFrame:
    """Calendar dimension over a frame of distinct ``sale_date`` values."""
    keyed = with_surrogate_key(dates, "sale_date", "date_sk", offset=offset)
    return keyed.withColumns(calendar_columns("sale_date")).select(*DATE_COLUMNS)


def dim_date(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The calendar dimension: one row per distinct sale date; ``keep`` as in :func:`dimension`."""
    return date_dimension(sale_dates(raw) if keep is None else keep(sale_dates(raw)))


def lookup(df: DataFrame, table: DataFrame, on: str, broadcast: bool) -> DataFrame:
    """Inner equi-join with a (key, surrogate key) lookup table.

    ``broadcast`` should only be set when the caller knows the table's row
    count is small; otherwise the planner (and adaptive execution at run time)
    picks the strategy and splits skewed keys.
    """
    return df.join(F.broadcast(table) if broadcast else table, on, "inner")


def fact_from_sales(
    sales: DataFrame,
    dims: dict[str, DataFrame],
    dates: DataFrame,
    small_tables: frozenset[str] = frozenset(),
    sk_offset: Column | int = 0,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Fact rows for ``sales`` (raw rows that are sales) with the members' surrogate keys.

    ``dims`` maps a dimension table name to a frame holding its business key
    and surrogate key; ``dates`` holds ``sale_date`` and ``date_sk``.
    ``small_tables`` names the lookups whose measured size allows a broadcast;
    ``extra`` names columns of ``sales`` that are kept.
    """
    fact = with_row_ids(sales, "sale_sk", offset=sk_offset)
    for spec in MEMBER_DIMS:
        keys = dims[spec.table].select(
            F.col(spec.key).cast(spec.key_type).alias(spec.source_key), spec.sk
        )
        fact = lookup(fact, keys, spec.source_key, spec.table in small_tables)
    fact = lookup(fact, dates.select("sale_date", "date_sk"), "sale_date",
                  "dim_date" in small_tables)
    return fact.select(
        "sale_sk", "date_sk", "customer_sk", "seller_sk", "product_sk", "store_sk",
        "supplier_sk", F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("decimal(12,2)").alias("sale_total_price"),
        F.col("product_price").cast("decimal(10,2)").alias("transaction_unit_price"),
        "sale_date", *extra,
    )


def fact_sales(
    raw: DataFrame,
    dims: dict[str, DataFrame],
    small_tables: frozenset[str] = frozenset(),
) -> DataFrame:
    """The sales fact (plus ``sale_date``, kept for partitioning the stored table)."""
    return fact_from_sales(sales_rows(raw), dims, dims["dim_date"], small_tables)


@dataclass
class Star:
    """The star built from raw rows: dimensions by table name, the fact and its rejects."""

    dims: dict[str, DataFrame]
    fact: DataFrame
    rejects: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return self.fact
        if name == "fact_rejects":
            return self.rejects
        return self.dims[name]

    def members(self, table: str, *columns: str) -> DataFrame:
        """``columns`` of a dimension; marts ask for no more than they return."""
        return self.dims[table].select(*columns)


@dataclass
class KeylessStar(Star):
    """A star straight from raw rows, which reads only the attributes that are asked for."""

    raw: DataFrame | None = None

    def members(self, table: str, *columns: str) -> DataFrame:
        spec = next(s for s in MEMBER_DIMS if s.table == table)
        return members(self.raw, spec, columns).withColumn(spec.sk, F.col(spec.key)).select(*columns)


def build_star(raw: DataFrame, small_tables: frozenset[str] = frozenset()) -> Star:
    """Lazily build all star tables from raw rows."""
    dims = {spec.table: dimension(raw, spec) for spec in MEMBER_DIMS}
    dims["dim_date"] = dim_date(raw)
    lookups = {spec.table: member_keys(raw, spec) for spec in MEMBER_DIMS}
    lookups["dim_date"] = dims["dim_date"]
    return Star(dims=dims, fact=fact_sales(raw, lookups, small_tables), rejects=fact_rejects(raw))


def public_dimension(dim: DataFrame, table: str) -> DataFrame:
    """A dimension frame reduced to its published columns."""
    if table == "dim_date":
        return dim.select(*DATE_COLUMNS)
    spec = next(s for s in MEMBER_DIMS if s.table == table)
    return dim.select(*spec.columns)


def public_fact(fact: DataFrame) -> DataFrame:
    """The fact frame reduced to its published columns."""
    return fact.select(*FACT_COLUMNS)


def keyless_dimension(raw: DataFrame, spec: DimSpec) -> DataFrame:
    """A dimension whose surrogate-key column holds the business key itself."""
    return members(raw, spec).withColumn(spec.sk, F.col(spec.key)).select(*spec.columns, "attr_date")


def keyless_star(raw: DataFrame) -> KeylessStar:
    """The star of ``raw`` with business keys standing in for surrogate keys.

    Marts only need the fact's keys to match the members' keys, and a sale's
    business keys match exactly one member each. Using the keys themselves
    skips numbering the members and the six lookup joins that put surrogate
    keys on the fact, so a mart computed straight from raw rows costs one
    aggregation plus the member selection it reads.
    """
    dims = {spec.table: keyless_dimension(raw, spec) for spec in MEMBER_DIMS}
    dims["dim_date"] = (
        sale_dates(raw).withColumn("date_sk", F.col("sale_date"))
        .withColumns(calendar_columns("sale_date")).select(*DATE_COLUMNS)
    )
    fact = sales_rows(raw).select(
        F.col("sale_date").alias("date_sk"),
        *[F.col(spec.source_key).cast(spec.key_type).alias(spec.sk) for spec in MEMBER_DIMS],
        F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("decimal(12,2)").alias("sale_total_price"),
        F.col("product_price").cast("decimal(10,2)").alias("transaction_unit_price"),
        "sale_date",
    )
    return KeylessStar(dims=dims, fact=fact, rejects=fact_rejects(raw), raw=raw)
