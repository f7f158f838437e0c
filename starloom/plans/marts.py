"""The twenty sales marts, built from a star (fact plus dimensions).

Every mart aggregates the fact first, on the surrogate key it groups by, and
joins the dimension only to the aggregated rows, so the join sees one row per
member instead of one per sale. Top-k marts end in ``orderBy(...).limit(k)``,
which Spark plans as ``TakeOrderedAndProject`` (a per-partition top-k, no
global sort). Grand totals for shares are scalar subqueries, evaluated once
and folded into the projection, never a join.

Money stays decimal through every sum, so results do not depend on the order
in which partitions are added up; averages and ratios are doubles computed
from the exact sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numeric import ratio
from starloom.plans.star import Star

TOP_PRODUCTS = 10
TOP_CUSTOMERS = 10
TOP_STORES = 5
TOP_SUPPLIERS = 5
RATING_EXTREMES = 10
MOST_REVIEWED = 10


MEMBER_KEYS = ["product_sk", "customer_sk", "store_sk", "supplier_sk", "date_sk"]


def _sum_int(c: str) -> Column:
    return F.sum(F.col(c)).cast("bigint")


def _sum_money(c: str) -> Column:
    return F.sum(F.col(c)).cast("decimal(22,2)")


def _total_columns() -> list[Column]:
    return [
        F.sum("sale_total_price").alias("_rev"),
        F.sum("sale_quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("transaction_unit_price").alias("_price"),
        F.count("transaction_unit_price").alias("_priced"),
    ]


def member_totals(fact: DataFrame, sk: str) -> DataFrame:
    """Per member of one dimension: revenue, units, sales, and the sum and count of prices."""
    return fact.groupBy(sk).agg(*_total_columns())


def all_member_totals(fact: DataFrame) -> DataFrame:
    """The totals of :func:`member_totals` for every dimension key, from one pass over the fact.

    One grouping-sets aggregation feeds all five groupings; each map task
    combines its rows per grouping before the shuffle. The result has one row
    per member of each dimension, so it is small next to the fact.
    """
    return fact.groupingSets([[k] for k in MEMBER_KEYS], *MEMBER_KEYS).agg(
        *_total_columns(), *[F.grouping(k).alias(f"_by_{k}") for k in MEMBER_KEYS])


def added_totals(before: DataFrame, more: DataFrame) -> DataFrame:
    """Totals of all sales from those of the earlier ones and those of the later ones."""
    keys = [*MEMBER_KEYS, *[f"_by_{k}" for k in MEMBER_KEYS]]
    return before.unionByName(more).groupBy(*keys).agg(*[
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in more.schema if field.name not in keys]).select(*more.columns)


def totals_by_key(totals: DataFrame) -> dict[str, DataFrame]:
    """:func:`all_member_totals` taken apart by dimension key."""
    return {k: totals.where(F.col(f"_by_{k}") == 0).select(k, "_rev", "_qty", "_orders", "_price", "_priced")
            for k in MEMBER_KEYS}


def _totals(star: Star, sk: str) -> DataFrame:
    """Member totals for ``sk``: precomputed ones when the star carries them, else from the fact."""
    cached = star.extra.get(f"totals:{sk}")
    return cached if cached is not None else member_totals(star.fact, sk)


def _grand_revenue(star: Star) -> Column:
    """Revenue of all sales as a scalar subquery over the daily totals."""
    return _totals(star, "date_sk").select(F.sum("_rev")).scalar()


def _monthly(star: Star, *aggs: Column) -> DataFrame:
    """Fact aggregated per day first (at most one row per date), then per month."""
    return _per_day_then(star, ["year", "month"], *aggs)


def _per_day_then(star: Star, keys: list[str], *aggs: Column) -> DataFrame:
    daily = _totals(star, "date_sk")
    dates = star.dims["dim_date"].select("date_sk", "year", "month", "month_name")
    return daily.join(dates, "date_sk").groupBy(*keys).agg(*aggs)


# -- products -----------------------------------------------------------------

def mart_top_products(star: Star, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products with the most units sold (ties: smaller product_id), with revenue."""
    sold = _totals(star, "product_sk").select(
        "product_sk", F.col("_qty").cast("bigint").alias("qty"),
        F.col("_rev").cast("decimal(22,2)").alias("revenue"))
    product = star.members("dim_product", "product_sk", "product_id", "name", "category")
    return (
        sold.join(product, "product_sk")
        .orderBy(F.col("qty").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", "name", "category", "qty", "revenue")
    )


def mart_category_revenue(star: Star) -> DataFrame:
    """Revenue per product category (a NULL category is one group)."""
    sold = _totals(star, "product_sk")
    product = star.members("dim_product", "product_sk", "category")
    return (
        sold.join(product, "product_sk").groupBy("category")
        .agg(_sum_money("_rev").alias("total_revenue"))
    )


def mart_product_feedback(star: Star) -> DataFrame:
    """Rating and review count of every product member, as the member holds them."""
    return star.members("dim_product", "product_id", "name", "category", "rating", "reviews").select(
        "product_id", "name", "category",
        F.col("rating").alias("avg_rating"), F.col("reviews").alias("review_count"),
    )


# -- customers ----------------------------------------------------------------

def mart_top_customers(star: Star, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The k customers with the greatest total spent (ties: smaller customer_id)."""
    spent = _totals(star, "customer_sk").select(
        "customer_sk", F.col("_rev").cast("decimal(22,2)").alias("total_spent"))
    customer = star.members(
        "dim_customer", "customer_sk", "customer_id", "first_name", "last_name", "country")
    return (
        spent.join(customer, "customer_sk")
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "first_name", "last_name", "country", "total_spent")
    )


def mart_customers_by_country(star: Star) -> DataFrame:
    """Customer members per country, with each country's share of all members."""
    customers = star.members("dim_customer", "country")
    total = customers.select(F.count(F.lit(1))).scalar()
    return (
        customers.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))
        .select("country", "customer_count",
                ratio(F.col("customer_count"), total).alias("share"))
    )


def mart_avg_order(star: Star) -> DataFrame:
    """Average order value per customer: sum of amounts / number of sales."""
    per = _totals(star, "customer_sk")
    customer = star.members("dim_customer", "customer_sk", "customer_id", "first_name",
                                                "last_name")
    return per.join(customer, "customer_sk").select(
        "customer_id", "first_name", "last_name",
        ratio(F.col("_rev"), F.col("_orders")).alias("avg_order_value"),
    )


# -- time ---------------------------------------------------------------------

def mart_monthly_trends(star: Star) -> DataFrame:
    """Revenue and units per calendar month."""
    return _per_day_then(
        star, ["year", "month", "month_name"],
        _sum_money("_rev").alias("monthly_revenue"), _sum_int("_qty").alias("monthly_quantity"),
    ).select("year", "month", "month_name", "monthly_revenue", "monthly_quantity")


def mart_yearly_trends(star: Star) -> DataFrame:
    """Revenue and units per calendar year."""
    return _per_day_then(
        star, ["year"],
        _sum_money("_rev").alias("yearly_revenue"), _sum_int("_qty").alias("yearly_quantity"),
    )


def _monthly_revenue(star: Star) -> DataFrame:
    return _monthly(star, _sum_money("_rev").alias("revenue"))


def _compare(df: DataFrame, prev: str) -> DataFrame:
    delta = (F.col("revenue") - F.col(prev)).cast("decimal(23,2)")
    return df.select(
        "year", "month", "revenue", prev, delta.alias("delta"),
        ratio(delta, F.col(prev)).alias("pct"),
    )


def mart_period_mom(star: Star) -> DataFrame:
    """Each month's revenue against the latest earlier month that has sales."""
    # The window has no partition key, which is safe only because it runs over
    # the aggregated months: at most twelve rows per calendar year.
    by_month = Window.orderBy("year", "month")
    monthly = _monthly_revenue(star).withColumn(
        "prev_revenue", F.lag("revenue").over(by_month))
    return _compare(monthly, "prev_revenue")


def mart_period_yoy(star: Star) -> DataFrame:
    """Each month's revenue against the same month of the previous year."""
    monthly = _monthly_revenue(star)
    last_year = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prev_year_revenue"))
    return _compare(monthly.join(last_year, ["year", "month"], "left"), "prev_year_revenue")


def mart_monthly_avg_order(star: Star) -> DataFrame:
    """Orders, average amount and average units per order, per calendar month."""
    m = _monthly(star, F.sum("_orders").alias("orders"), F.sum("_rev").alias("_rev"),
                 F.sum("_qty").alias("_qty"))
    return m.select(
        "year", "month", F.col("orders").cast("bigint").alias("orders"),
        ratio(F.col("_rev"), F.col("orders")).alias("avg_order_value"),
        ratio(F.col("_qty"), F.col("orders")).alias("avg_quantity"),
    )


# -- stores -------------------------------------------------------------------

def mart_top_stores(star: Star, k: int = TOP_STORES) -> DataFrame:
    """The k stores with the greatest revenue (ties: smaller name)."""
    rev = _totals(star, "store_sk").select(
        "store_sk", F.col("_rev").cast("decimal(22,2)").alias("revenue"))
    store = star.members("dim_store", "store_sk", "name", "city", "country")
    return (
        rev.join(store, "store_sk")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("name").asc())
        .limit(k)
        .select("name", "city", "country", "revenue")
    )


def _distribution(star: Star, sk: str, dim: str, keys: list[str]) -> DataFrame:
    """Revenue, units and revenue share per attribute values of a member."""
    per = _totals(star, sk)
    total = _grand_revenue(star)
    members = star.members(dim, sk, *keys)
    return (
        per.join(members, sk).groupBy(*keys)
        .agg(_sum_money("_rev").alias("revenue"), _sum_int("_qty").alias("quantity"))
        .select(*keys, "revenue", "quantity", ratio(F.col("revenue"), total).alias("share"))
    )


def mart_sales_by_location(star: Star) -> DataFrame:
    """Revenue, units and revenue share per store country and city."""
    return _distribution(star, "store_sk", "dim_store", ["country", "city"])


def _avg_order_by(star: Star, sk: str, dim: str) -> DataFrame:
    per = _totals(star, sk)
    members = star.members(dim, sk, "name")
    return per.join(members, sk).select(
        "name", ratio(F.col("_rev"), F.col("_orders")).alias("avg_order_value"))


def mart_store_avg_order(star: Star) -> DataFrame:
    """Average order value per store."""
    return _avg_order_by(star, "store_sk", "dim_store")


# -- suppliers ----------------------------------------------------------------

def mart_top_suppliers(star: Star, k: int = TOP_SUPPLIERS) -> DataFrame:
    """The k suppliers with the greatest revenue (ties: smaller name)."""
    rev = _totals(star, "supplier_sk").select(
        "supplier_sk", F.col("_rev").cast("decimal(22,2)").alias("revenue"))
    supplier = star.members("dim_supplier", "supplier_sk", "name", "country")
    return (
        rev.join(supplier, "supplier_sk")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("name").asc())
        .limit(k)
        .select("name", "country", "revenue")
    )


def mart_supplier_avg_price(star: Star) -> DataFrame:
    """Mean price on the sales of each supplier (each sale weighs once)."""
    per = _totals(star, "supplier_sk")
    supplier = star.members("dim_supplier", "supplier_sk", "name")
    return per.join(supplier, "supplier_sk").select(
        "name", ratio(F.col("_price"), F.col("_priced")).alias("avg_price"))


def mart_sales_by_supplier_country(star: Star) -> DataFrame:
    """Revenue, units and revenue share per supplier country."""
    return _distribution(star, "supplier_sk", "dim_supplier", ["country"])


# -- product quality ----------------------------------------------------------

def _ranked(df: DataFrame, order: list[Column], k: int, kind: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # Numbering runs over the k rows left after the limit.
    return top.select(
        F.lit(kind).alias("kind"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "name", "rating",
    )


def mart_rating_extremes(star: Star, k: int = RATING_EXTREMES) -> DataFrame:
    """The k highest and the k lowest rated products (ties: smaller product_id)."""
    rated = star.members("dim_product", "product_id", "name", "rating").where(F.col("rating").isNotNull())
    highest = _ranked(rated, [F.col("rating").desc(), F.col("product_id").asc()], k, "highest")
    lowest = _ranked(rated, [F.col("rating").asc(), F.col("product_id").asc()], k, "lowest")
    return highest.unionByName(lowest)


def mart_rating_volume_corr(star: Star) -> DataFrame:
    """Pearson correlation of product rating and units sold, over sold products."""
    qty = _totals(star, "product_sk").select("product_sk", F.col("_qty").alias("qty"))
    product = star.members("dim_product", "product_sk", "rating")
    pairs = qty.join(product, "product_sk").where(
        F.col("qty").isNotNull() & F.col("rating").isNotNull())
    rating, units = F.col("rating").cast("double"), F.col("qty").cast("double")
    # corr() divides by zero when all products have one rating or one quantity; this gives NULL.
    c = F.try_divide(F.covar_pop(rating, units), F.stddev_pop(rating) * F.stddev_pop(units))
    return pairs.agg(
        F.round(c, 6).alias("corr_rating_qty"),
        F.count(F.lit(1)).alias("products"),
    )


def mart_most_reviewed(star: Star, k: int = MOST_REVIEWED) -> DataFrame:
    """The k products with the most reviews (ties: smaller product_id)."""
    return (
        star.members("dim_product", "product_id", "name", "reviews").where(F.col("reviews").isNotNull())
        .orderBy(F.col("reviews").desc(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", "name", F.col("reviews").alias("review_count"))
    )


MARTS: dict[str, Callable[[Star], DataFrame]] = {
    "mart_top_products": mart_top_products,
    "mart_category_revenue": mart_category_revenue,
    "mart_product_feedback": mart_product_feedback,
    "mart_top_customers": mart_top_customers,
    "mart_customers_by_country": mart_customers_by_country,
    "mart_avg_order": mart_avg_order,
    "mart_monthly_trends": mart_monthly_trends,
    "mart_yearly_trends": mart_yearly_trends,
    "mart_period_mom": mart_period_mom,
    "mart_period_yoy": mart_period_yoy,
    "mart_monthly_avg_order": mart_monthly_avg_order,
    "mart_top_stores": mart_top_stores,
    "mart_sales_by_location": mart_sales_by_location,
    "mart_store_avg_order": mart_store_avg_order,
    "mart_top_suppliers": mart_top_suppliers,
    "mart_supplier_avg_price": mart_supplier_avg_price,
    "mart_sales_by_supplier_country": mart_sales_by_supplier_country,
    "mart_rating_extremes": mart_rating_extremes,
    "mart_rating_volume_corr": mart_rating_volume_corr,
    "mart_most_reviewed": mart_most_reviewed,
}

# The six marts with a declared physical sort key in the columnar store.
OLAP_SORT_KEYS: dict[str, list[str]] = {
    "mart_top_products": ["qty"],
    "mart_category_revenue": ["category"],
    "mart_product_feedback": ["product_id"],
    "mart_top_customers": ["total_spent"],
    "mart_avg_order": ["customer_id"],
    "mart_monthly_trends": ["year", "month"],
}
