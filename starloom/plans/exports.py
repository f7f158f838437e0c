"""Marts and sales shaped for other kinds of stores.

Spark does the shaping; delivery is ``df.write.format(<connector>)`` with the
target's options. Shapes: one JSON document per mart row, a key/value record
per mart row, wide-column rows with a declared partition and clustering key,
and property-graph nodes and edges. All are plain column expressions over
the marts and the fact, so they scale with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans import marts as M
from starloom.plans.star import Star

# Primary key of each mart row (columns that identify one row).
MART_KEYS: dict[str, list[str]] = {
    "mart_top_products": ["product_id"],
    "mart_category_revenue": ["category"],
    "mart_product_feedback": ["product_id"],
    "mart_top_customers": ["customer_id"],
    "mart_customers_by_country": ["country"],
    "mart_avg_order": ["customer_id"],
    "mart_monthly_trends": ["year", "month"],
    "mart_yearly_trends": ["year"],
    "mart_period_mom": ["year", "month"],
    "mart_period_yoy": ["year", "month"],
    "mart_monthly_avg_order": ["year", "month"],
    "mart_top_stores": ["name"],
    "mart_sales_by_location": ["country", "city"],
    "mart_store_avg_order": ["name"],
    "mart_top_suppliers": ["name"],
    "mart_supplier_avg_price": ["name"],
    "mart_sales_by_supplier_country": ["country"],
    "mart_rating_extremes": ["kind", "rank"],
    "mart_rating_volume_corr": [],
    "mart_most_reviewed": ["product_id"],
}

# Marts with a row per member, and the partitions each of them takes in a wide-column
# store: a hundred million customers make about 100,000 rows each.
MEMBER_MARTS = ("mart_product_feedback", "mart_avg_order", "mart_store_avg_order", "mart_supplier_avg_price")
MEMBER_BUCKETS = 1024


def _key_text(keys: list[str]) -> Column:
    """The row key as text: a JSON array of the key values, so that no two keys read alike."""
    if not keys:
        return F.lit("all")
    return F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))


def _all_marts(star: Star, shape) -> DataFrame:
    out = None
    for name, build in M.MARTS.items():
        part = shape(name, build(star), MART_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def documents(star: Star) -> DataFrame:
    """One nested JSON document per mart row: ``{"_id", "mart", "key": {...}, "values": {...}}``."""
    def shape(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        values = [c for c in df.columns if c not in keys]
        doc = F.struct(
            F.concat_ws(":", F.lit(name), _key_text(keys)).alias("_id"),
            F.lit(name).alias("mart"),
            F.struct(*[F.col(k) for k in keys]).alias("key") if keys else F.lit(None).alias("key"),
            F.struct(*[F.col(v) for v in values]).alias("values"),
        )
        return df.select(F.lit(name).alias("collection"),
                         F.concat_ws(":", F.lit(name), _key_text(keys)).alias("doc_id"),
                         F.to_json(doc).alias("document"))
    return _all_marts(star, shape)


def key_values(star: Star) -> DataFrame:
    """One record per mart row: key ``mart:<name>:<pk>``, value the row as JSON."""
    def shape(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return df.select(
            F.concat_ws(":", F.lit("mart"), F.lit(name), _key_text(keys)).alias("key"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
    return _all_marts(star, shape)


def wide_rows(star: Star, buckets: int = MEMBER_BUCKETS) -> DataFrame:
    """Wide-column rows: partition key = mart and bucket, clustering key = row key, cells as a text map.

    Marts with a row per customer, product, store or supplier are spread over ``buckets``
    partitions of the store by ``crc32(row_key) % buckets``, which a reader can work out
    from the key; all other marts have few rows and stay in bucket 0. The declared primary
    key ``(mart_name, bucket, row_key)`` is unique per row.
    """
    def shape(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        cells = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.col(c).cast("string"))])
        spread = F.crc32(_key_text(keys)) % buckets if name in MEMBER_MARTS else F.lit(0)
        return df.select(F.lit(name).alias("mart_name"), spread.cast("int").alias("bucket"),
                         _key_text(keys).alias("row_key"),
                         F.to_json(F.struct(*[F.col(k) for k in keys])).alias("clustering")
                         if keys else F.lit("{}").alias("clustering"),
                         cells.alias("cells"))
    return _all_marts(star, shape)


def _props(df: DataFrame, cols: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def graph_nodes(star: Star) -> DataFrame:
    """Customers, products, stores and suppliers as nodes with their sales figures.

    Node id is ``<label>:<business key>``; properties are the member's
    attributes plus units, revenue and sale count over its sales, as JSON.
    """
    fact = star.fact
    parts = []
    for label, dim, sk, key, attrs in [
        ("Customer", "dim_customer", "customer_sk", "customer_id",
         ["first_name", "last_name", "country"]),
        ("Product", "dim_product", "product_sk", "product_id",
         ["name", "category", "brand", "rating", "reviews"]),
        ("Store", "dim_store", "store_sk", "name", ["city", "country"]),
        ("Supplier", "dim_supplier", "supplier_sk", "name", ["city", "country"]),
    ]:
        figures = fact.groupBy(sk).agg(
            F.sum("sale_quantity").alias("units"),
            F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue"),
            F.count(F.lit(1)).alias("sales"))
        members = star.members(dim, sk, key, *attrs).join(figures, sk, "left")
        parts.append(members.select(
            F.concat_ws(":", F.lit(label), F.col(key).cast("string")).alias("node_id"),
            F.lit(label).alias("label"),
            _props(members, [key, *attrs, "units", "revenue", "sales"]).alias("properties"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graph_edges(star: Star) -> DataFrame:
    """Sale relations as weighted edges, aggregated per pair of members.

    BOUGHT: customer -> product, SUPPLIED_BY: product -> supplier,
    SOLD_IN: product -> store. Weights: units, revenue and number of sales.
    Pairs are aggregated map-side before the shuffle, so a hot product costs
    one partial row per map task and pair.
    """
    fact = star.fact
    keys = {
        "customer_sk": ("Customer", "dim_customer", "customer_id"),
        "product_sk": ("Product", "dim_product", "product_id"),
        "store_sk": ("Store", "dim_store", "name"),
        "supplier_sk": ("Supplier", "dim_supplier", "name"),
    }

    def node(sk: str, alias: str) -> DataFrame:
        label, dim, key = keys[sk]
        return star.members(dim, sk, key).select(F.col(sk).alias(f"{alias}_sk"),
                          F.concat_ws(":", F.lit(label), F.col(key).cast("string")).alias(alias))

    parts = []
    for kind, src, dst in [("BOUGHT", "customer_sk", "product_sk"),
                           ("SUPPLIED_BY", "product_sk", "supplier_sk"),
                           ("SOLD_IN", "product_sk", "store_sk")]:
        pairs = fact.groupBy(F.col(src).alias("src_sk"), F.col(dst).alias("dst_sk")).agg(
            F.sum("sale_quantity").alias("units"),
            F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue"),
            F.count(F.lit(1)).alias("sales"))
        named = pairs.join(node(src, "src"), "src_sk").join(node(dst, "dst"), "dst_sk")
        parts.append(named.select("src", "dst", F.lit(kind).alias("type"),
                                  F.col("units").cast("bigint"), "revenue",
                                  F.col("sales").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
