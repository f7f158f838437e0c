"""Inputs at the edge: very long cells, stray line breaks, constant columns, a star without rejects."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from starloom.operators.profile import profile
from starloom.plans import marts as M
from starloom.plans import star as S
from starloom.plans.exports import key_values
from starloom.plans.jobs import build_marts, build_star_schema
from starloom.schemas import RAW_COLUMNS, RAW_NAMES


def deliveries(spark, *cells: dict):
    """One made-up CSV file with a record per dict."""
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = [",".join(RAW_NAMES)] + [",".join(quoted(row.get(n, "")) for n in RAW_NAMES) for row in cells]
    return spark.createDataFrame([(1, "made-up.csv", datetime(2024, 1, 1), "\n".join(lines))],
                                 "delivery_id bigint, file_name string, received_at timestamp, content string")


def sales(spark, *rows: dict):
    """Made-up raw sales rows; columns not given are NULL."""
    schema = ", ".join(f"{name} {kind}" for name, kind in RAW_COLUMNS)
    return spark.createDataFrame([tuple(row.get(n) for n in RAW_NAMES) for row in rows], schema)


def sale(product: int, **more) -> dict:
    return {"id": product, "sale_date": date(2023, 5, product), "sale_customer_id": 10, "sale_seller_id": 20,
            "sale_product_id": product, "store_name": "Corner", "supplier_name": "Mill", "sale_quantity": product,
            "sale_total_price": Decimal("5.00"), "product_rating": Decimal("4.0")} | more


def test_correlation_without_variance_is_null(spark):
    star = S.build_star(sales(spark, sale(1), sale(2), sale(3)))
    row = M.mart_rating_volume_corr(star).first()
    assert row.corr_rating_qty is None and row.products == 3


def test_estimate_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "s string")
    assert profile(df, approx=True).first().approx_distinct == 3


def test_marts_of_a_star_without_rejects(spark, scratch):
    build_star_schema(spark, sales(spark, sale(1), sale(2)), f"{scratch}/star")
    assert build_marts(spark, f"{scratch}/star").count() == len(M.MARTS)


def test_export_keys_tell_separators_and_nulls_apart(spark):
    places = [("A:B", "C"), ("A", "B:C"), (None, "C"), ("~", "C")]
    star = S.build_star(sales(spark, *[
        sale(n, store_name=f"S{n}", store_country=country, store_city=city)
        for n, (country, city) in enumerate(places, 1)]))
    keys = [row.key for row in key_values(star).select("key").collect()]
    assert len(keys) == len(set(keys))
