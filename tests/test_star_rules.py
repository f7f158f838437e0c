"""Edge rules of the star on small hand-made rows (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import check_unique, orphan_summary
from starloom.operators.keys import with_row_ids, with_surrogate_key
from starloom.plans import marts as M
from starloom.plans import star as S
from starloom.schemas import RAW_NAMES, RAW_SCHEMA
from starloom.sources.tables import conform_raw

D = dt.date


def raw_rows(spark, rows):
    """Raw frame from dicts holding only the columns a test cares about."""
    full = [tuple(r.get(n) for n in RAW_NAMES) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def sale(**kw):
    base = dict(sale_date=D(2021, 1, 1), sale_customer_id=1, sale_seller_id=10, sale_product_id=100,
                store_name="Shop", supplier_name="Acme", sale_quantity=1,
                sale_total_price=Decimal("10.00"), product_price=Decimal("10.00"))
    base.update(kw)
    return base


def test_latest_row_wins_and_null_date_loses(spark):
    df = raw_rows(spark, [
        sale(sale_customer_id=1, sale_date=D(2021, 1, 1), customer_country="A"),
        sale(sale_customer_id=1, sale_date=D(2021, 2, 1), customer_country="B"),
        sale(sale_customer_id=3, sale_date=None, customer_country="undated"),
        sale(sale_customer_id=3, sale_date=D(2020, 5, 5), customer_country="dated"),
        sale(sale_customer_id=4, sale_date=None, customer_country="only undated"),
    ])
    dim = {r.customer_id: r for r in S.dimension(df, S.MEMBER_DIMS[0]).collect()}
    assert dim[1].country == "B"
    assert dim[3].country == "dated"
    assert dim[4].country == "only undated"
    assert sorted(r.customer_sk for r in dim.values()) == [1, 2, 3]


def test_ties_on_date_pick_one_row_whole(spark):
    df = raw_rows(spark, [
        sale(sale_customer_id=2, customer_first_name="Zed", customer_country="X"),
        sale(sale_customer_id=2, customer_first_name="Amy", customer_country="Y"),
    ])
    rows = S.dimension(df, S.MEMBER_DIMS[0]).collect()
    assert len(rows) == 1
    assert (rows[0].first_name, rows[0].country) in {("Zed", "X"), ("Amy", "Y")}
    again = S.dimension(df.repartition(3), S.MEMBER_DIMS[0]).collect()
    assert (again[0].first_name, again[0].country) == (rows[0].first_name, rows[0].country)


def test_null_key_rows_make_no_member_and_become_rejects(spark):
    df = raw_rows(spark, [sale(), sale(sale_customer_id=None), sale(store_name=None),
                          sale(sale_date=None, sale_customer_id=None)])
    assert S.dimension(df, S.MEMBER_DIMS[0]).count() == 1
    reasons = sorted(r.reason for r in S.fact_rejects(df).collect())
    assert reasons == ["missing_customer", "missing_date", "missing_store"]
    star = S.build_star(df)
    assert star.fact.count() + star.rejects.count() == df.count()


def test_same_store_name_in_two_cities_is_one_member(spark):
    df = raw_rows(spark, [
        sale(store_name="Shop", store_city="X", sale_date=D(2021, 1, 1)),
        sale(store_name="Shop", store_city="Y", sale_date=D(2021, 6, 1)),
        sale(store_name="Acme", supplier_name="Acme"),
    ])
    stores = {r.name: r.city for r in S.dimension(df, S.MEMBER_DIMS[3]).collect()}
    assert stores["Shop"] == "Y"
    star = S.build_star(df)
    assert star.fact.count() == 3


def test_calendar_edges(spark):
    df = raw_rows(spark, [sale(sale_date=d) for d in
                          [D(2021, 1, 2), D(2021, 1, 3), D(2021, 1, 4), D(2020, 12, 31)]])
    cal = {r.sale_date: r for r in S.dim_date(df).collect()}
    assert [cal[D(2021, 1, d)].day_of_week for d in (2, 3, 4)] == [7, 1, 2]
    assert [cal[D(2021, 1, d)].is_weekend for d in (2, 3, 4)] == [True, True, False]
    assert [cal[d].week_of_year for d in (D(2020, 12, 31), D(2021, 1, 3), D(2021, 1, 4))] == [53, 53, 1]
    assert cal[D(2021, 1, 2)].month_name == "January"


def test_surrogate_keys_dense_and_repeatable(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7919 % 100_003).alias("k"))
    one = {r.k: r.sk for r in with_surrogate_key(keys, "k", "sk", digits=2).collect()}
    two = {r.k: r.sk for r in with_surrogate_key(keys.repartition(7), "k", "sk", digits=2).collect()}
    assert sorted(one.values()) == list(range(1, 5001))
    assert one == two


def test_row_ids_dense_with_copies(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 3, "x int").repartition(4)
    ids = sorted(r.rid for r in with_row_ids(df, "rid", offset=10).collect())
    assert ids == list(range(11, 64))


def test_check_unique_counts_duplicates_and_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k int")
    row = check_unique([("t", "k", df)]).first()
    assert row.violations == 3


def test_check_unique_several_columns_of_one_frame_and_empty_frame(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, None), (3, None)],
                               "k int, s string")
    empty = spark.createDataFrame([], "k int")
    got = {(r.table_name, r.column_name): r.violations for r in check_unique(
        [("t", "k", df), ("t", "s", df), ("e", "k", empty)]).collect()}
    # k: 1 repeats, plus a NULL; s: "b" repeats, plus NULLs; the empty table is clean.
    assert got == {("t", "k"): 2, ("t", "s"): 2, ("e", "k"): 0}


def test_orphans_summary(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "k int")
    members = spark.createDataFrame([(1,)], "k int")
    r = orphan_summary(rows, "k", members, "k", "thing").first()
    # The NULL key matches no member either; distinct keys count only values.
    assert (r.orphan_rows, r.distinct_keys) == (4, 2)


def test_top_k_tie_at_cut_keeps_smaller_id(spark):
    df = raw_rows(spark, [sale(sale_product_id=p, sale_quantity=5) for p in range(1, 13)])
    top = M.mart_top_products(S.keyless_star(df)).collect()
    assert [r.product_id for r in top] == list(range(1, 11))


def test_year_over_year_missing_month_is_null(spark):
    df = raw_rows(spark, [sale(sale_date=d) for d in
                          [D(2020, 1, 5), D(2020, 3, 5), D(2021, 1, 5), D(2021, 2, 5)]])
    yoy = {(r.year, r.month): r for r in M.mart_period_yoy(S.keyless_star(df)).collect()}
    assert yoy[(2021, 2)].prev_year_revenue is None
    assert yoy[(2021, 1)].prev_year_revenue == Decimal("10.00")
    mom = {(r.year, r.month): r for r in M.mart_period_mom(S.keyless_star(df)).collect()}
    assert mom[(2021, 1)].prev_revenue == Decimal("10.00")
    assert mom[(2020, 1)].prev_revenue is None


def test_shares_add_to_one(spark, sf001):
    raw = conform_raw(spark.read.parquet(f"{sf001}/sales_raw.parquet"))
    star = S.keyless_star(raw)
    for mart in (M.mart_sales_by_location, M.mart_sales_by_supplier_country,
                 M.mart_customers_by_country):
        total = mart(star).agg(F.sum("share")).first()[0]
        assert total == pytest.approx(1.0)


def test_marts_agree_on_keyed_and_keyless_star(spark, sf0001):
    raw = conform_raw(spark.read.parquet(f"{sf0001}/sales_raw.parquet"))
    keyed, keyless = S.build_star(raw), S.keyless_star(raw)
    for name, build in M.MARTS.items():
        a = sorted(map(tuple, build(keyed).collect()), key=repr)
        b = sorted(map(tuple, build(keyless).collect()), key=repr)
        assert a == b, name


def test_publishing_refuses_duplicate_keys(spark):
    from starloom.plans.jobs import ConstraintError, assert_unique
    ok = spark.createDataFrame([(1, 1), (2, 2)], "k int, sk int")
    assert_unique(ok, "t", ["k", "sk"])
    for bad in ([(1, 1), (1, 2)], [(1, 1), (None, 2)]):
        with pytest.raises(ConstraintError):
            assert_unique(spark.createDataFrame(bad, "k int, sk int"), "t", ["k", "sk"])
