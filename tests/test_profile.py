"""Column profiles: the one-pass estimate stays close to the exact counts."""

from __future__ import annotations

from starloom.operators.profile import profile
from starloom.plans.stored_profile import add_batch, stored_profile
from starloom.sources.tables import conform_raw


def test_estimate_close_and_small_counts_exact(spark, sf001):
    raw = conform_raw(spark.read.parquet(f"{sf001}/sales_raw.parquet"))
    exact = {r.column_name: r for r in profile(raw).collect()}
    approx = {r.column_name: r for r in profile(raw, approx=True).collect()}
    assert len(exact) == len(approx) == 50
    for name, e in exact.items():
        a = approx[name]
        assert (a.rows, a.nulls, a.min_value, a.max_value) == (e.rows, e.nulls, e.min_value,
                                                               e.max_value)
        if e.distinct_values <= 100:
            assert a.approx_distinct == e.distinct_values, name
        else:
            assert abs(a.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values, name


def test_all_null_column_profiles_as_empty(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "a string, b int")
    rows = {r.column_name: r for r in profile(df).collect()}
    assert (rows["a"].nulls, rows["a"].distinct_values, rows["a"].min_value) == (2, 0, None)
    assert (rows["b"].distinct_values, rows["b"].min_value, rows["b"].max_value) == (2, "1", "2")


def test_stored_profiles_add_up_to_that_of_all_rows(spark, sf001, odd, scratch):
    for folder in (sf001, odd):
        root = f"{scratch}/{folder[-4:]}"
        old, new = (conform_raw(spark.read.parquet(f"{folder}/{t}.parquet")) for t in ("sales_raw", "sales_raw_delta"))
        for batch_id, batch in [("new", new), ("old", old), ("new", new), ("none", old.limit(0))]:
            add_batch(spark, batch, root, batch_id)
        exact = {r.column_name: r for r in profile(old.unionByName(new)).collect()}
        merged = {r.column_name: r for r in stored_profile(spark, root, old.schema).collect()}
        assert len(merged) == len(exact) == 50
        for name, e in exact.items():
            m = merged[name]
            assert (m.data_type, m.rows, m.nulls, m.min_value, m.max_value) == (
                e.data_type, e.rows, e.nulls, e.min_value, e.max_value)
            allowed = 0 if e.distinct_values <= 100 else 0.05 * e.distinct_values
            assert abs(m.approx_distinct - e.distinct_values) <= allowed, name
