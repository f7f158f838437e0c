"""Stored star, incremental batches, partition rewrites, sliced reads and streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from starloom.plans import jobs as J
from starloom.plans import marts as M
from starloom.plans import star as S
from starloom.sinks.loads import append_to_log
from starloom.sources.jdbc import read_sliced, slice_predicates
from starloom.sources.tables import conform_raw


def raw(spark, folder, table="sales_raw"):
    return conform_raw(spark.read.parquet(f"{folder}/{table}.parquet"))


def counted(rows):
    """``rows``, and a counter of how many of them were read in all."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(seen, rows.schema), read


def test_a_star_is_built_in_few_passes_over_the_sales(spark, odd, scratch):
    rows = raw(spark, odd)
    seen, read = counted(rows)
    J.build_star_schema(spark, seen, scratch)
    # One for each dimension; sales are numbered, joined and counted, and rejects are set apart.
    assert read.value <= 10 * rows.count()
    stored, lazy = J.StoredStar(spark, scratch), S.build_star(rows)
    for table, dim in lazy.dims.items():
        want = S.public_dimension(dim, table)
        assert sorted(map(repr, stored.read(table).select(*want.columns).collect())) == sorted(map(repr, want.collect())), table


def test_slices_cover_each_row_once(spark, sf0001):
    df = raw(spark, sf0001)
    for n in (1, 3, 8, 50):
        out = read_sliced(df, "sale_customer_id", n)
        assert out.count() == df.count()
        assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    preds = slice_predicates("k", 1, 10, 4)
    assert "IS NULL" in preds[0] and len(preds) == 4


def test_written_marts_equal_marts_from_raw_rows(spark, sf0001, scratch):
    base = raw(spark, sf0001)
    root = os.path.join(scratch, "star")
    J.build_star_schema(spark, base, root)
    counts = {r.mart_name: r.rows for r in J.build_marts(spark, root).collect()}
    keyless = S.keyless_star(base)
    assert set(counts) == set(M.MARTS)
    for name, build in M.MARTS.items():
        want = sorted(map(tuple, build(keyless).collect()), key=repr)
        got = sorted(map(tuple, J.StoredStar(spark, root).mart(name).collect()), key=repr)
        assert counts[name] == len(want)
        assert got == want, name


def test_columnar_marts_are_replaced_in_place(spark, sf0001, scratch):
    from starloom.sinks.olap import OLAP_MARTS, olap_mart, write_olap_files
    base = raw(spark, sf0001)
    for part in (base, base.where("id % 2 = 0")):
        written = {r.mart_name: r.rows for r in write_olap_files(spark, S.keyless_star(part), scratch).collect()}
        assert sorted(written) == sorted(OLAP_MARTS)
        assert all(olap_mart(spark, scratch, name).count() == rows for name, rows in written.items())


def test_entries_of_a_log_are_computed_in_parallel(spark, scratch):
    path = os.path.join(scratch, "log")
    entries = spark.range(0, 40, 1, 4).withColumn("task", F.spark_partition_id()).where("task >= 0")
    append_to_log(entries, path)
    append_to_log(entries.where("id < 0"), path)
    written = spark.read.parquet(path)
    assert written.select("task").distinct().count() == 4
    assert written.select(F.input_file_name()).distinct().count() == 1
