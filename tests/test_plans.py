"""Physical plans: the operators the builders count on for large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F
from starloom.plans import insights
from starloom.plans.star import keyless_star
from starloom.schemas import RAW_NAMES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_found_by_hash_first(spark, sf0001, monkeypatch):
    rows = spark.read.parquet(f"{sf0001}/sales_raw.parquet").select(*RAW_NAMES).limit(20).checkpoint()
    # Equal but for where the missing values stand, which makes their hashes equal.
    some, other = (rows.limit(1).withColumn("seller_country", F.lit(a)).withColumn("seller_postal_code", F.lit(b))
                   for a, b in ((None, "x"), ("x", None)))
    given = rows.where("id IS NOT NULL").union(some).union(other).union(other)
    want = given.groupBy(*RAW_NAMES).count().where("count > 1").collect()
    for sent in (0, 10):
        monkeypatch.setattr(insights, "SENT_HASHES", sent)
        assert sorted(map(repr, map(tuple, insights.repeated_rows(given).collect()))) == sorted(map(repr, map(tuple, want)))
    assert len(want) >= 1


def test_stability_is_counted_without_sorting_cells(spark, sf0001, capsys):
    rows = spark.read.parquet(f"{sf0001}/sales_raw.parquet")
    found = insights.attribute_stability(rows)
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    undated = rows.withColumn("sale_date", F.lit(None).cast("date"))
    assert all(row.undecided_members == row.changing_members for row in insights.attribute_stability(undated).collect())
