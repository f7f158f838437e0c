"""Products bought by the same customers.

Common buyers are counted over customers who bought few different products, whose
pairs are few. The others would give a pair of nearly every two products, so their
pairs are never listed. Products bought by the same ones of them are alike but for
their number of buyers, and only those with the fewest can be among the nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.star import sales_rows
from starloom.sinks.files import new_run_folder

PARTNERS = 5
#: Customers with more different products than this are not taken apart into pairs.
BROAD = 200
#: Pairs of products that a task lists, on average.
PAIRS_AT_ONCE = 500_000


def _first(rows: DataFrame, n: int, by: list[str], *order: Column | str) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def _similarity(common: str, one: str, other: str) -> Column:
    return F.col(common) / (F.col(one) + F.col(other) - F.col(common))


def _through_broad_customers(products: DataFrame, shared: DataFrame, k: int) -> DataFrame:
    """(product_id, other_product_id, common) that may be among the ``k`` nearest by broad customers alone.

    For all products with the same broad customers and as many buyers, the same
    others are nearest; one more than ``k`` is kept, since a product may find itself.
    """
    some = products.where("has_broad").select("product_id", "buyers", "alike")
    fewest = _first(some, k + 1, ["alike"], "buyers", "product_id").select(
        F.col("alike").alias("other_alike"), F.col("product_id").alias("other_product_id"),
        F.col("buyers").alias("other_buyers"))
    nearest = _first(some.select("alike", "buyers").distinct().join(shared, "alike").join(fewest, "other_alike"),
                     k + 1, ["alike", "buyers"],
                     _similarity("common", "buyers", "other_buyers").desc(), "other_product_id")
    return (some.join(nearest.select("alike", "buyers", "other_product_id", "common"), ["alike", "buyers"])
            .where("product_id != other_product_id").select("product_id", "other_product_id", "common"))


def bought_together(raw: DataFrame, k: int = PARTNERS, broad: int = BROAD) -> DataFrame:
    """For each product the ``k`` others whose buyers are most alike, by common buyers over all buyers.

    Repeated sales count once. Ties go to the smaller product id; products without a
    common buyer are never paired. ``broad`` has no effect on the result.
    """
    spark = raw.sparkSession
    folder = new_run_folder(spark, "baskets")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bought = stored(sales_rows(raw).select(
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        F.col("sale_product_id").cast("bigint").alias("product_id")).distinct(), "bought")
    customers = stored(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), "customers")

    # Products with the same broad customers go by the smallest of their ids, so that no pair carries
    # lists of customers. A product without any goes by its own.
    lists = stored(bought.join(customers.where(F.col("n") > broad), "customer_id").groupBy("product_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customers")), "lists")
    sets = lists.groupBy("customers").agg(F.min("product_id").alias("alike"))
    named = lists.join(sets, "customers").select("product_id", "alike")
    products = stored(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
                      .join(named, "product_id", "left").select(
        "product_id", "buyers", F.coalesce("alike", "product_id").alias("alike"),
        F.col("alike").isNotNull().alias("has_broad")), "products")
    members = sets.select("alike", F.explode("customers").alias("customer_id"))
    shared = stored(members.join(members.withColumnRenamed("alike", "other_alike"), "customer_id")
                    .groupBy("alike", "other_alike").agg(F.count(F.lit(1)).alias("common")), "shared")

    # As many parts as the pairs need, since a part's pairs are counted in memory. Pairs are dealt by
    # what the common broad customers go by.
    few = customers.where(F.col("n") <= broad)
    listed = few.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    parts = int(listed) // PAIRS_AT_ONCE + 1
    one = products.select("product_id", "buyers", "alike")
    narrow = (bought.join(few.select("customer_id"), "customer_id").join(one, "product_id")
              .repartition(parts, "customer_id"))
    others = narrow.select("customer_id", *[F.col(c).alias(f"other_{c}") for c in one.columns])
    pairs = (narrow.join(others, "customer_id").where("product_id < other_product_id")
             .repartition(parts, "alike", "other_alike")
             .groupBy(*one.columns, *[f"other_{c}" for c in one.columns]).agg(F.count(F.lit(1)).alias("narrow"))
             .join(shared, ["alike", "other_alike"], "left")
             .withColumn("common", F.col("narrow") + F.coalesce("common", F.lit(0))))
    turned = F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"),
                      "common", F.col("other_buyers").alias("buyers"), F.col("buyers").alias("other_buyers"))
    pairs = pairs.select(F.inline(F.array(
        F.struct("product_id", "other_product_id", "common", "buyers", "other_buyers"), turned)))
    more = (_through_broad_customers(products, shared, k).join(one.drop("alike"), "product_id")
            .join(one.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers")),
                  "other_product_id"))
    # Only pairs that may be given are compared, so that pairs found both ways are few.
    scored = lambda rows: _first(rows.withColumn("similarity", _similarity("common", "buyers", "other_buyers")),
                                 k, ["product_id"], F.desc("similarity"), "other_product_id").drop("rank")
    found = scored(pairs).unionByName(scored(more))
    found = found.groupBy("product_id", "other_product_id").agg(
        F.max("common").alias("common_buyers"), F.max("similarity").alias("similarity"))
    return _first(found, k, ["product_id"], F.desc("similarity"), "other_product_id").select(
        "product_id", "rank", "other_product_id", "common_buyers", "similarity")
