"""Analyses of the raw sales beside the marts: segments, cohorts, seasons, changing attributes, repeated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numeric import ratio
from starloom.plans.star import sales_rows
from starloom.schemas import MEMBER_DIMS, RAW_NAMES, DimSpec
from starloom.sinks.files import new_run_folder, write_counted

SCORES = 5
#: Ranges into which values are divided to be ranked in parallel.
RANK_RANGES = 200
#: Longer texts are compared by their SHA-256.
COMPARED_CHARS = 64
#: Up to so many hashes of repeated rows go to every task; with more, rows are brought to them.
SENT_HASHES = 2_000_000
#: Day number of a missing date, before all others.
UNDATED = -2**31


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Every row that occurs more than once, with its number of ``copies``.

    Equal rows have equal hashes, so only rows whose hash occurs again are compared in
    full. The others, nearly all of a table as a rule, never leave their task.
    """
    spark = raw.sparkSession
    folder = new_run_folder(spark, "repeated")
    hashed = raw.select(*RAW_NAMES, F.xxhash64(*RAW_NAMES).alias("_hash"))
    again = write_counted(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), folder)
    hashes = spark.read.schema("_hash bigint").parquet(folder)
    return (hashed.join(F.broadcast(hashes) if again <= SENT_HASHES else hashes, "_hash", "left_semi")
            .groupBy("_hash", *RAW_NAMES).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("_hash"))


def _with_number_below(rows: DataFrame, column: str, to: str) -> DataFrame:
    """Add ``to``, the number of ``rows`` with a smaller value in ``column`` (NULL is least).

    Distinct values are counted first, so a frequent one costs no more than any
    other. They are ranked range by range; where the ranges lie has no effect on
    the result.
    """
    values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    shares = [n / RANK_RANGES for n in range(1, RANK_RANGES)]
    bounds = sorted(set(values.agg(F.percentile_approx("_value", shares)).first()[0] or []))
    ranged = values.withColumn("_range", F.size(F.filter(
        F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("_value"))) if bounds else F.lit(0))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: small enough for a window without partitions.
    starts = ranged.groupBy("_range").agg(F.sum("_n").alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier(Window.orderBy("_range"))), F.lit(0)).alias("_start"))
    within = F.sum("_n").over(earlier(Window.partitionBy("_range").orderBy(F.col("_value").asc_nulls_first())))
    below = ranged.withColumn("_within", F.coalesce(within, F.lit(0))).join(F.broadcast(starts), "_range").select(
        "_value", (F.col("_start") + F.col("_within")).alias(to))
    return rows.join(below, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def customer_segments(raw: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought.

    A score tells in which fifth of all customers one is, by the share of customers
    who do strictly worse.
    """
    spark = raw.sparkSession
    folder = new_run_folder(spark, "segments")
    sales_rows(raw).groupBy(F.col("sale_customer_id").alias("customer_id")).agg(
        F.max("sale_date").alias("last_date"), F.count(F.lit(1)).alias("orders"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("total_spent"),
    ).write.parquet(folder)
    customers = spark.read.parquet(folder)
    total, latest = customers.agg(F.count(F.lit(1)), F.max("last_date")).first()
    scored = customers.withColumn("_last_day", F.unix_date("last_date"))
    names = {"_last_day": "recency_score", "orders": "frequency_score", "total_spent": "money_score"}
    for column, score in names.items():
        scored = _with_number_below(scored, column, score).withColumn(
            score, F.floor(F.lit(1) + F.col(score) * SCORES / F.lit(max(total, 1))).cast("int"))
    return scored.select(
        "customer_id", F.datediff(F.lit(latest).cast("date"), "last_date").alias("recency_days"), "orders",
        "total_spent", *names.values(), F.concat(*names.values()).alias("segment"))


def customer_cohorts(raw: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, followed to the latest month of all sales.

    Months in which nobody of a cohort bought are there too. Sales are added up per customer
    and month first; after that there are no more rows than pairs of months.
    """
    month = F.trunc("sale_date", "month")
    monthly = sales_rows(raw).groupBy(F.col("sale_customer_id").alias("customer_id"), month.alias("month")).agg(
        F.sum("sale_total_price").alias("revenue"))
    bought = (monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    latest = sales_rows(raw).select(F.max(month)).scalar()
    number = lambda day: F.year(day) * 12 + F.month(day)
    months = bought.where("cohort = month").select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence("cohort", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.join(bought, ["cohort", "month"], "left").fillna(0, ["active"])
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)"))
            .select("cohort", (number("month") - number("cohort")).alias("months_since"), "customers", "active",
                    ratio(F.col("active"), F.col("customers")).alias("retention"), "revenue",
                    ratio(F.sum("revenue").over(so_far), F.col("customers")).alias("value_per_customer")))


def seasonality(raw: DataFrame) -> DataFrame:
    """Revenue per selling day of each month of the year and each weekday, against that of all days."""
    day = F.col("sale_date")
    daily = sales_rows(raw).groupBy("sale_date").agg(
        F.sum("sale_total_price").alias("revenue"), F.sum("sale_quantity").alias("units"))

    def season(kind: str, number: Column, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.cast("int").alias("number"), name.alias("name"))

    seasons = F.array(season("month", F.month(day), F.date_format(day, "MMMM")),
                      season("weekday", F.dayofweek(day), F.date_format(day, "EEEE")),
                      season("all", F.lit(0), F.lit("")))
    totals = (daily.select(F.explode(seasons).alias("season"), "revenue", "units")
              .groupBy("season.kind", "season.number", "season.name")
              .agg(F.count(F.lit(1)).alias("days"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                   F.sum("units").cast("bigint").alias("units"))
              .withColumn("daily_revenue", ratio(F.col("revenue"), F.col("days"))))
    # At most twenty rows: small enough for a window without partitions.
    average = F.max(F.when(F.col("kind") == "all", F.col("daily_revenue"))).over(Window.partitionBy())
    return totals.withColumn("seasonal_index", ratio(F.col("daily_revenue"), average)).where("kind != 'all'")


def revenue_drivers(raw: DataFrame) -> DataFrame:
    """Each supplier's change in yearly revenue, split into volume, price and range.

    A product sold in both years changes revenue by its units at the old price per unit
    (volume) and by the rest (price); a product without units in one of them counts as
    range. Only years are compared that follow a year with sales. Sales without quantity or
    total are left out. The three effects add up to the change.
    """
    sold = sales_rows(raw).where(F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull()).groupBy(
        F.col("supplier_name").alias("name"), "sale_product_id", F.year("sale_date").alias("year")).agg(
        F.sum("sale_total_price").alias("r"), F.sum("sale_quantity").alias("u"))
    # Each year's figures count once for the year itself and once as those before the next.
    twice = sold.select("name", "sale_product_id", F.inline(F.array(
        F.struct("year", F.col("r").alias("r1"), F.col("u").alias("u1"),
                 F.lit(0).cast("decimal(20,2)").alias("r0"), F.lit(0).cast("bigint").alias("u0")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("decimal(20,2)").alias("r1"),
                 F.lit(0).cast("bigint").alias("u1"), F.col("r").alias("r0"), F.col("u").alias("u0")))))
    products = twice.groupBy("name", "sale_product_id", "year").agg(*[F.sum(c).alias(c) for c in ("r1", "u1", "r0", "u0")])
    years = sales_rows(raw).select(F.year("sale_date").alias("year")).distinct()
    compared = years.intersect(years.select(F.col("year") + 1))
    stays = (F.col("u0") > 0) & (F.col("u1") > 0)
    r1, u1, r0, u0 = (F.col(c).cast("double") for c in ("r1", "u1", "r0", "u0"))
    at_old_price = F.when(stays, u1 * r0 / u0)
    return products.join(F.broadcast(compared), "year").groupBy("name", "year").agg(  # a row per calendar year
        F.sum("r1").cast("decimal(22,2)").alias("revenue"), F.sum("r0").cast("decimal(22,2)").alias("prev_revenue"),
        F.round(F.coalesce(F.sum(at_old_price - r0), F.lit(0.0)), 4).alias("volume_effect"),
        F.round(F.coalesce(F.sum(r1 - at_old_price), F.lit(0.0)), 4).alias("price_effect"),
        F.round(F.coalesce(F.sum(F.when(~stays, r1 - r0)), F.lit(0.0)), 4).alias("range_effect"))


def attribute_stability(raw: DataFrame) -> DataFrame:
    """Per dimension attribute: members, those whose value changes, and those without a clear latest value.

    Distinct (member, value) pairs are found before anything else is counted, so a member
    with very many sales costs as little as any other. Dates are compared as numbers, which
    lets Spark count by hash and not by sorting every cell of the table.
    """
    def compared(column: str) -> Column:
        text = F.col(column).cast("string")
        return F.when(F.length(text) > COMPARED_CHARS, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)

    def stability(spec: DimSpec) -> DataFrame:
        sources = [source for _, source in spec.attributes]
        each = ["attribute", "member"]
        values = (raw.where(F.col(spec.source_key).isNotNull())
                  .select(F.col(spec.source_key).alias("member"),
                          F.coalesce(F.unix_date("sale_date"), F.lit(UNDATED)).alias("date"),
                          F.posexplode(F.array(*map(compared, sources))).alias("attribute", "value"))
                  .groupBy(*each, "value").agg(F.max("date").alias("last")))
        members = (values.groupBy(*each, "last").agg(F.count("value").alias("n"))
                   .groupBy(*each).agg(F.sum("n").alias("values"), F.max_by("n", "last").alias("latest")))
        return members.groupBy("attribute").agg(
            F.count(F.lit(1)).alias("members"), F.count_if(F.col("values") > 1).alias("changing_members"),
            F.count_if(F.col("latest") > 1).alias("undecided_members"), F.max("values").alias("max_values"),
        ).select(F.lit(spec.name).alias("dimension"), F.array(*map(F.lit, sources))[F.col("attribute")].alias("attribute"),
                 "members", "changing_members", "undecided_members", "max_values")

    every = raw.sparkSession.createDataFrame(
        [(spec.name, source) for spec in MEMBER_DIMS for _, source in spec.attributes], "dimension string, attribute string")
    counted = reduce(DataFrame.unionByName, map(stability, MEMBER_DIMS))
    return every.join(counted, ["dimension", "attribute"], "left").fillna(0)
