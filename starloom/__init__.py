"""starloom: retail sales rows to a star schema and sales marts, on Spark.

The library turns flat pet-shop sales rows (CSV deliveries, a JDBC table or
Parquet) into five type-1 dimensions, a calendar dimension and a sales fact,
and builds twenty sales marts from that star. Every builder is a lazy
``DataFrame -> DataFrame`` function; actions happen only in the jobs of
:mod:`starloom.plans.jobs` and :mod:`starloom.streaming`.
"""

__all__ = ["schemas"]
