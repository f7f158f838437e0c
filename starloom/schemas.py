"""Table layouts: the flat raw sales row, the star tables and the dimension specs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 columns of the flat raw sales layout, in file order, with their types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "date"),
    ("sale_customer_id", "bigint"),
    ("sale_seller_id", "bigint"),
    ("sale_product_id", "bigint"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(10,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,1)"),
    ("product_reviews", "int"),
    ("product_release_date", "date"),
    ("product_expiry_date", "date"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_TYPES: dict[str, str] = dict(RAW_COLUMNS)


def spark_type(name: str) -> T.DataType:
    """Spark type of a simple type name such as ``int`` or ``decimal(10,2)``."""
    simple = {
        "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
        "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
        "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    }
    if name in simple:
        return simple[name]
    precision, scale = name[len("decimal("):-1].split(",")
    return T.DecimalType(int(precision), int(scale))


RAW_SCHEMA = T.StructType([T.StructField(n, spark_type(t), True) for n, t in RAW_COLUMNS])

# A raw row is a sale (becomes a fact row) when all of these are non-NULL. The
# order is the order of the reject reasons.
SALE_KEYS: list[tuple[str, str]] = [
    ("sale_date", "missing_date"),
    ("sale_customer_id", "missing_customer"),
    ("sale_seller_id", "missing_seller"),
    ("sale_product_id", "missing_product"),
    ("store_name", "missing_store"),
    ("supplier_name", "missing_supplier"),
]

# Raw columns that feed required (NOT NULL) columns of the star.
REQUIRED_SOURCE_COLUMNS: list[str] = [
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "store_name",
    "supplier_name",
    "sale_quantity",
    "sale_total_price",
    "customer_first_name",
    "customer_last_name",
    "seller_first_name",
    "seller_last_name",
    "product_name",
]


@dataclass(frozen=True)
class DimSpec:
    """A type-1 dimension: where its business key and attributes come from."""

    name: str  # customer, seller, ...
    table: str  # dim_customer, ...
    source_key: str  # raw column holding the business key
    key: str  # business key column in the dimension
    sk: str  # surrogate key column
    attributes: tuple[tuple[str, str], ...]  # (dimension column, raw column)
    key_type: str
    long_texts: tuple[str, ...] = ()  # attributes that decide between equal dates last

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key] + [a for a, _ in self.attributes]

    def deciding(self, wanted: Iterable[str] | None = None) -> list[tuple[str, str]]:
        """The attributes in the order that decides between rows of one date, up to the last one in ``wanted``.

        Rows ordered by these alone agree with the full order on every wanted attribute, so
        what comes after need not be read.
        """
        order = sorted(self.attributes, key=lambda attribute: attribute[0] in self.long_texts)
        if wanted is None:
            return order
        wanted = set(wanted)
        return order[:max((i for i, (name, _) in enumerate(order, 1) if name in wanted), default=0)]


CUSTOMER = DimSpec(
    "customer", "dim_customer", "sale_customer_id", "customer_id", "customer_sk",
    (("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
     ("age", "customer_age"), ("email", "customer_email"),
     ("country", "customer_country"), ("postal_code", "customer_postal_code")),
    "bigint",
)
SELLER = DimSpec(
    "seller", "dim_seller", "sale_seller_id", "seller_id", "seller_sk",
    (("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
     ("email", "seller_email"), ("country", "seller_country"),
     ("postal_code", "seller_postal_code")),
    "bigint",
)
PRODUCT = DimSpec(
    "product", "dim_product", "sale_product_id", "product_id", "product_sk",
    (("name", "product_name"), ("category", "product_category"),
     ("weight", "product_weight"), ("color", "product_color"),
     ("size", "product_size"), ("brand", "product_brand"),
     ("material", "product_material"), ("description", "product_description"),
     ("rating", "product_rating"), ("reviews", "product_reviews"),
     ("release_date", "product_release_date"), ("expiry_date", "product_expiry_date"),
     ("unit_price", "product_price")),
    "bigint",
    ("description",),
)
STORE = DimSpec(
    "store", "dim_store", "store_name", "name", "store_sk",
    (("location", "store_location"), ("city", "store_city"), ("state", "store_state"),
     ("country", "store_country"), ("phone", "store_phone"), ("email", "store_email")),
    "string",
)
SUPPLIER = DimSpec(
    "supplier", "dim_supplier", "supplier_name", "name", "supplier_sk",
    (("contact", "supplier_contact"), ("email", "supplier_email"),
     ("phone", "supplier_phone"), ("address", "supplier_address"),
     ("city", "supplier_city"), ("country", "supplier_country")),
    "string",
)

MEMBER_DIMS: list[DimSpec] = [CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER]
DIMS_BY_NAME: dict[str, DimSpec] = {d.name: d for d in MEMBER_DIMS}

DATE_COLUMNS: list[str] = [
    "date_sk", "sale_date", "year", "quarter", "month", "month_name",
    "day_of_month", "day_of_week", "week_of_year", "is_weekend",
]

FACT_COLUMNS: list[str] = [
    "sale_sk", "date_sk", "customer_sk", "seller_sk", "product_sk", "store_sk",
    "supplier_sk", "sale_quantity", "sale_total_price", "transaction_unit_price",
]

STAR_TABLES: list[str] = [d.table for d in MEMBER_DIMS] + ["dim_date", "fact_sales"]

# Descriptive comments fixed by the star's DDL: (table, column or None, text).
STAR_COMMENTS: list[tuple[str, str | None, str]] = [
    ("dim_customer", None, "Справочник: покупатели"),
    ("dim_customer", "customer_id", "Идентификатор клиента из исходной системы"),
    ("dim_seller", None, "Справочник: продавцы"),
    ("dim_product", None, "Справочник: товары"),
    ("dim_store", None, "Справочник: магазины"),
    ("dim_supplier", None, "Справочник: поставщики"),
    ("dim_date", None, "Справочник: календарь дат"),
]
