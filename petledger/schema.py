"""Column lists and types shared by the load, the star and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 columns of a sales export file, in header order.
EXPORT_COLUMNS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

# The same 50 columns grouped by entity: the order of the streamed typed table.
ENTITY_ORDER = (
    ["id"]
    + [c for c in EXPORT_COLUMNS if c.startswith("customer_")]
    + [c for c in EXPORT_COLUMNS if c.startswith("seller_")]
    + ["sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
       "sale_total_price"]
    + [c for c in EXPORT_COLUMNS if c.startswith("store_")]
    + ["product_name", "product_category", "product_price", "product_quantity", "pet_category",
       "product_weight", "product_color", "product_size", "product_brand", "product_material",
       "product_description", "product_rating", "product_reviews", "product_release_date",
       "product_expiry_date"]
    + [c for c in EXPORT_COLUMNS if c.startswith("supplier_")]
)

# Lineage columns carried next to the export columns.
SOURCE_FILE = "source_file"
FILE_MODIFIED_AT = "file_modified_at"
ROW_NUMBER = "source_row_number"

# Target type of every non-text export column; the rest stay strings.
BIGINT_COLUMNS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]
INT_COLUMNS = ["customer_age", "product_quantity", "sale_quantity", "product_reviews"]
MONEY_COLUMNS = ["product_price", "sale_total_price", "product_weight"]
RATING_COLUMNS = ["product_rating"]
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(3, 1)


def export_type(name: str) -> T.DataType:
    """Spark type a typed export column takes."""
    if name in BIGINT_COLUMNS:
        return T.LongType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in MONEY_COLUMNS:
        return MONEY
    if name in RATING_COLUMNS:
        return RATING
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]
STORE_KEY = ["store_name", "store_city", "store_country"]
SUPPLIER_KEY = ["supplier_name", "supplier_city", "supplier_country"]

STAR_TABLES = [
    "fact_sales", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier",
    "dim_date",
]

FACT_COLUMNS = [
    "sale_id", "date_id", "customer_id", "seller_id", "product_id", "store_id",
    "sale_quantity", "sale_total_price", "source_file",
]

# Serving contract of each report: column names and Spark types, in order.
REPORT_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "report_product_sales": [
        ("metric", T.StringType()), ("rank", T.IntegerType()), ("product_id", T.LongType()),
        ("product_name", T.StringType()), ("product_category", T.StringType()),
        ("total_quantity", T.LongType()), ("total_revenue", T.DoubleType()),
        ("avg_rating", T.DoubleType()), ("total_reviews", T.LongType()),
    ],
    "report_customer_sales": [
        ("metric", T.StringType()), ("rank", T.IntegerType()), ("customer_id", T.LongType()),
        ("customer_first_name", T.StringType()), ("customer_last_name", T.StringType()),
        ("customer_email", T.StringType()), ("customer_country", T.StringType()),
        ("orders_count", T.LongType()), ("total_spent", T.DoubleType()),
        ("avg_check", T.DoubleType()), ("customers_count", T.LongType()),
    ],
    "report_time_sales": [
        ("period", T.StringType()), ("sale_year", T.IntegerType()),
        ("sale_month", T.IntegerType()), ("orders_count", T.LongType()),
        ("total_quantity", T.LongType()), ("total_revenue", T.DoubleType()),
        ("avg_order_value", T.DoubleType()), ("previous_period_revenue", T.DoubleType()),
        ("revenue_delta", T.DoubleType()),
    ],
    "report_store_sales": [
        ("metric", T.StringType()), ("rank", T.IntegerType()), ("store_id", T.LongType()),
        ("store_name", T.StringType()), ("store_city", T.StringType()),
        ("store_country", T.StringType()), ("orders_count", T.LongType()),
        ("total_quantity", T.LongType()), ("total_revenue", T.DoubleType()),
        ("avg_check", T.DoubleType()),
    ],
    "report_supplier_sales": [
        ("metric", T.StringType()), ("rank", T.IntegerType()), ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()), ("supplier_country", T.StringType()),
        ("orders_count", T.LongType()), ("total_quantity", T.LongType()),
        ("total_revenue", T.DoubleType()), ("avg_product_price", T.DoubleType()),
    ],
    "report_product_quality": [
        ("metric", T.StringType()), ("rank", T.IntegerType()), ("product_id", T.LongType()),
        ("product_name", T.StringType()), ("product_category", T.StringType()),
        ("total_quantity", T.LongType()), ("total_revenue", T.DoubleType()),
        ("avg_rating", T.DoubleType()), ("total_reviews", T.LongType()),
        ("rating_sales_correlation", T.DoubleType()),
    ],
}

# Columns of report_time_sales that must never be null when it is served.
TIME_REPORT_REQUIRED = [
    "period", "sale_year", "sale_month", "orders_count", "total_quantity", "total_revenue",
    "avg_order_value",
]
