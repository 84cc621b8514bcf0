"""Declared schemas of the stored collections.

Every field is nullable so that audits and rule checks can see bad rows.
Nothing is inferred from the files: a column missing from a file reads as null.
"""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


SALES = _fields(
    ("sale_id", StringType()),
    ("product_id", StringType()),
    ("customer_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("total_amount", DoubleType()),
    ("date", TimestampType()),
    ("region", StringType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("_id", StringType()),
    ("ingested_at", TimestampType()),
)

SALES_COLUMNS = [f.name for f in SALES.fields]

# The seven fields the quality audit reads.
AUDIT_COLUMNS = ["sale_id", "product_id", "customer_id", "quantity", "total_amount", "date", "status"]

PRODUCTS = _fields(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock", IntegerType()),
)

CUSTOMERS = _fields(
    ("customer_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("registration_date", TimestampType()),
    ("total_purchases", IntegerType()),
    ("status", StringType()),
)

SALES_JSON = _fields(
    ("line_id", LongType()),
    ("batch_id", LongType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

NEW_CUSTOMERS = _fields(
    ("customer_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("registration_date", TimestampType()),
    ("received_at", TimestampType()),
)

SIGNUP_COLUMNS = [f.name for f in NEW_CUSTOMERS.fields]

NEW_PRODUCTS = _fields(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("stock", IntegerType()),
    ("received_at", TimestampType()),
)
