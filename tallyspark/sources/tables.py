"""Readers for the stored collections.

Each reader applies the declared schema (no inference), so a column absent
from the files reads as null and Parquet scans prune columns and push filters
down. Money columns have NaN turned into null on the way in, because NaN
compares greater than every number in Spark and poisons sums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import nan_to_null


def table_path(folder: str, name: str) -> str:
    """Location of collection `name` exported as `<name>.parquet` under `folder`."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan a collection export with its declared schema."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_sales_export(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """The sales collection, twelve declared columns, NaN money as null."""
    return sales_columns(read_table(spark, path, schemas.SALES, fmt, options))


def sales_columns(raw: DataFrame) -> DataFrame:
    """The declared sales columns in order, NaN money as null (batch or stream)."""
    return raw.select(
        *[nan_to_null(c).alias(c) if c in ("unit_price", "total_amount") else F.col(c)
          for c in schemas.SALES_COLUMNS])


def read_audit_fields(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Only the seven fields the quality audit uses; the scan reads no others."""
    return read_sales_export(spark, path, fmt, options).select(*schemas.AUDIT_COLUMNS)


def read_products(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    raw = read_table(spark, path, schemas.PRODUCTS, fmt, options)
    return raw.withColumn("price", nan_to_null("price"))


def read_customers(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    return read_table(spark, path, schemas.CUSTOMERS, fmt, options)


def read_sales_json(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Incoming sale lines: line_id, batch_id, received_at and the raw body text."""
    return read_table(spark, path, schemas.SALES_JSON, fmt, options)


def read_new_customers(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    return read_table(spark, path, schemas.NEW_CUSTOMERS, fmt, options)


def read_new_products(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    return read_table(spark, path, schemas.NEW_PRODUCTS, fmt, options)


def describe_schema(spark: SparkSession, schema=schemas.SALES) -> DataFrame:
    """One row per declared column: position, name, Spark type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


# DuckDB statement of the sales read, over a view `sales_data` of the export:
# declared columns in order, NaN money as NULL. The other SQL statements in
# this package start from it.
SALES_ROWS_SQL = """
SELECT sale_id, product_id, customer_id, quantity,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
       date, region, payment_method, status, _id, ingested_at
FROM sales_data
"""

# DuckDB statement of the product read: NaN prices as NULL.
PRODUCT_ROWS_SQL = """
SELECT product_id, name, category,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, stock
FROM product_data
"""


def with_sales(body: str) -> str:
    """A DuckDB statement whose CTE `sales` holds the sales read."""
    return f"WITH sales AS ({SALES_ROWS_SQL})\n{body}"


READ_SALES_EXPORT_SQL = with_sales("SELECT * FROM sales")

READ_AUDIT_FIELDS_SQL = with_sales(
    "SELECT sale_id, product_id, customer_id, quantity, total_amount, date, status FROM sales")

DESCRIBE_SALES_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, nullable
FROM (VALUES (1, 'sale_id', 'string', true), (2, 'product_id', 'string', true),
             (3, 'customer_id', 'string', true), (4, 'quantity', 'int', true),
             (5, 'unit_price', 'double', true), (6, 'total_amount', 'double', true),
             (7, 'date', 'timestamp', true), (8, 'region', 'string', true),
             (9, 'payment_method', 'string', true), (10, 'status', 'string', true),
             (11, '_id', 'string', true), (12, 'ingested_at', 'timestamp', true))
     AS t(position, column_name, data_type, nullable)
"""
