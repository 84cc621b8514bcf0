"""Loads of products, customers and sale documents into the store, alone or together.

Each load judges its whole inbox, appends what the store's rules accept, keeps the rest with
its reasons in quarantine and counts both. See `sources.store` for how loads become visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import catalogue_load, signups
from ..session import checkpointed
from ..sources import sale_documents, store

LOAD_REPORT = "table_name string, rows_before bigint, received bigint, accepted bigint, rejected bigint, rows_after bigint"


def judge_products(spark: SparkSession, folder: str, incoming: DataFrame) -> DataFrame:
    """Every addition with its reason, against the products of the store in `folder`."""
    return checkpointed(catalogue_load.resolve_additions(store.read_stored(spark, folder, "product_data"), incoming))


def judge_customers(spark: SparkSession, folder: str, incoming: DataFrame) -> DataFrame:
    """Every sign-up with `accepted` and its reason, against the customers of the store in `folder`."""
    return checkpointed(signups.resolve_signups(store.read_stored(spark, folder, "customer_data"), incoming))


def judge_sales(lines: DataFrame) -> DataFrame:
    """Every incoming line with its typed fields and reasons; accepted lines no longer carry their text."""
    checked = sale_documents.check_documents(lines)
    return checkpointed(checked.withColumn("body", F.when(F.size("reasons") > 0, F.col("body"))))


def product_parts(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return judged.where("reason is null").select(*schemas.PRODUCTS.names), judged.where("reason is not null")


def customer_parts(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New customers start as active ones without purchases."""
    accepted = signups.accepted_signups(judged).withColumns({"total_purchases": F.lit(0), "status": F.lit("active")})
    return accepted.select(*schemas.CUSTOMERS.names), signups.rejected_signups(judged)


def sale_parts(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored sales keep the line_id that they came with."""
    return sale_documents.accepted_documents(checked), sale_documents.rejected_documents(checked)


def finished(spark: SparkSession, folder: str, load: str) -> list[Row]:
    """The records of a load, if it has been finished."""
    return [r for r in store.records(spark, folder) if r["load"] == load]


def load_all(spark: SparkSession, folder: str, products: DataFrame, customers: DataFrame, lines: DataFrame,
             load: str | None = None) -> DataFrame:
    """Put three inboxes into the store in `folder` as one load; a row for each table tells what it gained.

    All three tables change together when the load ends. Under a `load` name that has been
    finished before, nothing is judged or added and the earlier figures come back.
    """
    load = load or uuid.uuid4().hex
    found = finished(spark, folder, load)
    if not found:
        before = {name: store.read_stored(spark, folder, name).count() for name in store.TABLES}
        store.add_load(spark, folder, {
            "product_data": product_parts(judge_products(spark, folder, products)),
            "customer_data": customer_parts(judge_customers(spark, folder, customers)),
            "sales_data": sale_parts(judge_sales(lines))}, load, before)
        found = finished(spark, folder, load)
    return spark.createDataFrame([(r["table_name"], r["rows_before"], r["received"], r["accepted"], r["rejected"],
                                   store.read_stored(spark, folder, r["table_name"]).count()) for r in found], LOAD_REPORT)


# DuckDB statement of the load report, over the three tables and their inboxes.
STORE_LOAD_SQL = f"""
WITH gains AS (
  SELECT 'product_data' AS table_name, (SELECT count(*) FROM product_data) AS rows_before,
         (SELECT count(*) FROM new_products) AS received,
         (SELECT count(*) FROM ({catalogue_load.CATALOGUE_LOAD_SQL}) WHERE reason IS NULL) AS accepted
  UNION ALL
  SELECT 'customer_data', (SELECT count(*) FROM customer_data), (SELECT count(*) FROM new_customers),
         (SELECT count(*) FROM ({signups.CUSTOMER_SIGNUP_LOAD_SQL}))
  UNION ALL
  SELECT 'sales_data', (SELECT count(*) FROM sales_data), (SELECT count(*) FROM sales_json),
         (SELECT count(*) FROM ({sale_documents.SALES_JSON_INGEST_SQL})))
SELECT table_name, rows_before, received, accepted, received - accepted AS rejected, rows_before + accepted AS rows_after
FROM gains
"""
