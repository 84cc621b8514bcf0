"""The nightly sales reports over clean rows.

Each report is one grouped aggregation: Spark computes partial aggregates
before the shuffle, so a hot group (one region or product holding a large
share of the rows) costs one partial row per input partition, never a task
holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_year_month
from ..sources.tables import with_sales
from .scopes import clean_sales

HIGH_VALUE = 5000.0
MEDIUM_VALUE = 2000.0


# Per-key partial figures every report is finished from. Unused ones are
# pruned by Catalyst when a single report is computed.
PARTIAL_FIGURES = ("orders", "amount_sum", "amount_n", "amount_max", "quantity_sum",
                   "price_sum", "price_n", "price_min", "price_max")


def _partial_aggregates():
    return [F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("amount_sum"),
            F.count("total_amount").alias("amount_n"),
            F.max("total_amount").alias("amount_max"),
            F.sum("quantity").alias("quantity_sum"),
            F.sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("price_n"),
            F.min("unit_price").alias("price_min"),
            F.max("unit_price").alias("price_max")]


def report_keys(clean: DataFrame) -> DataFrame:
    """Clean rows with the report keys, year_month included."""
    return clean.withColumn("year_month", utc_year_month("date"))


def partials_by(clean: DataFrame, key: str) -> DataFrame:
    """Partial figures of clean rows per value of one report key."""
    return report_keys(clean).groupBy(key).agg(*_partial_aggregates())


def partials_by_each(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Partial figures per value of each key, from one scan and one shuffle.

    A GROUPING SETS aggregation: rows are expanded once per key before the
    map-side partial aggregation, so the shuffle carries only distinct
    (key, value) partials. Column `grouped_by` names the key of each row.
    """
    rows = report_keys(clean).select(*keys, "total_amount", "quantity", "unit_price")
    parts = rows.groupingSets([[k] for k in keys], *keys).agg(
        *_partial_aggregates(), *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    which = F.lit(None).cast("string")
    for k in keys:
        which = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(which)
    return parts.select(*keys, which.alias("grouped_by"), *PARTIAL_FIGURES)


def _mean(total: str, n: str):
    return F.try_divide(F.col(total), F.col(n))


def finish_region_summary(parts: DataFrame) -> DataFrame:
    return (parts.select("region", F.col("orders").alias("total_orders"),
                         F.col("amount_sum").alias("total_revenue"),
                         _mean("amount_sum", "amount_n").alias("avg_order_value"),
                         F.col("quantity_sum").alias("total_quantity"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("region")))


def finish_top_products(parts: DataFrame, n: int) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    per_product = parts.select(
        "product_id", F.col("orders").alias("order_count"),
        F.col("quantity_sum").alias("total_quantity_sold"),
        F.col("amount_sum").alias("total_revenue"),
        _mean("price_sum", "price_n").alias("avg_unit_price"),
        F.col("price_min").alias("min_price"), F.col("price_max").alias("max_price"))
    # orderBy + limit plans as TakeOrderedAndProject: each task keeps n rows.
    return per_product.orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_id")).limit(n)


def finish_monthly_summary(parts: DataFrame) -> DataFrame:
    return (parts.select("year_month", F.col("orders").alias("monthly_orders"),
                         F.col("amount_sum").alias("monthly_revenue"),
                         _mean("amount_sum", "amount_n").alias("avg_monthly_order"),
                         F.col("quantity_sum").alias("monthly_quantity"))
            .orderBy(F.asc_nulls_first("year_month")))


def finish_payment_analysis(parts: DataFrame, denominator: float | None = None) -> DataFrame:
    per_method = parts.select("payment_method", F.col("orders").alias("transaction_count"),
                              F.col("amount_sum").alias("total_revenue"),
                              _mean("amount_sum", "amount_n").alias("avg_transaction_amount"))
    if denominator is None:
        # A window over the already aggregated rows: one row per method.
        whole = F.sum("transaction_count").over(Window.partitionBy())
    else:
        whole = F.lit(float(denominator))
    return per_method.withColumn(
        "percentage", F.try_divide(F.col("transaction_count") * F.lit(100.0), whole.cast("double")))


def _segment(total_spent, high: float, medium: float):
    return (F.when(total_spent >= F.lit(high), F.lit("High Value"))
            .when(total_spent >= F.lit(medium), F.lit("Medium Value"))
            .otherwise(F.lit("Low Value")))


def finish_customer_value(parts: DataFrame, high: float, medium: float) -> DataFrame:
    return parts.select(
        "customer_id", F.col("orders").alias("order_frequency"),
        F.col("amount_sum").alias("total_spent"),
        _mean("amount_sum", "amount_n").alias("avg_order_value"),
        F.col("amount_max").alias("max_order_value"),
        _segment(F.col("amount_sum"), high, medium).alias("customer_segment"))


def finish_customer_segments(parts: DataFrame, high: float, medium: float) -> DataFrame:
    return (finish_customer_value(parts, high, medium)
            .groupBy(F.col("customer_segment").alias("segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.avg("total_spent").alias("avg_customer_value"),
                 F.sum("total_spent").alias("segment_revenue")))


def region_summary(sales: DataFrame) -> DataFrame:
    """Orders, revenue, average order and units per sale region, highest revenue first."""
    return finish_region_summary(partials_by(clean_sales(sales), "region"))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest clean revenue, with units and unit-price range."""
    return finish_top_products(partials_by(clean_sales(sales), "product_id"), n)


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Clean orders, revenue, average order and units per 'yyyy-MM' month, oldest first."""
    return finish_monthly_summary(partials_by(clean_sales(sales), "year_month"))


def payment_analysis(sales: DataFrame, denominator: float | None = None) -> DataFrame:
    """Clean transactions, revenue, average amount and transaction share per payment method.

    The share is 100 * transactions / denominator; by default the denominator
    is the number of clean rows, so the shares sum to 100.
    """
    return finish_payment_analysis(partials_by(clean_sales(sales), "payment_method"), denominator)


def customer_value(sales: DataFrame, high: float = HIGH_VALUE,
                   medium: float = MEDIUM_VALUE) -> DataFrame:
    """Per customer: clean order count, spend, average and largest order, value segment."""
    return finish_customer_value(partials_by(clean_sales(sales), "customer_id"), high, medium)


def customer_segments(sales: DataFrame, high: float = HIGH_VALUE,
                      medium: float = MEDIUM_VALUE) -> DataFrame:
    """Customer count, average customer value and revenue per value segment."""
    return finish_customer_segments(partials_by(clean_sales(sales), "customer_id"), high, medium)


# DuckDB statements of the reports, over the sales export registered as `sales_data`.
_CLEAN = "status = 'completed' AND total_amount > 0"

REGION_SUMMARY_SQL = with_sales(f"""
SELECT region, count(*) AS total_orders, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales WHERE {_CLEAN}
GROUP BY region
ORDER BY total_revenue DESC, region ASC NULLS FIRST
""")

TOP_PRODUCTS_SQL = with_sales(f"""
SELECT product_id, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       sum(total_amount) AS total_revenue, avg(unit_price) AS avg_unit_price,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM sales WHERE {_CLEAN}
GROUP BY product_id
ORDER BY total_revenue DESC, product_id ASC NULLS FIRST
LIMIT 10
""")

MONTHLY_SUMMARY_SQL = with_sales(f"""
SELECT strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS monthly_orders,
       sum(total_amount) AS monthly_revenue, avg(total_amount) AS avg_monthly_order,
       CAST(sum(quantity) AS BIGINT) AS monthly_quantity
FROM sales WHERE {_CLEAN}
GROUP BY 1
ORDER BY year_month ASC NULLS FIRST
""")

PAYMENT_ANALYSIS_SQL = with_sales(f"""
SELECT payment_method, transaction_count, total_revenue, avg_transaction_amount,
       100.0 * transaction_count / sum(transaction_count) OVER () AS percentage
FROM (SELECT payment_method, count(*) AS transaction_count, sum(total_amount) AS total_revenue,
             avg(total_amount) AS avg_transaction_amount
      FROM sales WHERE {_CLEAN} GROUP BY payment_method)
""")

CUSTOMER_VALUE_SQL = with_sales(f"""
SELECT customer_id, count(*) AS order_frequency, sum(total_amount) AS total_spent,
       avg(total_amount) AS avg_order_value, max(total_amount) AS max_order_value,
       CASE WHEN sum(total_amount) >= 5000 THEN 'High Value'
            WHEN sum(total_amount) >= 2000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM sales WHERE {_CLEAN}
GROUP BY customer_id
""")

CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS ({CUSTOMER_VALUE_SQL})
SELECT customer_segment AS segment, count(*) AS customer_count,
       avg(total_spent) AS avg_customer_value, sum(total_spent) AS segment_revenue
FROM customers GROUP BY customer_segment
"""
