"""Customers that two periods share, estimated from small stored summaries.

A summary is a theta sketch of the distinct customers of one month and region. Sketches merge
and intersect, so any two choices of months and regions are compared without reading sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_year_month

#: Each sketch keeps up to 2**14 hashes: exact up to there, then within 0.8 % of all customers in two cases of three.
SKETCH_BITS = 14
SUMMARY = "year_month string, region string, customers binary"


def customer_summaries(sales: DataFrame) -> DataFrame:
    """(year_month, region, customers): a sketch for each UTC month and region as stored, null being one region."""
    return (sales.where("date is not null and customer_id is not null")
            .groupBy(utc_year_month("date").alias("year_month"), "region")
            .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def _estimates(first: Column, second: Column) -> list[Column]:
    return [F.theta_sketch_estimate(F.theta_intersection(first, second)).alias("shared_customers"),
            F.theta_sketch_estimate(F.theta_union(first, second, SKETCH_BITS)).alias("all_customers")]


def shared_by(summaries: DataFrame, first: Column, second: Column) -> DataFrame:
    """One row: the customers that are in both of two choices of summaries, and those in at least one.

    `first` and `second` are conditions on year_month and region, such as a quarter in the North. A choice
    without customers gives no row.
    """
    one, other = (F.theta_union_agg(F.when(chosen, F.col("customers")), SKETCH_BITS) for chosen in (first, second))
    whole = summaries.where(first | second).agg(
        F.count_if(first).alias("n"), F.count_if(second).alias("m"), one.alias("one"), other.alias("other"))
    return whole.where("n > 0 and m > 0").select(*_estimates(F.col("one"), F.col("other")))


def returning_customers(summaries: DataFrame) -> DataFrame:
    """For every two months with customers: first_month, second_month, shared_customers and all_customers.

    The summaries of a month are merged first. There are as many rows as pairs of calendar
    months, however many sales there are.
    """
    months = summaries.groupBy("year_month").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    first, second = (months.select(F.col("year_month").alias(f"{k}_month"), F.col("customers").alias(k)) for k in ("first", "second"))
    return first.join(second, F.col("first_month") < F.col("second_month")).select(
        "first_month", "second_month", *_estimates(F.col("first"), F.col("second")))


# DuckDB statement of the exact counts that the estimates stand for.
EXACT_RETURNING_CUSTOMERS_SQL = """
WITH seen AS (SELECT DISTINCT strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS month, customer_id
              FROM sales_data WHERE date IS NOT NULL AND customer_id IS NOT NULL),
sizes AS (SELECT month, count(*) AS n FROM seen GROUP BY month),
shared AS (SELECT a.month AS first_month, b.month AS second_month, count(*) AS n
           FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.month < b.month GROUP BY ALL)
SELECT a.month, b.month, coalesce(s.n, 0), a.n + b.n - coalesce(s.n, 0)
FROM sizes a JOIN sizes b ON a.month < b.month
LEFT JOIN shared s ON s.first_month = a.month AND s.second_month = b.month
"""
