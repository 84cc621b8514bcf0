"""The monthly view kept as a table, of which new sales rewrite only the months they touch."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_month, utc_year
from ..operators.catalogue import monthly_sales_summary

VIEW = ("region string, total_sales double, total_quantity bigint, avg_sale_amount double, unique_customers_count bigint, "
        "year int, month int")


def in_month(year: int | None, month: int | None) -> Column:
    """Whether `date` lies in a UTC month (None: has no date), as a range that Parquet can skip row groups by."""
    if year is None:
        return F.col("date").isNull()
    first, after = (dt.datetime(y, m, 1, tzinfo=dt.timezone.utc) for y, m in ((year, month), (year + month // 12, month % 12 + 1)))
    return (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(after))


def months_of(sales: DataFrame) -> list[tuple[int | None, int | None]]:
    """The months that some rows touch: one small row for each reaches the driver."""
    return [tuple(r) for r in sales.select(utc_year("date"), utc_month("date")).distinct().collect()]


def write_months(sales: DataFrame, view_dir: str) -> None:
    """Replace the stored months that `sales` has rows of; the files of other months stay as they are."""
    view = monthly_sales_summary(sales).repartition("year", "month")
    (view.write.partitionBy("year", "month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(view_dir))


def refresh_view(sales: DataFrame, new: DataFrame, view_dir: str) -> list[tuple[int | None, int | None]]:
    """Recompute the months that the rows `new` touch, from all rows `sales`; returns these months.

    Doing it again changes nothing, so a refresh that was stopped is simply repeated.
    """
    months = months_of(new)
    if months:
        write_months(sales.where(reduce(lambda a, b: a | b, (in_month(*m) for m in months))), view_dir)
    return months


def read_view(spark: SparkSession, view_dir: str) -> DataFrame:
    return spark.read.schema(VIEW).parquet(view_dir).select(
        "year", "month", "region", "total_sales", "total_quantity", "avg_sale_amount", "unique_customers_count")


# DuckDB statement of the view after a refresh with the rows stored since 2025.
MONTHLY_VIEW_REFRESH_SQL = """
WITH dated AS (SELECT *, CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
                      CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount FROM sales_data),
touched AS (SELECT DISTINCT year, month FROM dated WHERE ingested_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT year, month, region, coalesce(sum(amount), 0.0) AS total_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       avg(amount) AS avg_sale_amount, count(DISTINCT customer_id) AS unique_customers_count,
       EXISTS (SELECT 1 FROM touched t WHERE t.year IS NOT DISTINCT FROM d.year AND t.month IS NOT DISTINCT FROM d.month) AS refreshed
FROM dated d GROUP BY year, month, region
"""
