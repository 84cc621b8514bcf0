"""Units of each product that will sell next month, with a back-test over the last months.

Every product has a row for every month, with or without sales. A product's
mean over all earlier months is the base of its forecast. Three corrections are added to
it: how the last half year differs from the mean, how the same month of last year did,
and how long the month is. How far each of them can be trusted is one number for all
products, fitted by least squares to the months before the one that is forecast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_completed, utc_month, utc_year
from ..session import checkpointed

CORRECTIONS = ("recent", "season", "days")
#: Evidence against corrections that the data must outweigh, in product-months.
CAUTION = 20.0
DAYS_A_MONTH = 365.25 / 12


def month_start(month: str) -> Column:
    """The first day of a month that is numbered from the year 0."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))


def with_history(grid: DataFrame, first: int) -> DataFrame:
    """Each product and month with what was known before it: its mean units since month `first`, and the corrections."""
    product = Window.partitionBy("product_id").orderBy("month")
    sold = F.when(F.col("month") >= first, F.col("units"))
    before = {"mean": F.avg(sold).over(product.rowsBetween(Window.unboundedPreceding, -1)),
              "recent": F.avg(sold).over(product.rowsBetween(-6, -1)), "season": F.lag(sold, 12).over(product)}
    mean = F.coalesce("mean", F.lit(0.0))
    length = F.dayofmonth(F.last_day(month_start("month"))) / DAYS_A_MONTH - 1
    return grid.withColumns(before).withColumns({
        "mean": mean, "recent": F.coalesce(F.col("recent") - mean, F.lit(0.0)),
        "season": F.coalesce(F.col("season") - mean, F.lit(0.0)), "days": mean * length})


def trust_by_month(history: DataFrame, first: int, months: list[int]) -> dict[int, list[float]]:
    """For each of `months`, the weight of every correction, fitted to the months before it alone.

    Spark adds up the products of each month; a few numbers for each month reach the driver. Large products vary
    more, so an error counts less the more a product sells.
    """
    weight = 1 / (F.abs("mean") + 1)
    error = F.col("units") - F.col("mean")
    sums = [F.sum(weight * F.col(a) * b).alias(f"{a}{k}") for a in CORRECTIONS for k, b in enumerate([*map(F.col, CORRECTIONS), error])]
    rows = history.where((F.col("month") > first) & (F.col("month") < max(months))).groupBy("month").agg(*sums).collect()
    found = {}
    for month in months:
        earlier = sorted((r for r in rows if r["month"] < month), key=lambda r: r["month"])
        total = np.sum([np.array(r[1:], float).reshape(len(CORRECTIONS), -1) for r in earlier] or [np.zeros((3, 4))], axis=0)
        found[month] = np.linalg.solve(total[:, :-1] + CAUTION * np.eye(len(CORRECTIONS)), total[:, -1]).tolist()
    return found


def demand_forecast(sales: DataFrame, products: DataFrame, tested: int = 3) -> DataFrame:
    """Units of every catalogue product in the last `tested` months and the next one, beside their forecast.

    Counts the quantities of completed sales by UTC month; those without a date or with an
    unknown product belong to no product. The last month is the latest with a completed
    sale; without one there are no rows. Returns product_id, year_month, actual_units (null for the
    next month) and forecast_units (0 or more), which no sale of its own month or a later one changes.
    """
    dated = sales.where(is_completed() & F.col("date").isNotNull()).withColumn("month", utc_year("date") * 12 + utc_month("date") - 1)
    units = checkpointed(dated.groupBy("product_id", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    first, last = units.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return products.select("product_id", F.lit("").alias("year_month"), F.lit(0).cast("long").alias("actual_units"),
                               F.lit(0.0).alias("forecast_units")).limit(0)
    months = list(range(last - tested + 1, last + 2))
    grid = products.select("product_id", F.explode(F.sequence(F.lit(min(first, months[0])), F.lit(last + 1))).alias("month"))
    grid = grid.join(units, ["product_id", "month"], "left").fillna(0, ["units"])
    history = checkpointed(with_history(grid, first))
    trust = trust_by_month(history, first, months)
    forecast = F.lit(None).cast("double")
    for month, weights in trust.items():
        value = F.col("mean")
        for name, weight in zip(CORRECTIONS, weights):
            value = value + F.lit(weight) * F.col(name)
        forecast = F.when(F.col("month") == month, F.greatest(value, F.lit(0.0))).otherwise(forecast)
    return history.where(F.col("month") >= months[0]).select(
        "product_id", F.date_format(month_start("month"), "yyyy-MM").alias("year_month"),
        F.when(F.col("month") <= last, F.col("units")).alias("actual_units"), forecast.alias("forecast_units"))


# DuckDB statement of the rows and actual units, with the plain mean of all earlier months beside them.
DEMAND_BY_MONTH_SQL = """
WITH dated AS (SELECT product_id, quantity, date_trunc('month', date AT TIME ZONE 'UTC') AS month
               FROM sales_data WHERE status = 'completed' AND date IS NOT NULL),
span AS (SELECT min(month) AS first, max(month) AS last FROM dated),
units AS (SELECT product_id, month, coalesce(sum(quantity), 0) AS units FROM dated GROUP BY ALL),
shown AS (SELECT first, last, unnest([last - INTERVAL 2 MONTH, last - INTERVAL 1 MONTH, last, last + INTERVAL 1 MONTH]) AS month FROM span)
SELECT p.product_id, strftime(s.month, '%Y-%m') AS year_month,
       CASE WHEN s.month <= s.last THEN CAST(coalesce((SELECT sum(units) FROM units u WHERE u.product_id = p.product_id AND u.month = s.month), 0) AS BIGINT) END AS actual_units,
       coalesce((SELECT sum(units) FROM units u WHERE u.product_id = p.product_id AND u.month < s.month), 0)
       / greatest(date_diff('month', s.first, s.month), 1) AS mean_units
FROM product_data p CROSS JOIN shown s
"""
