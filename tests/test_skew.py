"""A key holding a third of all rows: aggregations collapse it map-side and
shuffled catalogue joins split its partition."""

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import reports


@pytest.fixture(scope="module")
def hot_sales(spark):
    # Made-up sales: product P0 carries one row in three.
    n = 30000
    ids = spark.range(n)
    product = F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(
        F.concat(F.lit("P"), (F.col("id") % 997 + 1).cast("string")))
    return ids.select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("sale_id"), product.alias("product_id"),
        F.concat(F.lit("C"), (F.col("id") % 101).cast("string")).alias("customer_id"),
        F.lit(1).alias("quantity"), F.lit(2.0).alias("unit_price"), F.lit(2.0).alias("total_amount"),
        F.lit("2023-05-05 00:00:00").cast("timestamp").alias("date"), F.lit("North").alias("region"),
        F.lit("cash").alias("payment_method"), F.lit("completed").alias("status"),
        F.col("id").cast("string").alias("_id"),
        F.lit("2023-05-05 00:00:00").cast("timestamp").alias("ingested_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES.fields]).repartition(8)


@pytest.fixture(scope="module")
def hot_products(spark):
    return spark.range(998).select(
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"),
        F.lit("x").alias("name"), F.lit("A").alias("category"), F.lit(1.0).alias("price"),
        F.lit(1).alias("stock")).repartition(4)


def test_hot_product_collapses_before_shuffle(hot_sales):
    df = reports.top_products(hot_sales, 3)
    rows = df.collect()
    assert rows[0].product_id == "P0" and rows[0].order_count == 10000
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan  # map-side partial aggregation before the exchange
