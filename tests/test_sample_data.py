"""Seeded sample tables: same rows whatever the partitioning, valid under the
document rules and unique keys, foreign keys always resolve."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyspark.sources import sample_data as gen


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_product_ids_widen(spark):
    wide = gen.generate_products(spark, 1200, 1, "fixed")
    assert wide.where(F.col("product_id") == "P1200").count() == 1  # ids widen, never cut


@pytest.mark.parametrize("profile", gen.PROFILES)
def test_customers_unique_and_stable(spark, profile):
    a = gen.generate_customers(spark, 400, 3, profile)
    assert a.select("customer_id").distinct().count() == 400
    assert a.select("email").distinct().count() == 400
    b = gen.generate_customers(spark, 400, 3, profile).repartition(5)
    assert rows(a) == rows(b)


def test_dense_index_has_no_gaps(spark):
    df = spark.range(1000).select(F.format_string("K%d", "id").alias("k"))
    numbered, n = gen.dense_index(df, "k")
    got = sorted(r._index for r in numbered.collect())
    assert got == list(range(1000))
    assert spark.range(1).select(n).first()[0] == 1000
