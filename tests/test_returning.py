"""Customers shared by months, estimated from stored summaries, against exact counts."""

import pytest
from pyspark.sql import functions as F
from sales_helpers import duck, sale, write_tables

from tallyspark.operators import returning
from tallyspark.plans import jobs


def assert_close(found, exact):
    assert len(found) == len(exact) and {r[:2] for r in exact} == {tuple(r)[:2] for r in found}
    expected = {r[:2]: r[2:] for r in exact}
    for r in found:
        shared, everyone = expected[r.first_month, r.second_month]
        assert abs(r.shared_customers - shared) <= 0.05 * everyone and abs(r.all_customers - everyone) <= 0.05 * everyone


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1", "odd"])
def test_every_pair_of_months(spark, data_root, name):
    exact = duck(f"{data_root}/{name}").execute(returning.EXACT_RETURNING_CUSTOMERS_SQL).fetchall()
    assert_close(jobs.returning_customers(spark, f"{data_root}/{name}").collect(), exact)


def test_more_customers_than_a_sketch_holds(spark):
    """Made-up sales: 60,000 customers in January, and the last third of them again in March."""
    months = spark.range(80_000).select(F.concat(F.lit("C"), F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") - 20_000)).alias("customer_id"),
                                        F.when(F.col("id") < 60_000, F.lit("2024-01-05")).otherwise(F.lit("2024-03-05")).cast("timestamp").alias("date"),
                                        (F.col("id") % 3).cast("string").alias("region"))
    found = returning.returning_customers(returning.customer_summaries(months)).collect()
    assert_close(found, [("2024-01", "2024-03", 20_000, 60_000)])


def test_any_choice_of_months_and_regions(spark, scratch):
    rows = [sale("1", customer_id="A", region="North", date="2023-01-02 00:00:00"), sale("2", customer_id="B", region=None, date="2023-02-02 00:00:00"),
            sale("3", customer_id="A", region="South", date="2023-05-02 00:00:00"), sale("4", customer_id="C", region="South", date="2023-05-02 00:00:00"),
            sale("5", customer_id=None), sale("6", date=None)]
    folder = write_tables(spark, scratch, sales=rows)
    jobs.returning_customers(spark, folder, out=scratch + "/kept")
    kept = spark.read.schema(returning.SUMMARY).parquet(scratch + "/kept/customers_by_month")
    spring, winter = F.col("year_month") == "2023-05", F.col("year_month") < "2023-03"
    assert [tuple(r) for r in returning.shared_by(kept, winter, spring).collect()] == [(1, 3)]
    assert [tuple(r) for r in returning.shared_by(kept, F.col("region").isNull(), spring).collect()] == [(0, 3)]
    assert returning.shared_by(kept, winter, F.col("year_month") == "2030-01").collect() == []
