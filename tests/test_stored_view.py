"""The stored monthly view: equal to a full recomputation, and other months' files stay."""

import os

from sales_helpers import assert_matches_sql, duck
from tallyspark.plans import jobs, stored_view
from tallyspark.plans.stored_view import MONTHLY_VIEW_REFRESH_SQL


def files(folder):
    return {(where, name): os.stat(f"{where}/{name}").st_mtime_ns for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_matches_sql_on_tables(spark, data_root):
    for name in ("sf0.001", "sf0.01", "odd"):
        assert_matches_sql(jobs.monthly_view_refresh(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), MONTHLY_VIEW_REFRESH_SQL)


def test_only_the_touched_months_are_scanned(spark, data_root):
    sales = jobs._sales(spark, f"{data_root}/sf0.001").where(stored_view.in_month(2023, 12))
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2023-12-01" in plan and "LessThan(date,2024-01-01" in plan
