"""Invariants over random sales rows (made up by hypothesis for the test)."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark import schemas
from tallyspark.operators import reports
from tallyspark.sources.tables import sales_columns

STATUSES = st.sampled_from(["completed", "Completed", "completed ", "pending", None])
REGIONS = st.sampled_from(["North", "South", " East ", "north", None])
METHODS = st.sampled_from(["cash", "credit_card", "mobile_wallet", None])
AMOUNTS = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                    st.floats(min_value=-500, max_value=5000, allow_nan=False).map(lambda x: round(x, 2)))
DATES = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2022, 1, 1),
                                          max_value=dt.datetime(2024, 12, 31, 23, 59)))

ROW = st.tuples(
    st.sampled_from(["S1", "S2", "S3", "S4", None]), st.sampled_from(["P1", "P2", "P3 ", None]),
    st.sampled_from(["C1", "C2", "C3", None]), st.one_of(st.none(), st.integers(-3, 250)),
    AMOUNTS, AMOUNTS, DATES, REGIONS, METHODS, STATUSES,
    st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.just(dt.datetime(2025, 1, 1)))

PROPERTY_SETTINGS = settings(max_examples=12, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                    HealthCheck.too_slow])


def clean_revenue(rows):
    total = 0.0
    for r in rows:
        amount = r[5]
        if r[9] == "completed" and amount is not None and not math.isnan(amount) and amount > 0:
            total += amount
    return total


@PROPERTY_SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_reports_share_one_revenue(spark, rows):
    sales = sales_columns(spark.createDataFrame(rows, schemas.SALES))
    expected = clean_revenue(rows)
    sums = [
        sum(r.total_revenue or 0 for r in reports.region_summary(sales).collect()),
        sum(r.monthly_revenue or 0 for r in reports.monthly_summary(sales).collect()),
        sum(r.total_revenue or 0 for r in reports.payment_analysis(sales).collect()),
        sum(r.segment_revenue or 0 for r in reports.customer_segments(sales).collect()),
    ]
    assert all(s == pytest.approx(expected, abs=1e-6) for s in sums)
    shares = [r.percentage for r in reports.payment_analysis(sales).collect()]
    if shares:
        assert sum(shares) == pytest.approx(100.0)
