"""Demand forecasts: rows and units against DuckDB, errors against the plain mean, and no look ahead."""

import math

import pytest
from sales_helpers import duck, sale, write_tables

from tallyspark.operators.demand import DEMAND_BY_MONTH_SQL, demand_forecast
from tallyspark.plans import jobs


def compared(spark, folder):
    """{(product, month): (forecast, actual, mean)}, after checking that the rows and units are right."""
    expected = {(p, m): (a, mean) for p, m, a, mean in duck(folder).execute(DEMAND_BY_MONTH_SQL).fetchall()}
    rows = jobs.demand_forecast(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.product_id, r.year_month): r.actual_units for r in rows} == {k: a for k, (a, _) in expected.items()}
    assert all(math.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in rows)
    return {(r.product_id, r.year_month): (r.forecast_units, *expected[r.product_id, r.year_month]) for r in rows}


def error(rows, k):
    tested = [(r[k] - r[1]) ** 2 for r in rows.values() if r[1] is not None]
    return math.sqrt(sum(tested) / len(tested))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_as_good_as_the_mean_on_tables(spark, data_root, name):
    rows = compared(spark, f"{data_root}/{name}")
    assert error(rows, 0) <= 1.1 * error(rows, 2)


def seasonal_sales():
    """Made-up sales: products that sell more each December, one that has grown, one that is never sold."""
    rows = []
    for year in (2021, 2022, 2023):
        for month in range(1, 13):
            for p in range(12):
                units = 40 + 3 * p + (60 if month == 12 else 0) + (5 * (year - 2021) * 12 if p == 0 else 0)
                rows.append(sale(f"S{year}{month}{p}", f"P{p}", "C1", units, date=f"{year}-{month:02}-0{p % 9 + 1} 10:00:00"))
    return rows


def test_seasons_are_learned(spark, scratch):
    products = [(f"P{p}", None, None, None, None) for p in range(13)]
    rows = compared(spark, write_tables(spark, scratch, sales=seasonal_sales(), products=products))
    assert error(rows, 0) < 0.8 * error(rows, 2)
    assert rows["P12", "2024-01"] == (0.0, None, 0.0)


def test_later_sales_never_change_a_forecast(spark, data_root):
    sales, products = jobs._sales(spark, f"{data_root}/sf0.01"), jobs._products(spark, f"{data_root}/sf0.01")
    whole = {(r.product_id, r.year_month): r.forecast_units for r in demand_forecast(sales, products).collect()}
    cut = sales.where("date < timestamp'2024-12-01 00:00:00'")
    earlier = {(r.product_id, r.year_month): r.forecast_units for r in demand_forecast(cut, products).collect()}
    both = whole.keys() & earlier.keys()
    assert len({m for _, m in both}) == 3
    assert all(math.isclose(whole[k], earlier[k], rel_tol=1e-9, abs_tol=1e-9) for k in both)


def test_one_month_and_no_sales(spark, scratch):
    folder = write_tables(spark, scratch, sales=[sale(date="2023-01-15 10:00:00"), sale(date=None), sale(product_id=None)])
    rows = compared(spark, folder)
    assert {m for _, m in rows} == {"2022-11", "2022-12", "2023-01", "2023-02"}
    none = jobs._sales(spark, folder).where("status = 'none'")
    assert demand_forecast(none, jobs._products(spark, folder)).collect() == []
