"""Every cursor opens the page that the listing has under its number."""

import pytest
from sales_helpers import assert_matches_sql, duck, write_tables
from tallyspark.operators.page_cursors import SALES_PAGE_CURSORS_SQL, sales_page_cursors
from tallyspark.plans import jobs


def test_matches_sql_on_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        assert_matches_sql(jobs.sales_page_cursors(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), SALES_PAGE_CURSORS_SQL)


def test_no_sales_and_wrong_limit(spark, scratch):
    sales = jobs._sales(spark, write_tables(spark, scratch)).limit(0)
    assert sales_page_cursors(sales, None).collect() == []
    with pytest.raises(ValueError):
        sales_page_cursors(sales, -1)
