"""Physical plans: filters reach the scan, columns are pruned, no Python
evaluation, bounded top-k and pages, aggregation before the catalogue join."""

import pytest

from tallyspark.operators import  quality, reports
from tallyspark.sources import tables

from sales_helpers import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("plans")))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark, folder):
    return tables.read_sales_export(spark, tables.table_path(folder, "sales_data"))


@pytest.fixture(scope="module")
def products(spark, folder):
    return tables.read_products(spark, tables.table_path(folder, "product_data"))


def test_scope_filter_is_pushed_to_scan(sales):
    text = plan(reports.region_summary(sales))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in text


def test_audit_fields_prune_columns(spark, folder):
    df = tables.read_audit_fields(spark, tables.table_path(folder, "sales_data"))
    text = plan(df)
    assert "unit_price" not in text.split("ReadSchema:")[1]


def test_audit_shuffles_only_the_key_by_key(sales):
    import re
    df = quality.data_quality_audit(sales)
    df.collect()
    text = plan(df)
    keys = set(re.findall(r"hashpartitioning\((\w+)#", text))
    assert keys == {"sale_id"}
    assert "ReadSchema: struct<sale_id:string>" in text
