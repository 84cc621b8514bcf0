"""Each query equals its DuckDB statement over the same files: made-up edge
rows, and the small table set with nulls, repeats and repeated keys."""

import os

import pytest
from tallyspark.plans import jobs

from sales_helpers import assert_matches_sql, duck, write_tables

ORDERED = {"region_summary", "top_products", "monthly_summary", "sales_by_region", "monthly_trends",
           "sales_page", "monthly_sales_summary", "product_performance", "category_performance",
           "duplicate_sale_ids", "label_variants"}


@pytest.fixture(scope="module")
def edge_folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


JSON_CASES = [
    ("sales_json_rejects", "SALES_JSON_REJECTS_SQL"),
    ("sales_json_ingest", "SALES_JSON_INGEST_SQL"),
    ("sales_json_batch_summary", "SALES_JSON_BATCH_SUMMARY_SQL"),
    ("append_sales_by_month", "APPEND_SALES_BY_MONTH_SQL"),
]


@pytest.mark.parametrize("name,const", JSON_CASES, ids=[c[0] for c in JSON_CASES])
def test_json_load_equals_sql_on_odd_tables(spark, data_root, name, const):
    from tallyspark.sources import sale_documents
    folder = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, duck(folder), getattr(sale_documents, const),
                       ordered=name == "sales_json_batch_summary")
