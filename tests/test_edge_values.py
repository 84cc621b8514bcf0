"""Hand-checked answers on the made-up edge rows."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import quality, reports
from tallyspark.plans import jobs
from tallyspark.sources import tables

from sales_helpers import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge-values")))


@pytest.fixture(scope="module")
def sales(spark, folder):
    return tables.read_sales_export(spark, tables.table_path(folder, "sales_data"))


def test_nan_money_reads_as_null(sales):
    row = sales.where("sale_id = 'S8'").first()
    assert row.total_amount is None and row.unit_price is None


def test_region_summary_scope_and_order(sales):
    rows = reports.region_summary(sales).collect()
    by_region = {r.region: r for r in rows}
    assert by_region["North"].total_orders == 2  # S1, S3; S4 has amount 0, S13 no status
    assert by_region["North"].total_revenue == pytest.approx(6999.99)
    assert by_region["North"].total_quantity == 3
    assert " East " not in by_region and "north" in by_region  # status 'Completed' is not completed
    assert [r.total_revenue for r in rows] == sorted((r.total_revenue for r in rows), reverse=True)


def test_segment_boundaries_are_inclusive(sales):
    seg = {r.customer_id: r.customer_segment for r in reports.customer_value(sales).collect()}
    assert seg["C1"] == "High Value"      # exactly 5000
    assert seg["C2"] == "Medium Value"    # exactly 2000
    assert seg["C3"] == "Low Value"       # 1999.99
    assert None not in seg                # the null-id rows are not clean


def test_payment_percentages_sum_to_100(sales):
    total = sum(r.percentage for r in reports.payment_analysis(sales).collect())
    assert total == pytest.approx(100.0)
    fixed = reports.payment_analysis(sales, denominator=10000).collect()
    assert all(r.percentage == pytest.approx(r.transaction_count / 100.0) for r in fixed)


def test_audit_counts(sales):
    row = quality.data_quality_audit(sales).first()
    assert row.null_records == 5       # null sale_id, product, customer (x2), NaN amount
    assert row.negative_records == 1
    assert row.duplicate_records == 2  # S3 and the copied S12
    assert row.total == row.total_records == 16
    assert row.non_null_sale_ids == 15


def test_preview_is_bounded(spark, folder):
    assert jobs.preview_sales(spark, folder, 3).count() == 3
    assert jobs.preview_sales(spark, folder, 1000).count() == 16


def test_approx_customers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.year, r.month, r.region): r.unique_customers_count
             for r in jobs.monthly_sales_summary(spark, folder).collect()}
    approx = {(r.year, r.month, r.region): r.approx_customers
              for r in jobs.monthly_unique_customers_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_region_customers_sizes_match_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.year, r.month, r.region): r.unique_customers_count
             for r in jobs.monthly_sales_summary(spark, folder).collect()}
    sets = jobs.monthly_region_customers(spark, folder).select(
        "year", "month", "region", F.size("customers").alias("n")).collect()
    assert {(r.year, r.month, r.region): r.n for r in sets} == exact


def test_cursor_job_reads_every_row_once(spark, data_root):
    from tallyspark.plans import jobs
    folder, after, copies, read = f"{data_root}/odd", None, 0, []
    while page := jobs.sales_page_after(spark, folder, after, copies, 400).collect():
        read += page
        after, copies = (page[-1].sale_id, page[-1]._id, page[-1].ingested_at), page[-1].copies_read
    assert len(read) == jobs.read_sales_export(spark, folder).count()
    assert len({(r._id, r.copies_read) for r in read}) == len(read)
