"""Job entry points: each takes a session and the folder holding the
collection exports (`<name>.parquet`), or a store that loads append to, and
returns the job's DataFrame.

Jobs that write (exports, reports, loads, quarantines, streams) put their
output in a new folder under the session's shared folder
(spark.checkpoint.dir) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..operators import also_bought as together
from ..operators import catalogue, demand, endpoints, page_cursors, quality, reports, returning, rules, scopes, signups, versions
from ..sources import sale_documents, sample_data, sinks, store, tables
from ..session import require_shared_folder
from ..streaming import duplicates, ingest, live
from ..streaming import quality as live_quality
from . import batch, dashboard, loads, stored_view, views
from ..sources.tables import table_path


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_stored(spark, folder, "sales_data")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_stored(spark, folder, "product_data")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_stored(spark, folder, "customer_data")


# Reading and scopes

def read_sales_export(spark, folder):
    return _sales(spark, folder)


def read_audit_fields(spark, folder):
    return _sales(spark, folder).select(*schemas.AUDIT_COLUMNS)


def describe_sales(spark, folder):
    return tables.describe_schema(spark, _sales(spark, folder).schema)


def completed_sales(spark, folder):
    return scopes.completed_sales(_sales(spark, folder))


def clean_sales(spark, folder):
    return scopes.clean_sales(_sales(spark, folder))


def sales_year_month(spark, folder):
    return scopes.sales_year_month(_sales(spark, folder))


def preview_sales(spark, folder, n: int = 20):
    if n < 1:
        raise ValueError("n must be at least 1")
    return _sales(spark, folder).limit(n)


# Batch reports

def region_summary(spark, folder):
    return reports.region_summary(_sales(spark, folder))


def top_products(spark, folder, n: int = 10):
    return reports.top_products(_sales(spark, folder), n)


def monthly_summary(spark, folder):
    return reports.monthly_summary(_sales(spark, folder))


def payment_analysis(spark, folder, denominator=None):
    return reports.payment_analysis(_sales(spark, folder), denominator)


def customer_value(spark, folder, high=reports.HIGH_VALUE, medium=reports.MEDIUM_VALUE):
    return reports.customer_value(_sales(spark, folder), high, medium)


def customer_segments(spark, folder, high=reports.HIGH_VALUE, medium=reports.MEDIUM_VALUE):
    return reports.customer_segments(_sales(spark, folder), high, medium)


# Dashboard endpoints

def sales_by_region(spark, folder):
    return endpoints.sales_by_region(_sales(spark, folder))


def monthly_trends(spark, folder):
    return endpoints.monthly_trends(_sales(spark, folder))


def region_share(spark, folder):
    return endpoints.region_share(_sales(spark, folder))


def table_counts(spark, folder):
    return endpoints.table_counts({"sales_data": _sales(spark, folder),
                                   "product_data": _products(spark, folder),
                                   "customer_data": _customers(spark, folder)})


def sales_page(spark, folder, limit=endpoints.DEFAULT_PAGE_SIZE, skip=0):
    return endpoints.sales_page(_sales(spark, folder), limit, skip)


def sales_page_after(spark, folder, after=None, copies=0, limit=None):
    """The listing page after a cursor: (sale_id, _id, ingested_at) of the last row read, and
    how many rows with that key have been read."""
    page = endpoints.sales_page_after(_sales(spark, folder), after, copies, limit)
    return endpoints.with_copies_read(page, after, copies)


def sales_page_cursors(spark, folder, limit=None):
    return page_cursors.sales_page_cursors(_sales(spark, folder), limit)


# Saved views and catalogue joins

def monthly_sales_summary(spark, folder):
    return catalogue.monthly_sales_summary(_sales(spark, folder))


def monthly_unique_customers_approx(spark, folder):
    return catalogue.monthly_unique_customers_approx(_sales(spark, folder))


def monthly_region_customers(spark, folder):
    return catalogue.monthly_region_customers(_sales(spark, folder))


def product_performance(spark, folder):
    return catalogue.product_performance(_sales(spark, folder), _products(spark, folder))


def category_performance(spark, folder):
    return catalogue.category_performance(_sales(spark, folder), _products(spark, folder))


def sales_product_lookup(spark, folder):
    return catalogue.sales_product_lookup(_sales(spark, folder), _products(spark, folder))


def sales_with_product(spark, folder):
    return catalogue.sales_with_product(_sales(spark, folder), _products(spark, folder))


def unsold_products(spark, folder):
    return catalogue.unsold_products(_sales(spark, folder), _products(spark, folder))


def orphan_product_sales(spark, folder):
    return catalogue.orphan_product_sales(_sales(spark, folder), _products(spark, folder))


def monthly_view_refresh(spark, folder, since=None, out=None):
    """The stored monthly view after a refresh with the sales stored from `since` on (2025 in UTC, unless given)."""
    since = since or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = (out or _run_folder(spark, "monthly-view")) + "/monthly_sales_summary"
    sales = _sales(spark, folder)
    is_new = F.col("ingested_at") >= F.lit(since)
    if not sinks.path_exists(spark, out):
        stored_view.write_months(sales.where(~is_new), out)
    months = stored_view.refresh_view(sales, sales.where(is_new), out)
    touched = [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months]
    return stored_view.read_view(spark, out).withColumn("refreshed", reduce(lambda a, b: a | b, touched, F.lit(False)))


def returning_customers(spark, folder, out=None):
    """Customers shared by every two months, from the summaries that this job stores."""
    out = (out or _run_folder(spark, "customer-summaries")) + "/customers_by_month"
    sinks.write_parquet(returning.customer_summaries(_sales(spark, folder)), out)
    return returning.returning_customers(spark.read.schema(returning.SUMMARY).parquet(out))


def also_bought(spark, folder, n: int = 5):
    return together.also_bought(_sales(spark, folder), n)


def demand_forecast(spark, folder, tested: int = 3):
    return demand.demand_forecast(_sales(spark, folder), _products(spark, folder), tested)


# Data quality

def dq_null_records(spark, folder):
    return quality.dq_null_records(_sales(spark, folder))


def dq_negative_records(spark, folder):
    return quality.dq_negative_records(_sales(spark, folder))


def dq_duplicate_keys(spark, folder, key="sale_id"):
    return quality.dq_duplicate_keys(_sales(spark, folder), key)


def dq_record_counts(spark, folder):
    return quality.dq_record_counts(_sales(spark, folder))


def dq_quantity_stats(spark, folder):
    return quality.dq_quantity_stats(_sales(spark, folder))


def dq_amount_stats(spark, folder):
    return quality.dq_amount_stats(_sales(spark, folder))


def dq_quality_report(spark, folder, out=None):
    out = out or _run_folder(spark, "quality-report")
    return batch.store_quality_report(_sales(spark, folder), out + "/data_quality_report")


def null_field_sales(spark, folder):
    return quality.null_field_sales(_sales(spark, folder))


def negative_sales(spark, folder):
    return quality.negative_sales(_sales(spark, folder))


def duplicate_sale_ids(spark, folder):
    return quality.duplicate_sale_ids(_sales(spark, folder))


def late_arriving_sales(spark, folder, min_days: float = 1.0):
    return quality.late_arriving_sales(_sales(spark, folder), min_days)


def label_variants(spark, folder):
    return quality.label_variants(_sales(spark, folder))


# Document rules and versions

def validate_sales_rows(spark, folder):
    return rules.validate_sales_rows(_sales(spark, folder))


def sales_rule_violations(spark, folder, out=None):
    """Rule violations, written to a quarantine folder and read back."""
    out = out or _run_folder(spark, "rule-quarantine")
    return batch.quarantine_rule_violations(spark, _sales(spark, folder), out + "/quarantine")


def sales_latest_by_id(spark, folder):
    return versions.sales_latest_by_id(_sales(spark, folder))


def distinct_sale_documents(spark, folder):
    return versions.distinct_sale_documents(_sales(spark, folder))


# Jobs that write. Each run gets fresh folders under the shared folder, unless
# the caller names the folder `out` to write in.

def _run_folder(spark, label):
    return sinks.new_folder(require_shared_folder(spark) + "/runs", label)


def data_quality_audit(spark, folder, out=None):
    out = out or _run_folder(spark, "audit")
    return batch.run_quality_audit(_sales(spark, folder), out + "/data_quality_report")


def sales_report_batch(spark, folder, out=None):
    out = out or _run_folder(spark, "reports")
    return batch.sales_report_batch(spark, _sales(spark, folder), out)


def export_sales_listing(spark, folder, out=None):
    out = out or _run_folder(spark, "listing")
    return batch.export_sales_listing(spark, _sales(spark, folder), out + "/sales_listing")


def export_sales_by_region_json(spark, folder, out=None):
    out = out or _run_folder(spark, "region-json")
    return batch.export_sales_by_region_json(spark, _sales(spark, folder), out + "/sales_by_region")


def _lines(spark, folder):
    return tables.read_sales_json(spark, table_path(folder, "sales_json"))


def _store(spark, folder, label, out):
    """The store to load into: the one in `out`, else a new one over the exports."""
    out = out or _run_folder(spark, label)
    store.open_store(spark, out, folder)
    return out


def store_load(spark, folder, out=None, load=None):
    """The waiting products, customers and sale lines of `folder` put into the store `out` as one load."""
    return loads.load_all(spark, _store(spark, folder, "store", out), tables.read_new_products(spark, table_path(folder, "new_products")),
                          _new_customers(spark, folder), _lines(spark, folder), load)


def catalogue_load(spark, folder, out=None):
    out = _store(spark, folder, "catalogue-load", out)
    judged = loads.judge_products(spark, out, tables.read_new_products(spark, table_path(folder, "new_products")))
    store.add_load(spark, out, {"product_data": loads.product_parts(judged)})
    return judged


def _load_sales(spark, folder, label, out):
    checked = loads.judge_sales(_lines(spark, folder))
    store.add_load(spark, _store(spark, folder, label, out), {"sales_data": loads.sale_parts(checked)})
    return checked


def sales_json_ingest(spark, folder, out=None):
    return sale_documents.accepted_documents(_load_sales(spark, folder, "sales-load", out))


def sales_json_rejects(spark, folder, out=None):
    out = out or _run_folder(spark, "sales-rejects")
    return batch.quarantine_rejected_lines(_lines(spark, folder), out + "/quarantine")


def sales_json_batch_summary(spark, folder):
    return sale_documents.batch_summary(sale_documents.check_documents(_lines(spark, folder)))


def append_sales_by_month(spark, folder, out=None):
    return batch.rows_written_by_month(_load_sales(spark, folder, "sales-append", out))


def _new_customers(spark, folder):
    return tables.read_new_customers(spark, table_path(folder, "new_customers"))


def customer_signup_load(spark, folder, out=None):
    out = _store(spark, folder, "signup-load", out)
    judged = loads.judge_customers(spark, out, _new_customers(spark, folder))
    store.add_load(spark, out, {"customer_data": loads.customer_parts(judged)})
    return signups.accepted_signups(judged)


def customer_signup_rejects(spark, folder):
    return signups.rejected_signups(signups.resolve_signups(_customers(spark, folder), _new_customers(spark, folder)))


# Live figures. The registered runs drain the files present now
# (availableNow) and return the last published table.

_DRAIN = {"availableNow": True}


def _live(spark, folder, label, start, out):
    out = out or _run_folder(spark, label)
    stream = live.sales_file_stream(spark, f"{folder}/sales_data*.parquet")
    query = start(stream, out + "/published", out + "/checkpoint", _DRAIN)
    query.awaitTermination()
    return live.read_published(spark, out + "/published")


def live_sales_by_region(spark, folder, out=None):
    return _live(spark, folder, "live-region", live.live_sales_by_region, out)


def live_monthly_trends(spark, folder, out=None):
    return _live(spark, folder, "live-months", live.live_monthly_trends, out)


def live_region_share(spark, folder, out=None):
    return _live(spark, folder, "live-share", live.live_region_share, out)


def live_monthly_sales_summary(spark, folder, out=None):
    return _live(spark, folder, "live-monthly-view", live.live_monthly_sales_summary, out)


def live_data_quality(spark, folder, out=None):
    return _live(spark, folder, "live-quality", live_quality.live_data_quality, out)


def live_duplicate_alerts(spark, folder, out=None):
    """Sale ids that occur on a second row, each reported once; the run drains the files present now."""
    out = out or _run_folder(spark, "duplicate-alerts")
    stream = live.sales_file_stream(spark, f"{folder}/sales_data*.parquet")
    duplicates.live_duplicate_alerts(stream, out + "/alerts", out + "/checkpoint", _DRAIN).awaitTermination()
    return duplicates.read_alerts(spark, out + "/alerts")


def stream_sales_json_ingest(spark, folder, out=None):
    out = _store(spark, folder, "stream-load", out)
    lines = ingest.sale_line_stream(spark, f"{folder}/sales_json*.parquet")
    ingest.stream_sale_documents(lines, out, out + "/checkpoint", _DRAIN).awaitTermination()
    loaded = store.read_stored(spark, out, "sales_data", StructType().add("line_id", "long"))
    return loaded.where("line_id is not null").select("line_id", *schemas.SALES_COLUMNS)


def register_analysis_views(spark, folder):
    return views.register_analysis_views(spark, table_path(folder, "sales_data"),
                                         table_path(folder, "product_data"))


def dashboard_refresh(spark, folder, out=None):
    out = out or _run_folder(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, _sales(spark, folder), _products(spark, folder),
                                       _customers(spark, folder), out)


def generate_sales(spark, folder, seed: int = 0, profile: str = "varied"):
    """As many seeded sample sales as the sales export holds, drawn over the
    exported catalogue and customers."""
    n = _sales(spark, folder).count()
    return sample_data.generate_sales(spark, n, _products(spark, folder), _customers(spark, folder),
                                      seed, profile)
