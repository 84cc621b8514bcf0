"""One store for all loads: what they add, when it becomes visible, and who reads it."""

import random

import pytest
from pyspark.sql.types import ArrayType, StringType, StructType
from sales_helpers import assert_matches_sql, duck, rows_of, same_rows, ts, write_tables

from tallyspark import schemas
from tallyspark.operators.catalogue_load import CATALOGUE_LOAD_SQL
from tallyspark.operators.signups import CUSTOMER_SIGNUP_LOAD_SQL
from tallyspark.plans import jobs
from tallyspark.plans.loads import STORE_LOAD_SQL
from tallyspark.sources import store


def counts(spark, folder):
    return {name: store.read_stored(spark, folder, name).count() for name in store.TABLES}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_of_a_load_matches_the_rules(spark, data_root, name):
    assert_matches_sql(jobs.store_load(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), STORE_LOAD_SQL)


def test_a_finished_load_adds_nothing_again(spark, data_root, scratch):
    folder, out = f"{data_root}/sf0.001", scratch + "/store"
    first = jobs.store_load(spark, folder, out, load="monday").collect()
    held = counts(spark, out)
    assert held == {r.table_name: r.rows_after for r in first} and all(r.accepted for r in first)
    assert jobs.store_load(spark, folder, out, load="monday").collect() == first and counts(spark, out) == held
    again = {r.table_name: r for r in jobs.store_load(spark, folder, out, load="tuesday").collect()}
    assert again["product_data"].accepted == again["customer_data"].accepted == 0
    assert again["sales_data"].rows_before == held["sales_data"] and again["sales_data"].accepted > 0


def test_a_stopped_load_is_never_seen(spark, data_root, scratch, monkeypatch):
    """The load stops after it has written all its rows and before its record."""
    folder, out = f"{data_root}/sf0.001", scratch + "/store"
    store.open_store(spark, out, folder)
    before = counts(spark, out)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_record", stop)
        with pytest.raises(RuntimeError):
            jobs.store_load(spark, folder, out, load="monday")
    assert counts(spark, out) == before
    assert store.read_refused(spark, out, "sales_data", StructType().add("line_id", "long")).count() == 0
    report = {r.table_name: r for r in jobs.store_load(spark, folder, out, load="monday").collect()}
    assert counts(spark, out) == {name: before[name] + report[name].accepted for name in before}


def test_batch_loads_stream_loads_and_reports_share_the_tables(spark, data_root, scratch):
    folder, out = f"{data_root}/sf0.001", scratch + "/store"
    loaded = jobs.sales_json_ingest(spark, folder, out)
    streamed = jobs.stream_sales_json_ingest(spark, folder, out)
    assert same_rows(streamed.collect(), loaded.unionByName(loaded).collect())
    customers = jobs.customer_signup_load(spark, folder, out).count()
    assert jobs.table_counts(spark, out).where("table_name = 'customer_data'").first().row_count == (
        jobs._customers(spark, folder).count() + customers)
    together = jobs._sales(spark, folder).unionByName(loaded.drop("line_id")).unionByName(loaded.drop("line_id"))
    from tallyspark.operators import reports
    assert same_rows(jobs.region_summary(spark, out).collect(), reports.region_summary(together).collect())
    refused = store.read_refused(spark, out, "sales_data", StructType().add("line_id", "long").add("reasons", ArrayType(StringType())))
    assert refused.count() == 2 * jobs.sales_json_rejects(spark, folder).count() and refused.where("size(reasons) = 0").isEmpty()


def made_up_additions(seed):
    """Made-up additions: few ids, many equal moments, repeats, missing values, prices that are no number."""
    rng = random.Random(seed)
    rows = [(rng.choice(["P1", "P1 ", "p1", "N1", "N2", "N3", None]), rng.choice(["a", "b", None]), rng.choice(["A", None]),
             rng.choice([1.0, 2.5, float("nan"), None]), rng.choice([1, None]), ts(f"2024-01-0{rng.randint(1, 3)} 06:00:00")) for _ in range(80)]
    return rows + rows[:10]


@pytest.mark.parametrize("seed", [1, 2])
def test_catalogue_load_matches_the_ordered_rule(spark, scratch, seed):
    folder = write_tables(spark, scratch, new_products=(made_up_additions(seed), schemas.NEW_PRODUCTS))
    judged = jobs.catalogue_load(spark, folder, out=scratch + "/store")
    assert_matches_sql(judged, duck(folder), CATALOGUE_LOAD_SQL)
    accepted = judged.where("reason is null").count()
    assert jobs._products(spark, scratch + "/store").count() == jobs._products(spark, folder).count() + accepted
    assert store.read_refused(spark, scratch + "/store", "product_data", schemas.NEW_PRODUCTS).count() == judged.count() - accepted


def test_catalogue_load_on_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        assert_matches_sql(jobs.catalogue_load(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), CATALOGUE_LOAD_SQL)


def test_signups_go_to_the_table_that_the_caller_names(spark, data_root, scratch):
    folder, out = f"{data_root}/odd", scratch + "/store"
    found = jobs.customer_signup_load(spark, folder, out)
    assert_matches_sql(found, duck(folder), CUSTOMER_SIGNUP_LOAD_SQL)
    new = jobs._customers(spark, out).exceptAll(jobs._customers(spark, folder))
    assert sorted(rows_of(new.select("customer_id", "email").collect()), key=str) == sorted(
        rows_of(found.select("customer_id", "email").collect()), key=str)


def test_an_empty_store_has_empty_tables(spark, scratch):
    store.write_record(spark, scratch, [("none", "none", "sales_data", None, 0, 0, 0, 0)])
    assert counts(spark, scratch) == dict.fromkeys(store.TABLES, 0)
