"""Products bought together, against every pair of every customer."""

import random

import pytest
from sales_helpers import assert_matches_sql, duck, sale, write_tables

from tallyspark.operators import also_bought as module
from tallyspark.operators.also_bought import ALSO_BOUGHT_SQL, also_bought
from tallyspark.plans import jobs


def made_up_baskets(seed, customers=60, products=25):
    """Made-up sales: small baskets, tills that bought nearly everything, one of them a third of all rows, and unusable rows."""
    rng = random.Random(seed)
    rows = [sale(f"S{k}", f"P{rng.randrange(products)}", f"C{rng.randrange(customers)}") for k in range(customers * 4)]
    for till in ("T1", "T2", "T3"):
        rows += [sale(f"{till}-{p}", f"P{p}", till) for p in range(products + 3) if rng.random() < 0.7]
    rows += [sale(f"H{k}", f"P{k % (products + 5)}", "T0") for k in range(len(rows) // 2)]
    return rows + [sale("X1", None, "C1"), sale("X2", "P1", None), sale("X3", "P999", "C1", status="Completed"), sale("X4", "P1 ", "C1")]


@pytest.mark.parametrize("wide", [200, 8, 2, 0])
def test_matches_all_pairs_of_all_customers(spark, scratch, monkeypatch, wide):
    monkeypatch.setattr(module, "WIDE", wide)
    folder = write_tables(spark, scratch, sales=made_up_baskets(wide))
    assert_matches_sql(jobs.also_bought(spark, folder), duck(folder), ALSO_BOUGHT_SQL)


def test_matches_on_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        assert_matches_sql(jobs.also_bought(spark, f"{data_root}/{name}"), duck(f"{data_root}/{name}"), ALSO_BOUGHT_SQL)


def test_one_customer_with_everything_is_not_paired_out(spark, monkeypatch):
    """A till with 3,000 products would make 4.5 million pairs; its products form one class."""
    monkeypatch.setattr(module, "WIDE", 50)
    bought = spark.range(3000).selectExpr("concat('P', lpad(id, 5, '0')) AS product_id", "'T' AS customer_id", "'completed' AS status")
    assert module.product_classes(bought).select("class").distinct().count() == 1
    found = also_bought(bought, 2).where("product_id in ('P00000', 'P00001', 'P02999')").collect()
    assert sorted((r.product_id, r["rank"], r.also_product_id, r.shared_customers, r.share) for r in found) == [
        ("P00000", 1, "P00001", 1, 1.0), ("P00000", 2, "P00002", 1, 1.0), ("P00001", 1, "P00000", 1, 1.0),
        ("P00001", 2, "P00002", 1, 1.0), ("P02999", 1, "P00000", 1, 1.0), ("P02999", 2, "P00001", 1, 1.0)]


def test_tasks_that_count_pairs_grow_with_their_number(spark, monkeypatch):
    """40 customers with 10 products each have 1,800 pairs: at most 100 a task asks for 19 tasks."""
    monkeypatch.setattr(module, "PAIRS", 100)
    bought = spark.range(400).selectExpr("concat('P', id % 50) AS product_id", "concat('C', id div 10) AS customer_id", "'completed' AS status")
    text = also_bought(bought)._jdf.queryExecution().executedPlan().toString()
    assert "19), REPARTITION_BY_NUM" in text


def test_no_sales_and_wrong_n(spark):
    none = spark.createDataFrame([], "product_id string, customer_id string, status string")
    assert also_bought(none).collect() == []
    with pytest.raises(ValueError):
        also_bought(none, 0)
