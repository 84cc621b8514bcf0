"""Products bought together: for each product, those that most of its buyers bought.

Counting every pair of products of every customer is exact but grows with the
square of a customer's products, and one till account can hold a third of all
sales. Customers are therefore taken in two ways, both exact:

* Up to WIDE products, a customer's pairs are counted one by one. Few pairs
  recur, so they are dealt out uncounted, to as many tasks as their number asks for.
* Of customers with more ("wide" ones) there are few. Products that the same
  wide customers bought form one class, and classes are compared in place of
  products: with one such customer there is one class, however much it bought.
  Two products share as many wide buyers as their classes do.

A product's best partners are among those that it shares a narrow buyer with,
and the n that share most wide buyers with it; any other product has n before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_completed
from ..session import checkpointed

#: Distinct products up to which a customer's pairs are counted one by one.
WIDE = 200
#: Pairs that one task counts.
PAIRS = 1 << 19


def _first(rows: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    """The first n rows of each group, with their `rank`; each task drops the others before the shuffle."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def product_classes(bought: DataFrame) -> DataFrame:
    """(product_id, class) of all products in `bought` (product_id, customer_id, distinct).

    Products with equal sets of customers have one class, named by the smallest of them. Sets
    are compared by 128 bits of combined hashes, never gathered.
    """
    marks = bought.groupBy("product_id").agg(
        F.bit_xor(F.xxhash64(F.lit(1), "customer_id")).alias("mark"), F.bit_xor(F.xxhash64(F.lit(2), "customer_id")).alias("check"))
    marks = checkpointed(marks)
    names = checkpointed(marks.groupBy("mark", "check").agg(F.min("product_id").alias("class")))
    return checkpointed(marks.join(names, ["mark", "check"]).select("product_id", "class"))


def also_bought(sales: DataFrame, n: int = 5) -> DataFrame:
    """For each product the n others that most of its buyers bought, ties by ascending product_id.

    A buyer is a customer with a completed sale of the product; repeated sales change
    nothing, and sales without product_id or customer_id don't count. Returns
    product_id, rank, also_product_id, shared_customers and share (of all the product's buyers).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    bought = checkpointed(sales.where(is_completed()).select("product_id", "customer_id").dropna().distinct())
    baskets = checkpointed(bought.groupBy("customer_id").count())
    wide = baskets.where(F.col("count") > WIDE).select("customer_id")
    narrow, broad = bought.join(wide, "customer_id", "left_anti"), checkpointed(bought.join(wide, "customer_id", "left_semi"))

    classes = product_classes(broad)
    # A product that no wide customer bought is a class of its own, so that such pairs don't meet in one task.
    narrow = checkpointed(narrow.join(classes, "product_id", "left").withColumn("class", F.coalesce("class", "product_id")))
    left, right = (narrow.select("customer_id", F.col("product_id").alias(c), F.col("class").alias(f"class_{c}")) for c in ("a", "b"))
    expected = baskets.where(F.col("count") <= WIDE).agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    pairs = (left.join(right, "customer_id").where("a < b").repartition(expected // PAIRS + 1, "a", "b")
             .groupBy("a", "b", "class_a", "class_b").agg(F.count(F.lit(1)).alias("shared")))

    of_class = broad.join(classes.select(F.col("class").alias("product_id")).distinct(), "product_id", "left_semi")
    left, right = (of_class.select("customer_id", F.col("product_id").alias(c)) for c in ("class_a", "class_b"))
    together = checkpointed(left.join(right, "customer_id").groupBy("class_a", "class_b").agg(F.count(F.lit(1)).alias("wide_shared")))

    # One more than n, because a product is not its own partner.
    members = _first(classes, ["class"], [F.col("product_id")], n + 1).select(
        F.col("class").alias("class_b"), F.col("product_id").alias("b"))
    favourites = _first(together.join(members, "class_b"), ["class_a"], [F.desc("wide_shared"), F.col("b")], n + 1)
    by_wide = (classes.join(favourites.select(F.col("class_a").alias("class"), "b", "wide_shared"), "class")
               .where("product_id != b").select(F.col("product_id").alias("a"), "b", F.col("wide_shared").alias("shared")))

    by_narrow = (pairs.join(together, ["class_a", "class_b"], "left")
                 .withColumn("total", F.col("shared") + F.coalesce("wide_shared", F.lit(0)))
                 .select(F.inline(F.array(F.struct("a", "b", F.col("total").alias("shared")),
                                          F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("total").alias("shared"))))))
    # A pair that is left out here has n better ones before it, whatever its share of wide buyers.
    best = _first(by_narrow, ["a"], [F.desc("shared"), F.col("b")], n).drop("rank")
    partners = best.unionByName(by_wide).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    buyers = bought.groupBy(F.col("product_id").alias("a")).agg(F.count(F.lit(1)).alias("buyers"))
    return _first(partners, ["a"], [F.desc("shared"), F.col("b")], n).join(buyers, "a").select(
        F.col("a").alias("product_id"), "rank", F.col("b").alias("also_product_id"), F.col("shared").alias("shared_customers"),
        (F.col("shared") / F.col("buyers")).alias("share"))


# DuckDB statement of the same result: every pair of every customer.
ALSO_BOUGHT_SQL = """
WITH bought AS (SELECT DISTINCT product_id, customer_id FROM sales_data
                WHERE status = 'completed' AND product_id IS NOT NULL AND customer_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS also_product_id, count(*) AS shared_customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
          GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, also_product_id) AS rank FROM pairs)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.also_product_id, r.shared_customers, r.shared_customers / b.n AS share
FROM ranked r JOIN buyers b ON b.product_id = r.product_id WHERE r.rank <= 5
"""
