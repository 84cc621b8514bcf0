"""Loading catalogue additions under the unique key product_id.

Existing products win, then the earliest submission. Unlike a sign-up, a refused addition
still keeps later ones of its product_id out, so one grouped minimum settles every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: Additions are taken in this order, nulls first.
ORDER_FIELDS = ["received_at", "name", "category", "price", "stock"]


def resolve_additions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every row of `incoming`, repeats included, with `reason`: null if accepted, else 'product_id_taken'.

    Keys compare byte for byte and null equals null, so one row without a product_id may be accepted.
    """
    columns = incoming.columns
    first = incoming.groupBy("product_id").agg(F.min(F.struct(*ORDER_FIELDS)).alias("first")).select("product_id", "first.*")
    held = existing.select(F.col("product_id").alias("held"))
    accepted = checkpointed(first.join(held, F.col("product_id").eqNullSafe(F.col("held")), "left_anti").select(*columns))
    return (accepted.withColumn("reason", F.lit(None).cast("string"))
            .unionByName(incoming.exceptAll(accepted).withColumn("reason", F.lit("product_id_taken"))))


# DuckDB statement of the same rule, over `product_data` and `new_products`.
CATALOGUE_LOAD_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY received_at ASC NULLS FIRST, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                        price ASC NULLS FIRST, stock ASC NULLS FIRST) AS turn
  FROM new_products)
SELECT product_id, name, category, price, stock, received_at,
       CASE WHEN turn > 1 OR EXISTS (SELECT 1 FROM product_data p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
            THEN 'product_id_taken' END AS reason
FROM ordered o
"""
