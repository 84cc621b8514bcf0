"""Cursors that open every page of the sales listing, so any numbered page can be read directly.

Keys are dealt to tasks by sorted ranges. Each task numbers its own rows, and a range
starts where the ranges before it end: no task sees the whole listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .endpoints import DEFAULT_PAGE_SIZE, PAGE_ORDER


def numbered_keys(sales: DataFrame) -> DataFrame:
    """Each distinct listing key with `start` and `end`: it takes the places after start, up to end."""
    ordering = [F.asc_nulls_first(c) for c in PAGE_ORDER]
    keys = sales.groupBy(*PAGE_ORDER).agg(F.count(F.lit(1)).alias("rows"))
    # The ranges are kept as a table, because offsets only hold for the very same ranges.
    ranged = checkpointed(keys.repartitionByRange(*ordering).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range").agg(F.sum("rows").alias("size"))
    # One row for each range: a few thousand at most.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("place", F.sum("rows").over(inside)).join(F.broadcast(offsets), "range")
            .select(*PAGE_ORDER, (F.col("offset") + F.col("place") - F.col("rows")).alias("start"),
                    (F.col("offset") + F.col("place")).alias("end")))


def sales_page_cursors(sales: DataFrame, limit: int | None = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A row for each page of `limit` rows: page, row_count and the cursor that opens it.

    The cursor is the key of the last row before the page (after_sale_id, after_id,
    after_ingested_at) and `copies`, how many rows with that key lie before the page; page 1
    has null and 0. `endpoints.sales_page_after` returns the page that a cursor opens.
    """
    limit = limit or DEFAULT_PAGE_SIZE
    if limit < 0:
        raise ValueError("limit must not be negative")
    total = sales.count()
    # Page p + 1 opens after place p * limit, which lies within the rows of exactly one key.
    first, last = F.floor(F.col("start") / limit) + 1, F.floor(F.least("end", F.lit(total - 1)) / limit)
    opened = (numbered_keys(sales).where(first <= last).withColumn("before", F.explode(F.sequence(first, last)))
              .select((F.col("before") + 1).alias("page"), *PAGE_ORDER, (F.col("before") * limit - F.col("start")).alias("copies")))
    start = sales.sparkSession.range(1 if total else 0).select(
        F.lit(1).cast("long").alias("page"), *(F.lit(None).cast(sales.schema[c].dataType).alias(c) for c in PAGE_ORDER),
        F.lit(0).cast("long").alias("copies"))
    sale_id, document, stored = PAGE_ORDER
    return start.unionByName(opened).select(
        "page", F.least(F.lit(limit), F.lit(total) - (F.col("page") - 1) * limit).cast("long").alias("row_count"),
        F.col(sale_id).alias("after_sale_id"), F.col(document).alias("after_id"), F.col(stored).alias("after_ingested_at"), "copies")


# DuckDB statement of the same cursors for pages of 100 rows.
SALES_PAGE_CURSORS_SQL = """
WITH numbered AS (
  SELECT sale_id, _id, ingested_at,
         row_number() OVER (ORDER BY sale_id ASC NULLS FIRST, _id ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS place,
         rank() OVER (ORDER BY sale_id ASC NULLS FIRST, _id ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS first_place
  FROM sales_data),
total AS (SELECT count(*) AS n FROM sales_data)
SELECT CAST(place // 100 + 1 AS BIGINT) AS page, CAST(least(100, n - place) AS BIGINT) AS row_count, sale_id AS after_sale_id,
       _id AS after_id, ingested_at AS after_ingested_at, place - first_place + 1 AS copies
FROM numbered, total WHERE place % 100 = 0 AND place < n
UNION ALL SELECT 1, least(100, n), NULL, NULL, NULL, 0 FROM total WHERE n > 0
"""
