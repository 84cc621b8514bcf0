"""The store's two saved analyses as named SQL views.

Views are stored as SQL text over the export folders (`parquet.\\`path\\``),
so every read re-lists the folder: files appended after registration are
part of the next answer without registering again. Base views apply the
declared column types and turn NaN money into NULL; the analysis views
bucket dates by UTC month whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

SALES_VIEW = "sales_rows"
PRODUCTS_VIEW = "catalogue_rows"
ANALYSIS_VIEWS = ("monthly_sales_summary", "product_performance")

_UTC = "convert_timezone(current_timezone(), 'UTC', CAST(date AS TIMESTAMP_NTZ))"

MONTHLY_SALES_SUMMARY_VIEW_SQL = f"""
SELECT CAST(year({_UTC}) AS INT) AS year, CAST(month({_UTC}) AS INT) AS month, region,
       COALESCE(sum(total_amount), 0D) AS total_sales,
       CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS total_quantity,
       avg(total_amount) AS avg_sale_amount,
       count(DISTINCT customer_id) AS unique_customers_count
FROM {SALES_VIEW}
GROUP BY 1, 2, 3
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, region ASC NULLS FIRST
"""

PRODUCT_PERFORMANCE_VIEW_SQL = f"""
SELECT s.product_id, p.name AS product_name, p.category, s.total_quantity_sold,
       s.total_revenue, s.avg_price, s.total_orders
FROM (SELECT product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS total_quantity_sold,
             COALESCE(sum(total_amount), 0D) AS total_revenue, avg(unit_price) AS avg_price,
             count(1) AS total_orders
      FROM {SALES_VIEW} WHERE product_id IS NOT NULL GROUP BY product_id) s
JOIN {PRODUCTS_VIEW} p ON s.product_id = p.product_id
ORDER BY total_revenue DESC, product_id ASC NULLS FIRST
"""


def _source_sql(path: str, schema, money: tuple[str, ...]) -> str:
    quoted = path.replace("`", "``")
    cols = []
    for f in schema.fields:
        typed = f"CAST({f.name} AS {f.dataType.simpleString()})"
        if f.name in money:
            typed = f"nanvl({typed}, CAST(NULL AS DOUBLE))"
        cols.append(f"{typed} AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM parquet.`{quoted}`"


def register_analysis_views(spark: SparkSession, sales_path: str, products_path: str) -> DataFrame:
    """Register monthly_sales_summary and product_performance (and their base
    views) and return each analysis view's current row count."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {SALES_VIEW} AS "
              + _source_sql(sales_path, schemas.SALES, ("unit_price", "total_amount")))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {PRODUCTS_VIEW} AS "
              + _source_sql(products_path, schemas.PRODUCTS, ("price",)))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW monthly_sales_summary AS {MONTHLY_SALES_SUMMARY_VIEW_SQL}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW product_performance AS {PRODUCT_PERFORMANCE_VIEW_SQL}")
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in ANALYSIS_VIEWS]
    return counts[0].unionByName(counts[1])


# DuckDB statement of the registration's result, over the exports registered
# as `sales_data` and `product_data`.
REGISTER_ANALYSIS_VIEWS_SQL = """
SELECT 'monthly_sales_summary' AS view_name, count(*) AS row_count
FROM (SELECT 1 FROM sales_data
      GROUP BY year(date AT TIME ZONE 'UTC'), month(date AT TIME ZONE 'UTC'), region)
UNION ALL
SELECT 'product_performance', count(*)
FROM (SELECT DISTINCT s.product_id FROM sales_data s JOIN product_data p ON s.product_id = p.product_id)
"""
