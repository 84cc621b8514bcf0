"""Data-quality audit of the raw sales rows.

The counts and ranges are one global aggregation: every task reduces its
rows to one partial row. Duplicate keys need rows per key; they are counted
by a shuffle of the key column alone (map-side partial counts absorb hot
keys), so the wide figures never travel through a per-key shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_completed
from ..sources.tables import with_sales

NULL_AUDIT_COLUMNS = ("sale_id", "product_id", "customer_id", "quantity", "total_amount")


def any_null(cols=NULL_AUDIT_COLUMNS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def any_negative() -> Column:
    # Comparisons with null are null, which count_if and where treat as false.
    return (F.col("total_amount") < 0) | (F.col("quantity") < 0)


def null_field_sales(sales: DataFrame, cols=NULL_AUDIT_COLUMNS) -> DataFrame:
    """Rows missing any audited field."""
    return sales.where(any_null(cols))


def negative_sales(sales: DataFrame) -> DataFrame:
    """Rows with a negative amount or quantity; zero passes."""
    return sales.where(any_negative())


def dq_null_records(sales: DataFrame, cols=NULL_AUDIT_COLUMNS) -> DataFrame:
    return sales.agg(F.count_if(any_null(cols)).alias("null_records"))


def dq_negative_records(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_if(F.coalesce(any_negative(), F.lit(False))).alias("negative_records"))


def duplicate_keys(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """Non-null key values found on two or more rows, with their row counts."""
    return (sales.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def duplicate_sale_ids(sales: DataFrame) -> DataFrame:
    return duplicate_keys(sales, "sale_id").orderBy(F.desc("row_count"), F.asc("sale_id"))


def dq_duplicate_keys(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """Number of distinct non-null key values that occur on more than one row."""
    return duplicate_keys(sales, key).agg(F.count(F.lit(1)).alias("duplicate_records"))


def dq_record_counts(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(is_completed()).alias("completed"))


def dq_quantity_stats(sales: DataFrame) -> DataFrame:
    return sales.agg(F.min("quantity").alias("min_qty"), F.max("quantity").alias("max_qty"),
                     F.avg("quantity").alias("avg_qty"))


def dq_amount_stats(sales: DataFrame) -> DataFrame:
    return sales.agg(F.min("total_amount").alias("min_amount"),
                     F.max("total_amount").alias("max_amount"),
                     F.avg("total_amount").alias("avg_amount"))


def dq_quality_report(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("total_records"),
                     F.count("sale_id").alias("non_null_sale_ids"),
                     F.count("total_amount").alias("non_null_amounts"))


QUALITY_REPORT_COLUMNS = ("total_records", "non_null_sale_ids", "non_null_amounts")


def data_quality_audit(sales: DataFrame, key: str = "sale_id",
                       cols=NULL_AUDIT_COLUMNS) -> DataFrame:
    """Every audit figure in one row, from one query.

    Counts and ranges are a global aggregate: each task folds its rows into
    one partial row, so nothing is shuffled by key. Duplicate keys come from
    an uncorrelated scalar subquery that shuffles the key column alone, with
    map-side counting, instead of carrying every figure through a per-key
    shuffle.
    """
    duplicates = duplicate_keys(sales, key).agg(F.count(F.lit(1))).scalar()
    figures = sales.agg(
        F.count_if(any_null(cols)).alias("null_records"),
        F.count_if(F.coalesce(any_negative(), F.lit(False))).alias("negative_records"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_completed()).alias("completed"),
        F.min("quantity").alias("min_qty"), F.max("quantity").alias("max_qty"),
        F.avg("quantity").alias("avg_qty"),
        F.min("total_amount").alias("min_amount"), F.max("total_amount").alias("max_amount"),
        F.avg("total_amount").alias("avg_amount"),
        F.count(key).alias("non_null_sale_ids"),
        F.count("total_amount").alias("non_null_amounts"))
    return figures.select(
        "null_records", "negative_records", duplicates.alias("duplicate_records"), "total",
        "completed", "min_qty", "max_qty", "avg_qty", "min_amount", "max_amount", "avg_amount",
        F.col("total").alias("total_records"), "non_null_sale_ids", "non_null_amounts")


LABEL_COLUMNS = ("status", "region", "payment_method")
MICROS_PER_DAY = 86_400_000_000


def late_arriving_sales(sales: DataFrame, min_days: float = 1.0) -> DataFrame:
    """Rows stored at least `min_days` after their sale date, with the lag in days.

    Late rows are why the live figures carry no watermark: they must count.
    """
    lag = (F.unix_micros("ingested_at") - F.unix_micros("date")) / F.lit(float(MICROS_PER_DAY))
    return (sales.withColumn("lag_days", lag)
            .where(F.col("lag_days") >= F.lit(float(min_days))))


def label_variants(sales: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Raw values of the label columns with their row counts, grouped by their
    trimmed lower-case form; `variants` > 1 marks spellings that the exact,
    case-sensitive scopes treat as different values (e.g. 'Completed')."""
    long = sales.unpivot([], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    normalized = F.lower(F.trim(F.col("value")))
    # The window runs over one row per distinct raw value, not over sales rows.
    spellings = Window.partitionBy("column_name", "normalized")
    return (per_value.withColumn("normalized", normalized)
            .withColumn("variants", F.count(F.lit(1)).over(spellings))
            .select("column_name", "value", "normalized", "row_count", "variants")
            .orderBy("column_name", F.asc_nulls_first("normalized"), F.asc_nulls_first("value")))


# DuckDB statements of the audit, over the sales export registered as `sales_data`.
_ANY_NULL = ("(sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL "
             "OR quantity IS NULL OR total_amount IS NULL)")
_ANY_NEGATIVE = "(total_amount < 0 OR quantity < 0)"

DQ_NULL_RECORDS_SQL = with_sales(f"SELECT count(*) FILTER (WHERE {_ANY_NULL}) AS null_records FROM sales")

DQ_NEGATIVE_RECORDS_SQL = with_sales(
    f"SELECT count(*) FILTER (WHERE {_ANY_NEGATIVE}) AS negative_records FROM sales")

DQ_DUPLICATE_KEYS_SQL = with_sales("""
SELECT count(*) AS duplicate_records
FROM (SELECT sale_id FROM sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)
""")

DQ_RECORD_COUNTS_SQL = with_sales(
    "SELECT count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed FROM sales")

DQ_QUANTITY_STATS_SQL = with_sales(
    "SELECT min(quantity) AS min_qty, max(quantity) AS max_qty, avg(quantity) AS avg_qty FROM sales")

DQ_AMOUNT_STATS_SQL = with_sales("""
SELECT min(total_amount) AS min_amount, max(total_amount) AS max_amount,
       avg(total_amount) AS avg_amount FROM sales
""")

DQ_QUALITY_REPORT_SQL = with_sales("""
SELECT count(*) AS total_records, count(sale_id) AS non_null_sale_ids,
       count(total_amount) AS non_null_amounts FROM sales
""")

NULL_FIELD_SALES_SQL = with_sales(f"SELECT * FROM sales WHERE {_ANY_NULL}")

NEGATIVE_SALES_SQL = with_sales(f"SELECT * FROM sales WHERE {_ANY_NEGATIVE}")

DUPLICATE_SALE_IDS_SQL = with_sales("""
SELECT sale_id, count(*) AS row_count FROM sales WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
ORDER BY row_count DESC, sale_id
""")

DATA_QUALITY_AUDIT_SQL = with_sales(f"""
SELECT count(*) FILTER (WHERE {_ANY_NULL}) AS null_records,
       count(*) FILTER (WHERE {_ANY_NEGATIVE}) AS negative_records,
       (SELECT count(*) FROM (SELECT sale_id FROM sales WHERE sale_id IS NOT NULL
                              GROUP BY sale_id HAVING count(*) > 1)) AS duplicate_records,
       count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed,
       min(quantity) AS min_qty, max(quantity) AS max_qty, avg(quantity) AS avg_qty,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount,
       avg(total_amount) AS avg_amount,
       count(*) AS total_records, count(sale_id) AS non_null_sale_ids,
       count(total_amount) AS non_null_amounts
FROM sales
""")

LIVE_DATA_QUALITY_SQL = with_sales(f"""
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE {_ANY_NULL}) AS null_records,
       count(*) FILTER (WHERE {_ANY_NEGATIVE}) AS negative_records,
       (SELECT count(*) FROM (SELECT sale_id FROM sales WHERE sale_id IS NOT NULL
                              GROUP BY sale_id HAVING count(*) > 1)) AS duplicate_records
FROM sales
""")

LATE_ARRIVING_SALES_SQL = with_sales("""
SELECT *, (epoch_us(ingested_at) - epoch_us(date)) / 86400000000.0 AS lag_days
FROM sales
WHERE (epoch_us(ingested_at) - epoch_us(date)) / 86400000000.0 >= 1.0
""")

LABEL_VARIANTS_SQL = with_sales("""
, per_value AS (
  SELECT column_name, value, count(*) AS row_count FROM (
    SELECT 'status' AS column_name, status AS value FROM sales
    UNION ALL SELECT 'region', region FROM sales
    UNION ALL SELECT 'payment_method', payment_method FROM sales)
  GROUP BY column_name, value)
SELECT column_name, value, lower(trim(value)) AS normalized, row_count,
       count(*) OVER (PARTITION BY column_name, lower(trim(value))) AS variants
FROM per_value
ORDER BY column_name, normalized ASC NULLS FIRST, value ASC NULLS FIRST
""")
