"""Seeded sample tables of any size: products, customers and sales.

Two profiles follow the store's two sample-data scripts:

* `fixed`: customers registered in 2023, sales dated in 2023 with an
  independent sale region and four payment methods;
* `varied`: customers registered in the two years before `as_of`, sales in
  the year before `as_of` carrying the customer's region and three payment methods.

Either has a random catalogue (five categories, prices 10-1000, stock 10-500)
and customers with generated names and unique emails.

Every random value is a hash of (seed, column, row number), so a table is
the same whatever the partitioning and however often it is recomputed.
Sales pick their product and customer through a dense index of the given
dimension tables, built per hash bucket with offsets from a small per-bucket
count table, so no step sorts or collects a whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas

REGIONS = ["North", "South", "East", "West", "Central"]
CATEGORIES = ["Electronics", "Furniture", "Appliances", "Sports", "Books"]
FIXED_PAYMENTS = ["credit_card", "debit_card", "cash", "bank_transfer"]
VARIED_PAYMENTS = ["credit_card", "debit_card", "cash"]

# Our own words for generated product and customer names.
NAME_ADJECTIVES = ["Compact", "Classic", "Smart", "Portable", "Deluxe", "Eco", "Ultra", "Prime",
                   "Rugged", "Quiet"]
NAME_NOUNS = ["Lamp", "Kettle", "Backpack", "Monitor", "Bookshelf", "Racket", "Novel", "Speaker",
              "Toaster", "Bench"]
FIRST_NAMES = ["Alex", "Brook", "Casey", "Dana", "Elliot", "Frankie", "Gray", "Harper", "Indy",
               "Jordan", "Kai", "Logan"]
LAST_NAMES = ["Arden", "Bishop", "Castillo", "Dufour", "Eriksen", "Fontaine", "Garcia", "Haddad",
              "Ito", "Jensen", "Kowalski", "Laurent"]

PROFILES = ("fixed", "varied")
# Fixed, so that numbering (and so every draw) never depends on the session.
INDEX_BUCKETS = 1024


def _draw(seed: int, column: str, row: Column) -> Column:
    """A non-negative 63-bit integer determined by (seed, column, row)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), row), F.lit(2 ** 62))


def _below(seed: int, column: str, row: Column, n) -> Column:
    """Uniform integer in [0, n) (n a number or a column)."""
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(_draw(seed, column, row), bound.cast("bigint"))


def _pick(values: list, seed: int, column: str, row: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (_below(seed, column, row, len(values)) + 1).cast("int"))


def _uniform(seed: int, column: str, row: Column) -> Column:
    """Uniform double in [0, 1)."""
    return _draw(seed, column, row).cast("double") / F.lit(float(2 ** 62))


def _utc_midnight(day: Column) -> Column:
    """The instant a calendar day starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")


def generate_products(spark: SparkSession, n: int, seed: int = 0, profile: str = "fixed") -> DataFrame:
    """n catalogue rows, product_id P001, P002, ... (wider ids are never cut)."""
    _check(profile)
    i = F.col("id") + 1
    rows = spark.range(n)
    pid = F.format_string("P%03d", i)
    name = F.concat_ws(" ", _pick(NAME_ADJECTIVES, seed, "name_adj", i),
                       _pick(NAME_NOUNS, seed, "name_noun", i))
    price = F.bround(F.lit(10.0) + _uniform(seed, "price", i) * F.lit(990.0), 2)
    stock = (F.lit(10) + _below(seed, "stock", i, 491)).cast("int")
    return rows.select(pid.alias("product_id"), name.alias("name"),
                       _pick(CATEGORIES, seed, "category", i).alias("category"),
                       price.alias("price"), stock.alias("stock"))


def generate_customers(spark: SparkSession, n: int, seed: int = 0, profile: str = "fixed",
                       as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """n customers C0001, C0002, ... with unique emails and a random home region."""
    _check(profile)
    i = F.col("id") + 1
    rows = spark.range(n)
    cid = F.format_string("C%04d", i)
    region = _pick(REGIONS, seed, "region", i)
    first = _pick(FIRST_NAMES, seed, "first_name", i)
    last = _pick(LAST_NAMES, seed, "last_name", i)
    email = F.lower(F.concat(first, F.lit("."), last, i.cast("string"), F.lit("@example.com")))
    if profile == "fixed":
        # Any month of 2023, day 1-28.
        day = F.make_date(F.lit(2023), (_below(seed, "reg_month", i, 12) + 1).cast("int"),
                          (_below(seed, "reg_day", i, 28) + 1).cast("int"))
        return rows.select(cid.alias("customer_id"),
                           F.concat_ws(" ", first, last).alias("name"), email.alias("email"),
                           region.alias("region"), _utc_midnight(day).alias("registration_date"),
                           F.lit(0).alias("total_purchases"), F.lit("active").alias("status"))
    span = (as_of - (as_of.replace(year=as_of.year - 2))).days
    day = F.date_sub(F.lit(as_of), _below(seed, "reg_day", i, span + 1).cast("int"))
    return rows.select(cid.alias("customer_id"), F.concat_ws(" ", first, last).alias("name"),
                       email.alias("email"), region.alias("region"),
                       _utc_midnight(day).alias("registration_date"),
                       F.lit(None).cast("int").alias("total_purchases"),
                       F.lit(None).cast("string").alias("status"))


def dense_index(df: DataFrame, key: str, name: str = "_index") -> tuple[DataFrame, Column]:
    """Number the rows of df 0..n-1 by (hash bucket of key, key) without a global sort.

    Rows are numbered within hash buckets; bucket offsets come from the small
    per-bucket count table. Returns the numbered rows and a scalar column
    holding n.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(INDEX_BUCKETS))
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).drop("_size")
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    numbered = (with_bucket.withColumn("_rank", within)
                .join(offsets, "_bucket")
                .withColumn(name, F.col("_offset") + F.col("_rank"))
                .drop("_bucket", "_rank", "_offset"))
    return numbered, df.select(F.count(F.lit(1))).scalar()


def generate_sales(spark: SparkSession, n: int, products: DataFrame, customers: DataFrame,
                   seed: int = 0, profile: str = "fixed",
                   as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """n completed sales drawing product and customer uniformly from the given tables.

    unit_price is the product's price and total_amount quantity times it.
    Output has the twelve sales columns; _id is a 24-hex id from the draw and
    ingested_at equals the sale date.
    """
    _check(profile)
    i = F.col("id") + 1
    catalogue, n_products = dense_index(products.select("product_id", "price"), "product_id", "_p")
    people, n_customers = dense_index(customers.select("customer_id", "region"), "customer_id", "_c")
    draws = spark.range(n).select(
        "id",
        _below(seed, "product", i, n_products).alias("_p"),
        _below(seed, "customer", i, n_customers).alias("_c"),
        (_below(seed, "quantity", i, 5) + 1).cast("int").alias("quantity"))
    joined = (draws.join(catalogue, "_p").join(people.withColumnRenamed("region", "_home"), "_c"))
    if profile == "fixed":
        date = F.make_date(F.lit(2023), (_below(seed, "month", i, 12) + 1).cast("int"),
                           (_below(seed, "day", i, 28) + 1).cast("int"))
        region = _pick(REGIONS, seed, "region", i)
        payment = _pick(FIXED_PAYMENTS, seed, "payment", i)
    else:
        span = (as_of - as_of.replace(year=as_of.year - 1)).days
        date = F.date_sub(F.lit(as_of), _below(seed, "day", i, span + 1).cast("int"))
        region = F.col("_home")
        payment = _pick(VARIED_PAYMENTS, seed, "payment", i)
    when = _utc_midnight(date)
    # Like a document id: the insert second in 8 hex digits, then 16 drawn ones.
    oid = F.concat(F.lpad(F.lower(F.hex(F.unix_seconds(when))), 8, "0"),
                   F.lpad(F.lower(F.hex(_draw(seed, "oid", i))), 16, "0"))
    return joined.select(
        F.format_string("S%06d", i).alias("sale_id"), "product_id", "customer_id", "quantity",
        F.col("price").alias("unit_price"),
        (F.col("quantity") * F.col("price")).alias("total_amount"),
        when.alias("date"), region.alias("region"), payment.alias("payment_method"),
        F.lit("completed").alias("status"), oid.alias("_id"), when.alias("ingested_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES.fields])
