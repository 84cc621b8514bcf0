"""Incoming sale documents written as extended JSON (`$oid`, `$date`), one per line.

Each body is parsed once into a VARIANT on the JVM (`try_parse_json`), which
keeps the JSON type of every value: `3` is an integer, `3.0` a decimal, `"3"`
a string. The store's document rules are checked on those types:

* the body must be a JSON object, else the only reason is `malformed`
  (null, empty, not JSON, a byte-order mark, or a non-object value);
* sale_id, product_id and customer_id are strings;
* quantity is an integer (no fraction or exponent) in int range, at least 1;
* total_amount is a number, at least 0;
* date is {"$date": ISO-8601 text} or {"$date": {"$numberLong": milliseconds}}.

An absent field and a JSON null are both `FIELD_missing`; a value of another
type is `FIELD_type`; `quantity_range` and `total_amount_range` flag values
below the bounds. Accepted lines are typed into the sales columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import reason_list

STRING_FIELDS = ("sale_id", "product_id", "customer_id")
OPTIONAL_TEXT_FIELDS = ("region", "payment_method", "status")
REQUIRED_FIELDS = ("sale_id", "product_id", "customer_id", "quantity", "total_amount", "date")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# The two accepted shapes of a date value, as reported by schema_of_variant.
ISO_DATE_SHAPE = "OBJECT<`$date`: STRING>"
MILLIS_DATE_SHAPE = "OBJECT<`$date`: OBJECT<`$numberLong`: STRING>>"

CHECKED_COLUMNS = ("line_id", "sale_id", "product_id", "customer_id", "quantity", "unit_price",
                   "total_amount", "date", "region", "payment_method", "status", "_id", "ingested_at")


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = ISO_DAY + r"[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
# The milliseconds whose microseconds fit a timestamp.
MILLIS_MAX = (2 ** 63 - 1) // 1000


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 text names, else null; text without a zone is read as UTC."""
    return F.try_to_timestamp(
        F.when(text.rlike(ISO_TIME + r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"), text)
        .when(text.rlike(ISO_TIME + "$"), F.concat(text, F.lit("Z")))
        .when(text.rlike(ISO_DAY + "$"), F.concat(text, F.lit("T00:00:00Z"))))


def whole_document(body: Column) -> Column:
    """The JSON value that `body` holds, null if it holds anything besides.

    The parser ignores text after a value, but not inside a list and an object:
    only a single value can stand in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}")))
    return F.when(listed.isNotNull(), F.variant_get(held, "$.d", "variant"))


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def _get(doc: Column, *keys: str) -> Column:
    return F.variant_get(doc, _path(*keys), "variant")


def _shape(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(shape: Column) -> Column:
    return (shape == "BIGINT") | (shape == "DOUBLE") | (shape == "FLOAT") | shape.startswith("DECIMAL")


def _absent(value: Column) -> Column:
    # variant_get gives SQL null for an absent key; a JSON null is a variant null.
    return value.isNull() | F.is_variant_null(value)


def _as(value: Column, dtype: str) -> Column:
    return F.try_variant_get(value, "$", dtype)


def check_documents(lines: DataFrame) -> DataFrame:
    """Parse and check every line; keep line_id, batch_id, received_at, body, the
    typed sales fields and `reasons` (empty for an accepted line).

    The work is staged in three projections (parse, extract, judge) so that
    each variant lookup is evaluated once per row and every stage stays
    small enough for whole-stage code generation. `reasons` leaves through a
    generator: a filter on it would otherwise move below the projections and
    parse the body again wherever a rule looks at a value.
    """
    body = F.col("body")
    doc = F.when(~body.startswith("\ufeff"), whole_document(body))
    parsed = lines.select("line_id", "batch_id", "received_at", "body", doc.alias("_doc"))

    d = F.col("_doc")
    extracted = parsed.select(
        "line_id", "batch_id", "received_at", "body",
        F.coalesce(_shape(d).startswith("OBJECT<"), F.lit(False)).alias("_is_object"),
        *[_get(d, f).alias(f"_v_{f}") for f in REQUIRED_FIELDS + ("unit_price",)],
        *[F.variant_get(d, _path(f), "variant").alias(f"_v_{f}") for f in OPTIONAL_TEXT_FIELDS],
        F.when(_shape(F.variant_get(d, _path("_id", "$oid"), "variant")) == "STRING",
               F.try_variant_get(d, _path("_id", "$oid"), "string")).alias("_id"))

    shaped = extracted.select(
        "*", *[_shape(F.col(f"_v_{f}")).alias(f"_s_{f}")
               for f in REQUIRED_FIELDS + ("unit_price",) + OPTIONAL_TEXT_FIELDS])

    def v(f):
        return F.col(f"_v_{f}")

    def s(f):
        return F.col(f"_s_{f}")

    typed = shaped.select(
        "line_id", "batch_id", "received_at", "body", "_is_object", "_id",
        *[s(f) for f in REQUIRED_FIELDS + ("unit_price",) + OPTIONAL_TEXT_FIELDS],
        *[_absent(v(f)).alias(f"_m_{f}") for f in REQUIRED_FIELDS],
        *[F.when(s(f) == "STRING", _as(v(f), "string")).alias(f)
          for f in STRING_FIELDS + OPTIONAL_TEXT_FIELDS],
        _as(v("quantity"), "bigint").alias("_quantity"),
        _as(v("total_amount"), "double").alias("total_amount"),
        F.when(_is_number(s("unit_price")), _as(v("unit_price"), "double")).alias("unit_price"),
        F.try_variant_get(v("date"), _path("$date"), "string").alias("_iso"),
        F.try_variant_get(v("date"), _path("$date", "$numberLong"), "string").alias("_millis"))

    def m(f):
        return F.col(f"_m_{f}")

    quantity = F.col("_quantity")
    quantity_int = F.coalesce((s("quantity") == "BIGINT") & quantity.between(INT_MIN, INT_MAX),
                              F.lit(False))
    amount_number = F.coalesce(_is_number(s("total_amount")), F.lit(False))
    millis = F.col("_millis")
    number = millis.try_cast("bigint")
    instant = (F.when(s("date") == ISO_DATE_SHAPE, iso_instant(F.col("_iso")))
               .when((s("date") == MILLIS_DATE_SHAPE) & millis.rlike(r"^-?[0-9]{1,18}$"),
                     F.timestamp_millis(F.when(number.between(-MILLIS_MAX, MILLIS_MAX), number))))
    dated = typed.withColumn("date", instant)

    checks: list[tuple[str, Column]] = []
    for f in STRING_FIELDS:
        checks.append((f"{f}_missing", m(f)))
        checks.append((f"{f}_type", ~m(f) & (s(f) != "STRING")))
    checks += [
        ("quantity_missing", m("quantity")),
        ("quantity_type", ~m("quantity") & ~quantity_int),
        ("quantity_range", ~m("quantity") & quantity_int & (quantity < 1)),
        ("total_amount_missing", m("total_amount")),
        ("total_amount_type", ~m("total_amount") & ~amount_number),
        ("total_amount_range", ~m("total_amount") & amount_number & (F.col("total_amount") < 0)),
        ("date_missing", m("date")),
        ("date_type", ~m("date") & F.col("date").isNull()),
    ]
    reasons = F.when(F.col("_is_object"), reason_list(checks)).otherwise(F.array(F.lit("malformed")))
    return dated.select(
        "line_id", "batch_id", "body", "received_at",
        F.explode(F.array(reasons)).alias("reasons"),
        quantity_int.alias("_s_quantity_ok"), amount_number.alias("_s_amount_ok"),
        "sale_id", "product_id", "customer_id",
        quantity.try_cast("int").alias("quantity"),
        "unit_price", "total_amount", "date", "region", "payment_method", "status", "_id",
        F.col("received_at").alias("ingested_at"))


def read_export_lines(spark, path: str) -> DataFrame:
    """A collection export in extended-JSON lines, typed as sales columns."""
    return sales_from_export_lines(spark.read.text(path))


def accepted_documents(checked: DataFrame) -> DataFrame:
    """Lines that pass every rule, typed as sales columns plus line_id."""
    return checked.where(F.size("reasons") == 0).select(*CHECKED_COLUMNS)


def rejected_documents(checked: DataFrame) -> DataFrame:
    """Lines that break a rule: line_id, batch_id, the unchanged body and the reasons."""
    return checked.where(F.size("reasons") > 0).select("line_id", "batch_id", "body", "reasons")


def batch_summary(checked: DataFrame) -> DataFrame:
    """Per insert batch: lines, accepted, rejected, first and last arrival."""
    ok = F.size("reasons") == 0
    return (checked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(ok).alias("accepted"),
                 F.count_if(~ok).alias("rejected"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .orderBy("batch_id"))


def sales_from_export_lines(text_lines: DataFrame) -> DataFrame:
    """Sales rows typed from extended-JSON export lines (column `value`).

    Values are typed as in the load; a value of the wrong JSON type reads as
    null, as a missing field does. ingested_at is the insert second carried in
    the first eight hex digits of the document id.
    """
    lines = text_lines.select(F.lit(None).cast("bigint").alias("line_id"),
                              F.lit(None).cast("bigint").alias("batch_id"),
                              F.lit(None).cast("timestamp").alias("received_at"),
                              F.col("value").alias("body"))
    checked = check_documents(lines).where(~F.array_contains("reasons", "malformed"))
    inserted = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).try_cast("bigint"))
    return checked.select(
        F.col("sale_id"), F.col("product_id"), F.col("customer_id"),
        F.when(F.col("_s_quantity_ok"), F.col("quantity")).alias("quantity"),
        "unit_price",
        F.when(F.col("_s_amount_ok"), F.col("total_amount")).alias("total_amount"),
        "date", "region", "payment_method", "status", "_id",
        F.when(F.col("_id").rlike("^[0-9a-fA-F]{24}$"), inserted).alias("ingested_at"))


# DuckDB statement of the document check, over the inbox registered as
# `sales_json`: one row per line with its typed fields and reasons.
_CHECKED_LINES_SQL = """
WITH src AS (
  SELECT line_id, batch_id, received_at, body,
         CASE WHEN body IS NULL OR starts_with(body, chr(65279)) THEN NULL
              ELSE try_cast(body AS JSON) END AS j
  FROM sales_json),
shapes AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         json_type(j, '$.sale_id') AS t_sale_id, json_type(j, '$.product_id') AS t_product_id,
         json_type(j, '$.customer_id') AS t_customer_id, json_type(j, '$.quantity') AS t_quantity,
         json_type(j, '$.total_amount') AS t_amount, json_type(j, '$.unit_price') AS t_price,
         json_type(j, '$.date') AS t_date, json_keys(json_extract(j, '$.date')) AS k_date,
         json_type(j, '$.date."$date"') AS t_inner,
         json_keys(json_extract(j, '$.date."$date"')) AS k_inner,
         json_type(j, '$.date."$date"."$numberLong"') AS t_millis,
         json_extract_string(j, '$.date."$date"') AS iso_text,
         json_extract_string(j, '$.date."$date"."$numberLong"') AS millis_text,
         try_cast(json_extract_string(j, '$.quantity') AS HUGEINT) AS q
  FROM src),
typed AS (
  SELECT *,
         t_quantity IN ('UBIGINT', 'BIGINT') AND q BETWEEN -2147483648 AND 2147483647 AS q_int,
         t_amount IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AS amount_number,
         CASE WHEN t_date = 'OBJECT' AND k_date = ['$date'] AND t_inner = 'VARCHAR'
                THEN try_cast(iso_text AS TIMESTAMPTZ)
              WHEN t_date = 'OBJECT' AND k_date = ['$date'] AND t_inner = 'OBJECT'
                   AND k_inner = ['$numberLong'] AND t_millis = 'VARCHAR'
                   AND regexp_full_match(millis_text, '-?[0-9]{1,18}')
                THEN epoch_ms(CAST(millis_text AS BIGINT)) END AS instant
  FROM shapes)
SELECT line_id, batch_id, received_at, body,
       CASE WHEN NOT is_object THEN ['malformed'] ELSE list_sort(list_filter([
         CASE WHEN t_sale_id IS NULL OR t_sale_id = 'NULL' THEN 'sale_id_missing'
              WHEN t_sale_id <> 'VARCHAR' THEN 'sale_id_type' END,
         CASE WHEN t_product_id IS NULL OR t_product_id = 'NULL' THEN 'product_id_missing'
              WHEN t_product_id <> 'VARCHAR' THEN 'product_id_type' END,
         CASE WHEN t_customer_id IS NULL OR t_customer_id = 'NULL' THEN 'customer_id_missing'
              WHEN t_customer_id <> 'VARCHAR' THEN 'customer_id_type' END,
         CASE WHEN t_quantity IS NULL OR t_quantity = 'NULL' THEN 'quantity_missing'
              WHEN NOT q_int THEN 'quantity_type'
              WHEN q < 1 THEN 'quantity_range' END,
         CASE WHEN t_amount IS NULL OR t_amount = 'NULL' THEN 'total_amount_missing'
              WHEN NOT amount_number THEN 'total_amount_type'
              WHEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) < 0 THEN 'total_amount_range' END,
         CASE WHEN t_date IS NULL OR t_date = 'NULL' THEN 'date_missing'
              WHEN instant IS NULL THEN 'date_type' END], lambda x: x IS NOT NULL)) END AS reasons,
       CASE WHEN t_sale_id = 'VARCHAR' THEN json_extract_string(j, '$.sale_id') END AS sale_id,
       CASE WHEN t_product_id = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id,
       CASE WHEN t_customer_id = 'VARCHAR' THEN json_extract_string(j, '$.customer_id') END AS customer_id,
       CASE WHEN q_int THEN CAST(q AS INTEGER) END AS quantity,
       CASE WHEN t_price IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.unit_price') AS DOUBLE) END AS unit_price,
       CASE WHEN amount_number THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
       instant AS date,
       CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
       CASE WHEN json_type(j, '$.payment_method') = 'VARCHAR'
            THEN json_extract_string(j, '$.payment_method') END AS payment_method,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR'
            THEN json_extract_string(j, '$._id."$oid"') END AS _id,
       received_at AS ingested_at
FROM typed
"""

SALES_JSON_REJECTS_SQL = f"""
WITH checked AS ({_CHECKED_LINES_SQL})
SELECT line_id, batch_id, body, reasons FROM checked WHERE len(reasons) > 0
"""

SALES_JSON_INGEST_SQL = f"""
WITH checked AS ({_CHECKED_LINES_SQL})
SELECT line_id, sale_id, product_id, customer_id, quantity, unit_price, total_amount, date,
       region, payment_method, status, _id, ingested_at
FROM checked WHERE len(reasons) = 0
"""

SALES_JSON_BATCH_SUMMARY_SQL = f"""
WITH checked AS ({_CHECKED_LINES_SQL})
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE len(reasons) = 0) AS accepted,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked GROUP BY batch_id ORDER BY batch_id
"""

APPEND_SALES_BY_MONTH_SQL = f"""
WITH checked AS ({_CHECKED_LINES_SQL})
SELECT strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS rows_written
FROM checked WHERE len(reasons) = 0 GROUP BY 1
"""
