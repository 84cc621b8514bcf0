"""Document rules for incoming extended-JSON sale lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.sources import sale_documents

GOOD = ('{"_id": {"$oid": "61cf9e080000e4c44d80036e"}, "sale_id": "S1", "product_id": "P1", '
        '"customer_id": "C1", "quantity": 2, "unit_price": 5.5, "total_amount": 11.0, '
        '"date": {"$date": "2023-04-05T06:07:08.123Z"}, "region": "North", '
        '"payment_method": "cash", "status": "completed", "note": "free text"}')


def body(**fields):
    """A made-up sale document with some fields replaced (None drops the key)."""
    import json
    base = {"_id": {"$oid": "aa"}, "sale_id": "S1", "product_id": "P1", "customer_id": "C1",
            "quantity": 2, "total_amount": 11.0, "date": {"$date": {"$numberLong": "1680674828123"}}}
    for k, v in fields.items():
        if v is ...:
            base.pop(k)
        else:
            base[k] = v
    return json.dumps(base)


# Made-up incoming lines and the reasons each must get.
LINES = [
    (GOOD, []),
    (body(), []),
    (None, ["malformed"]),
    ("", ["malformed"]),
    ("null", ["malformed"]),
    ("[]", ["malformed"]),
    ("[{}]", ["malformed"]),
    ('{"sale_id": "S1"', ["malformed"]),
    ("ObjectId('61cf')", ["malformed"]),
    ("﻿" + body(), ["malformed"]),
    ("{}", ["customer_id_missing", "date_missing", "product_id_missing", "quantity_missing",
            "sale_id_missing", "total_amount_missing"]),
    (body(sale_id=123), ["sale_id_type"]),
    (body(sale_id=None), ["sale_id_missing"]),
    (body(product_id=...), ["product_id_missing"]),
    (body(quantity="3"), ["quantity_type"]),
    (body(quantity=3.0), ["quantity_type"]),
    (body(quantity=0), ["quantity_range"]),
    (body(quantity=-3), ["quantity_range"]),
    (body(quantity=3000000000), ["quantity_type"]),
    (body(total_amount="9.5"), ["total_amount_type"]),
    (body(total_amount=-0.5), ["total_amount_range"]),
    (body(total_amount=0), []),
    (body(total_amount=12), []),
    (body(date="2023-04-05"), ["date_type"]),
    (body(date=None), ["date_missing"]),
    (body(date={"$date": "not a date"}), ["date_type"]),
    (body(date={"$date": {"$numberLong": "12x"}}), ["date_type"]),
    (body(quantity=0, total_amount=-1, customer_id=7), ["customer_id_type", "quantity_range",
                                                         "total_amount_range"]),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(i, i // 10, dt.datetime(2024, 1, 1, 0, 0, i), text) for i, (text, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, schemas.SALES_JSON)
    return sale_documents.check_documents(lines).cache()


def test_reasons(checked):
    got = {r.line_id: r.reasons for r in checked.select("line_id", "reasons").collect()}
    for i, (_, expected) in enumerate(LINES):
        assert got[i] == expected, (i, LINES[i][0])


def test_accepted_rows_are_typed(checked):
    rows = {r.line_id: r for r in sale_documents.accepted_documents(checked).collect()}
    good = rows[0]
    assert good.quantity == 2 and good.unit_price == 5.5 and good.total_amount == 11.0
    assert good.date == dt.datetime(2023, 4, 5, 6, 7, 8, 123000)
    assert good._id == "61cf9e080000e4c44d80036e" and good.status == "completed"
    assert rows[1].date == dt.datetime(2023, 4, 5, 6, 7, 8, 123000)
    assert rows[1].unit_price is None and rows[1].region is None
    assert rows[21].total_amount == 0.0 and rows[22].total_amount == 12.0


def test_accepted_plus_rejected_is_every_line(checked):
    accepted = sale_documents.accepted_documents(checked).count()
    rejected = sale_documents.rejected_documents(checked).count()
    assert accepted + rejected == len(LINES)
    summary = sale_documents.batch_summary(checked).collect()
    assert sum(r.lines for r in summary) == len(LINES)
    assert all(r.accepted + r.rejected == r.lines for r in summary)


def test_rejected_keep_body_unchanged(checked):
    rejected = {r.line_id: r.body for r in sale_documents.rejected_documents(checked).collect()}
    assert rejected[9] == LINES[9][0] and rejected[2] is None


def test_check_stays_in_generated_code(checked):
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_whole_inbox_splits(spark, data_root):
    from tallyspark.sources import tables
    lines = tables.read_sales_json(spark, f"{data_root}/sf0.01/sales_json.parquet")
    c = sale_documents.check_documents(lines)
    n = lines.count()
    assert (sale_documents.accepted_documents(c).count()
            + sale_documents.rejected_documents(c).count()) == n
    assert c.where(F.size("reasons") > 0).count() > 0


def test_export_lines_read_as_sales(spark, scratch):
    import os
    from tallyspark.sources.sale_documents import read_export_lines
    # Made-up export lines: canonical extended JSON, a mistyped quantity, junk.
    lines = [
        '{"_id": {"$oid": "65373cff00000702aa8092aa"}, "sale_id": "S1", "product_id": "P1", '
        '"customer_id": "C1", "quantity": 2, "unit_price": 1.5, "total_amount": 3.0, '
        '"date": {"$date": {"$numberLong": "1700000000000"}}, "region": "North", '
        '"payment_method": "cash", "status": "completed"}',
        '{"_id": {"$oid": "65373cff00000702aa8092ab"}, "sale_id": "S2", "quantity": "2", '
        '"date": {"$date": "2023-11-14T22:13:20Z"}}',
        "not json",
    ]
    path = os.path.join(scratch, "export.json")
    with open(path, "w") as out:
        out.write("\n".join(lines) + "\n")
    rows = {r.sale_id: r for r in read_export_lines(spark, path).collect()}
    assert set(rows) == {"S1", "S2"}
    assert rows["S1"].quantity == 2 and rows["S1"].total_amount == 3.0
    assert rows["S1"].date == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows["S1"].ingested_at == dt.datetime.fromtimestamp(0x65373cff, dt.timezone.utc).replace(tzinfo=None)
    assert rows["S2"].quantity is None and rows["S2"].product_id is None
    assert rows["S2"].date == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_iso_text_without_zone_is_utc(spark):
    from tallyspark.sources.sale_documents import iso_instant
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("2022-01-02",), ("2022-01-02T03:04:05",),
                                        ("2022-01-02T03:04:05Z",), ("2022-01-02T05:04:05+02:00",)],
                                       "s string")
            got = [r.m for r in df.select(F.unix_micros(iso_instant(F.col("s"))).alias("m")).collect()]
            assert got == [1641081600000000, 1641092645000000, 1641092645000000, 1641092645000000], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


GOOD = '{"sale_id":"S1","product_id":"P1","customer_id":"C1","quantity":1,"total_amount":2.5,"date":%s}'


# Made-up lines: damaged ends, and dates in and out of ISO-8601 and the range of a timestamp.
@pytest.mark.parametrize("body,reasons", [
    (GOOD % '{"$date":"2023-01-05"}' + " x", ["malformed"]), (GOOD % "null" + "}", ["malformed"]),
    (GOOD % "null" + ',"e":1', ["malformed"]), (GOOD % "null" + "," + GOOD % "null", ["malformed"]),
    ("  " + GOOD % '{"$date":"2023-01-05T10:30:00.5+02:00"}' + "\n", []),
    (GOOD % '{"$date":"10:30"}', ["date_type"]), (GOOD % '{"$date":"2023-1-5"}', ["date_type"]),
    (GOOD % '{"$date":"2023-01-05T10:00:00 Europe/Paris"}', ["date_type"]),
    (GOOD % '{"$date":{"$numberLong":"99999999999999999"}}', ["date_type"]),
    (GOOD % '{"$date":{"$numberLong":"1672531200000"}}', [])])
def test_lines_hold_one_document_with_a_real_date(spark, body, reasons):
    from tallyspark.sources import sale_documents
    line = spark.createDataFrame([(1, 1, None, body)], "line_id long, batch_id long, received_at timestamp, body string")
    assert sale_documents.check_documents(line).first().reasons == reasons


def test_dates_without_zone_are_utc_in_any_session(spark):
    from tallyspark.sources import sale_documents
    line = spark.createDataFrame([(1, 1, None, GOOD % '{"$date":"2022-03-13T02:30:00"}')],
                                 "line_id long, batch_id long, received_at timestamp, body string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = sale_documents.check_documents(line).selectExpr("unix_seconds(date) AS s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == 1647138600


@pytest.mark.parametrize("part", [sale_documents.rejected_documents, sale_documents.accepted_documents])
def test_choosing_lines_does_not_parse_them_again(spark, part):
    """A filter on the reasons stays above the parsing: the two parses of a whole document are the only ones."""
    lines = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), GOOD)], schemas.SALES_JSON)
    text = part(sale_documents.check_documents(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson") == 2
