"""Made-up sales rows and comparisons shared by the tests of the sales jobs."""

import datetime as dt
import math
import os

import duckdb

from tallyspark import schemas


def ts(text):
    return dt.datetime.fromisoformat(text)


def sale(sale_id="S1", product_id="P1", customer_id="C1", quantity=1, unit_price=10.0,
         total_amount=10.0, date="2023-01-15 10:00:00", region="North", payment_method="cash",
         status="completed", _id=None, ingested_at="2023-01-16 00:00:00"):
    return (sale_id, product_id, customer_id, quantity, unit_price, total_amount,
            ts(date) if date else None, region, payment_method, status,
            _id or f"id-{sale_id}-{product_id}-{quantity}-{total_amount}-{region}-{status}",
            ts(ingested_at))


# Made-up sales rows for the tests: every scope, null and NaN money, status and
# region in other case or padded, duplicate ids, exact copies, segment edges.
EDGE_SALES = [
    sale("S1", "P1", "C1", 2, 2500.0, 5000.0, "2023-01-15 00:00:00", "North", "cash"),
    sale("S2", "P2", "C2", 1, 2000.0, 2000.0, "2023-01-31 23:59:59", "South", "credit_card"),
    sale("S3", "P1", "C3", 1, 1999.99, 1999.99, "2023-10-01 00:00:00", "North", "cash"),
    sale("S3", "P2", "C4", 1, 100.0, 100.0, "2023-10-02 00:00:00", "South", "debit_card"),
    sale("S4", "P1", "C1", 1, 0.0, 0.0, "2023-02-01 00:00:00", "North", "cash"),
    sale("S5", "P2", "C2", -1, 50.0, -50.0, "2023-02-02 00:00:00", "South", "cash"),
    sale("S6", "P1", "C3", 3, 10.0, 30.0, "2023-02-03 00:00:00", "East", "cash", "pending"),
    sale(None, "P2", "C4", 1, 40.0, 40.0, "2023-10-03 00:00:00", "South", "cash"),
    sale("S7", "P9", None, 1, 60.0, None, "2023-10-04 00:00:00", "West", "cash"),
    sale("S8", "P2", "C5", None, float("nan"), float("nan"), "2023-10-05 00:00:00", "West"),
    sale("S9", "P1", "C5", 0, 5.0, 0.0, None, " East ", None, "Completed"),
    sale("S10", None, "C6", 2, 7.5, 15.0, "2024-12-31 23:00:00", None, "mobile_wallet", "completed "),
    sale("S11", "P3 ", "C6", 250, 3.0, 750.0, "2022-06-30 12:00:00", "north", "bank_transfer"),
    sale("S12", "P2", "C7", 1, 3000.0, 3000.0, "2023-01-20 00:00:00", None, "cash", _id="copy-1"),
    sale("S12", "P2", "C7", 1, 3000.0, 3000.0, "2023-01-20 00:00:00", None, "cash", _id="copy-1"),
    sale("S13", "P1", None, 1, 12.0, 12.0, "2023-03-03 00:00:00", "North", None, None),
]

# Made-up catalogue rows: P3 is unsold, P9 is missing, 'P3 ' is padded.
EDGE_PRODUCTS = [
    ("P1", "Alpha", "A", 10.0, 5),
    ("P2", "Beta", "B", 20.0, -1),
    ("P3", "Gamma", "A", 0.0, None),
    ("P4", "Delta  ", None, None, 3),
]

# Made-up customers.
EDGE_CUSTOMERS = [
    ("C1", "Ann", "ann@example.com", "North", ts("2023-01-01 00:00:00"), 0, "active"),
    ("C2", None, "bob@example.com", None, None, None, None),
]


def write_tables(spark, folder, sales=None, products=None, customers=None, **others):
    """Write made-up rows as `<name>.parquet` under folder, as the exports are laid out."""
    tables = {"sales_data": (sales if sales is not None else EDGE_SALES, schemas.SALES),
              "product_data": (products if products is not None else EDGE_PRODUCTS, schemas.PRODUCTS),
              "customer_data": (customers if customers is not None else EDGE_CUSTOMERS,
                                schemas.CUSTOMERS)}
    for name, (rows, schema) in others.items():
        tables[name] = (rows, schema)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')"
                        if os.path.isdir(os.path.join(folder, name)) else
                        f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


class Approx(float):
    def __hash__(self):
        return 0

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def same_rows(a, b, ordered=False):
    a, b = rows_of(a), rows_of(b)
    if ordered:
        return a == b
    if len(a) != len(b):
        return False
    remaining = list(b)
    for r in a:
        for i, cand in enumerate(remaining):
            if cand == r:
                remaining.pop(i)
                break
        else:
            return False
    return True


def assert_matches_sql(df, con, sql, ordered=False):
    res = con.execute(sql)
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    got = df.collect()
    assert same_rows(got, expected, ordered), (rows_of(got)[:5], rows_of(expected)[:5])
