"""Sign-up loading under two unique keys against a sequential brute force."""

import datetime as dt

import pytest

from tallyspark import schemas
from tallyspark.operators import signups
from tallyspark.sources import tables

ORDER = ("received_at", "customer_id", "email", "name", "region", "registration_date")


def sequential(existing, incoming):
    """The rule as written: judge rows one by one in order."""
    def key(r):
        return tuple((0, None) if r[c] is None else (1, r[c]) for c in ORDER)
    ids = {r["customer_id"] for r in existing}
    emails = {r["email"] for r in existing}
    accepted, rejected = [], []
    for r in sorted(incoming, key=key):
        if r["customer_id"] in ids:
            rejected.append((r, "customer_id_taken"))
        elif r["email"] in emails:
            rejected.append((r, "email_taken"))
        else:
            accepted.append(r)
            ids.add(r["customer_id"])
            emails.add(r["email"])
    return accepted, rejected


def t(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


# Made-up sign-ups: a chain where acceptance flows through shared keys,
# null ids and emails (null equals null), exact repeats, case variants.
INCOMING = [
    ("N1", "a", "x@e", "North", None, t(1)),
    ("N2", "b", "x@e", "North", None, t(2)),      # email taken by N1
    ("N2", "c", "y@e", "South", None, t(3)),      # N2 only held by a rejected row: accepted
    ("N3", "d", "y@e", "South", None, t(4)),      # email taken by accepted N2
    ("N3", "e", "z@e", "East", None, t(5)),       # accepted
    ("N4", "f", "X@E", "West", None, t(6)),       # case differs: accepted
    (None, "g", "n1@e", None, None, t(7)),        # null id accepted
    (None, "h", "n2@e", None, None, t(8)),        # null id taken
    ("N5", "i", None, None, None, t(9)),          # null email accepted
    ("N6", "j", None, None, None, t(10)),         # null email taken
    ("N7", "k", "k@e", None, None, t(11)),
    ("N7", "k", "k@e", None, None, t(11)),        # exact repeat: one copy at most
    ("C1", "l", "new@e", None, None, t(12)),      # existing id
    ("N8", "m", "old@e", None, None, t(13)),      # existing email
    ("N9", "n", "q@e", None, None, t(0)),         # earliest row
    ("N9", "o", "q@e", None, None, t(0)),         # same time: name breaks the tie
]
EXISTING = [("C1", "Old", "old@e", "North", None, 0, "active")]


def as_dicts(rows, schema):
    return [dict(zip(schema.fieldNames(), r)) for r in rows]


def test_matches_sequential_rule(spark):
    existing = spark.createDataFrame(EXISTING, schemas.CUSTOMERS)
    incoming = spark.createDataFrame(INCOMING, schemas.NEW_CUSTOMERS)
    decisions = signups.resolve_signups(existing, incoming)
    got_acc = sorted(repr(tuple(r)) for r in signups.accepted_signups(decisions).collect())
    got_rej = sorted(repr(tuple(r)) for r in signups.rejected_signups(decisions).collect())
    acc, rej = sequential(as_dicts(EXISTING, schemas.CUSTOMERS),
                          as_dicts(INCOMING, schemas.NEW_CUSTOMERS))
    cols = schemas.SIGNUP_COLUMNS
    assert got_acc == sorted(repr(tuple(r[c] for c in cols)) for r in acc)
    assert got_rej == sorted(repr(tuple(r[c] for c in cols) + (why,)) for r, why in rej)
    assert len(got_acc) + len(got_rej) == len(INCOMING)


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_table_sets_match_sequential_rule(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    existing = tables.read_customers(spark, tables.table_path(folder, "customer_data"))
    incoming = tables.read_new_customers(spark, tables.table_path(folder, "new_customers"))
    decisions = signups.resolve_signups(existing, incoming)
    got_acc = sorted(map(repr, (tuple(r) for r in signups.accepted_signups(decisions).collect())))
    got_rej = sorted(map(repr, (tuple(r) for r in signups.rejected_signups(decisions).collect())))
    ex = [r.asDict() for r in existing.select("customer_id", "email").collect()]
    inc = [r.asDict() for r in incoming.collect()]
    acc, rej = sequential(ex, inc)
    cols = schemas.SIGNUP_COLUMNS
    assert got_acc == sorted(repr(tuple(r[c] for c in cols)) for r in acc)
    assert got_rej == sorted(repr(tuple(r[c] for c in cols) + (why,)) for r, why in rej)


def test_single_key_catalogue_load(spark):
    from tallyspark.operators.unique_keys import enforce_unique
    # Made-up catalogue additions under the unique product_id.
    existing = spark.createDataFrame([("P1",)], "product_id string")
    incoming = spark.createDataFrame(
        [("P1", "dup of existing", 1), ("P2", "first", 2), ("P2", "second", 3), (None, "n1", 4),
         (None, "n2", 5)], "product_id string, name string, seq int")
    got = {r.name: (r.accepted, r.reason)
           for r in enforce_unique(incoming, ["product_id"], ["seq"], existing).collect()}
    assert got == {"dup of existing": (False, "product_id_taken"), "first": (True, None),
                   "second": (False, "product_id_taken"), "n1": (True, None),
                   "n2": (False, "product_id_taken")}


def test_three_keys_follow_the_sequential_rule(spark):
    from tallyspark.operators.unique_keys import enforce_unique
    # Made-up rows with three unique keys and chains between them.
    rows = [(1, "a", "x", "p"), (2, "a", "y", "q"), (3, "b", "y", "r"), (4, "c", "z", "p"),
            (5, "c", "w", "s"), (6, "d", "w", "s"), (7, "e", "v", "t")]
    df = spark.createDataFrame(rows, "seq int, k1 string, k2 string, k3 string")
    got = {r.seq: r.reason for r in enforce_unique(df, ["k1", "k2", "k3"], ["seq"]).collect()}
    seen = [set(), set(), set()]
    expected = {}
    for seq, *vals in rows:
        hit = [i for i in range(3) if vals[i] in seen[i]]
        if hit:
            expected[seq] = f"k{hit[0] + 1}_taken"
        else:
            expected[seq] = None
            for i in range(3):
                seen[i].add(vals[i])
    assert got == expected


@pytest.mark.parametrize("name,const", [("customer_signup_load", "CUSTOMER_SIGNUP_LOAD_SQL"),
                                        ("customer_signup_rejects", "CUSTOMER_SIGNUP_REJECTS_SQL")])
def test_load_equals_recursive_sql_walk(spark, data_root, name, const):
    from sales_helpers import assert_matches_sql, duck
    from tallyspark.plans import jobs
    folder = f"{data_root}/odd"
    assert_matches_sql(getattr(jobs, name)(spark, folder), duck(folder), getattr(signups, const))


def test_hot_keys_are_exact(spark):
    from tallyspark.operators.unique_keys import enforce_unique
    # Made-up sign-ups where a third share a null email and many share one id.
    rows = []
    for i in range(300):
        email = None if i % 3 == 0 else f"u{i % 50}@e"
        cid = "HOT" if i % 4 == 0 else f"K{i % 70}"
        rows.append((i, cid, email))
    df = spark.createDataFrame(rows, "seq int, customer_id string, email string")
    found = {r.seq: (r.accepted, r.reason)
             for r in enforce_unique(df, ["customer_id", "email"], ["seq"]).collect()}
    ids, emails, expected = set(), set(), {}
    for seq, cid, email in rows:
        if cid in ids:
            expected[seq] = (False, "customer_id_taken")
        elif email in emails:
            expected[seq] = (False, "email_taken")
        else:
            expected[seq] = (True, None)
            ids.add(cid)
            emails.add(email)
    assert found == expected
