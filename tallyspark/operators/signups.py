"""Loading customer sign-ups under the store's unique keys customer_id and email.

Incoming rows are judged in order of received_at, then customer_id, email,
name, region and registration_date (nulls first); existing customers win,
then the earliest submission. See `unique_keys.enforce_unique` for how the
sequential rule is computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SIGNUP_COLUMNS
from .unique_keys import enforce_unique

UNIQUE_KEYS = ("customer_id", "email")
ORDER_FIELDS = ("received_at", "customer_id", "email", "name", "region", "registration_date")


def resolve_signups(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every incoming row (copies included) with `accepted` and, when rejected,
    `reason`: 'customer_id_taken' or 'email_taken'."""
    return enforce_unique(incoming.select(*SIGNUP_COLUMNS), list(UNIQUE_KEYS),
                          list(ORDER_FIELDS), existing.select(*UNIQUE_KEYS))


def accepted_signups(decisions: DataFrame) -> DataFrame:
    return decisions.where("accepted").select(*SIGNUP_COLUMNS)


def rejected_signups(decisions: DataFrame) -> DataFrame:
    return decisions.where(~F.col("accepted")).select(*SIGNUP_COLUMNS, "reason")


# DuckDB statement of the sequential rule itself, over `customer_data` and
# `new_customers`: a recursive walk in submission order carrying the taken
# ids and emails (chr(1) stands for null, so that null equals null).
_SIGNUP_WALK_SQL = """
WITH RECURSIVE ordered AS (
  SELECT customer_id, name, email, region, registration_date, received_at,
         row_number() OVER (ORDER BY received_at ASC NULLS FIRST, customer_id ASC NULLS FIRST,
                                     email ASC NULLS FIRST, name ASC NULLS FIRST,
                                     region ASC NULLS FIRST, registration_date ASC NULLS FIRST) AS rn
  FROM new_customers),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn,
         (SELECT list(coalesce(customer_id, chr(1))) FROM customer_data) AS ids,
         (SELECT list(coalesce(email, chr(1))) FROM customer_data) AS emails,
         CAST(NULL AS VARCHAR) AS reason
  UNION ALL
  SELECT o.rn,
         CASE WHEN list_contains(w.ids, coalesce(o.customer_id, chr(1)))
                   OR list_contains(w.emails, coalesce(o.email, chr(1))) THEN w.ids
              ELSE list_append(w.ids, coalesce(o.customer_id, chr(1))) END,
         CASE WHEN list_contains(w.ids, coalesce(o.customer_id, chr(1)))
                   OR list_contains(w.emails, coalesce(o.email, chr(1))) THEN w.emails
              ELSE list_append(w.emails, coalesce(o.email, chr(1))) END,
         CASE WHEN list_contains(w.ids, coalesce(o.customer_id, chr(1))) THEN 'customer_id_taken'
              WHEN list_contains(w.emails, coalesce(o.email, chr(1))) THEN 'email_taken' END
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1)
SELECT o.customer_id, o.name, o.email, o.region, o.registration_date, o.received_at, w.reason
FROM walk w JOIN ordered o ON o.rn = w.rn
"""

CUSTOMER_SIGNUP_LOAD_SQL = f"""
WITH decided AS ({_SIGNUP_WALK_SQL})
SELECT customer_id, name, email, region, registration_date, received_at
FROM decided WHERE reason IS NULL
"""

CUSTOMER_SIGNUP_REJECTS_SQL = f"""
WITH decided AS ({_SIGNUP_WALK_SQL})
SELECT * FROM decided WHERE reason IS NOT NULL
"""
