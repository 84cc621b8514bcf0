"""Column expressions shared by the sales jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

COMPLETED = "completed"

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Etc/UCT", "Universal", "Zulu"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; money with NaN must never reach a comparison or a sum."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_completed(status: str | Column = "status") -> Column:
    """Status equal to 'completed' byte for byte; other case, padding or null fail."""
    return col(status) == F.lit(COMPLETED)


def is_clean(status: str | Column = "status", amount: str | Column = "total_amount") -> Column:
    """Completed with a positive amount; a null in either fails."""
    return is_completed(status) & (col(amount) > 0)


def sum_or_zero(c: str | Column, zero=0.0) -> Column:
    """Sum that counts null values as 0 and gives 0 for an all-null group."""
    return F.coalesce(F.sum(col(c)), F.lit(zero))


def utc_clock(c: str | Column) -> Column:
    """Wall-clock reading of an instant in UTC, whatever the session time zone.

    When the session already runs in UTC (the recommended setting) the column
    is used as it is; otherwise it is converted once per row on the JVM.
    """
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    if zone in _UTC_NAMES:
        return col(c)
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col(c).cast("timestamp_ntz"))


def utc_year(c: str | Column) -> Column:
    return F.year(utc_clock(c)).cast("int")


def utc_month(c: str | Column) -> Column:
    return F.month(utc_clock(c)).cast("int")


def utc_year_month(c: str | Column) -> Column:
    """'yyyy-MM' label of an instant in UTC; null for a null instant."""
    return F.date_format(utc_clock(c), "yyyy-MM")


def share_pct(part: str | Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to one decimal; null when whole is 0."""
    return F.round(F.try_divide(col(part) * F.lit(100.0), whole), 1)


def reason_list(checks: list[tuple[str, Column]]) -> Column:
    """Ascending list of the codes whose condition holds (null counts as false).

    Built from concat and sort_array, which generate code, rather than from
    higher-order functions, which are evaluated row by row.
    """
    none = F.array().cast("array<string>")
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(code))).otherwise(none)
               for code, cond in checks]
    return F.sort_array(F.concat(*flagged))


def approx_distinct(column: str) -> Column:
    """Distinct non-null values, estimated by a mergeable sketch; exact to a few per mille for small groups."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, 14)), F.lit(0)).cast("bigint")
