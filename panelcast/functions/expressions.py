"""Column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  The NULL rules are deliberate: a missing
operand gives a missing result, and a division by zero or the log of a
non-positive number gives NULL rather than an infinity that would pass
later missing-value filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent.  Text such as NaN, inf, 1d or 0x1p3 does not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark would otherwise rank NaN above every number."""
    return F.nanvl(c, F.lit(None).cast("double"))


def month_start(c: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(c, "month")


def plain_number(text: Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number in range, else NULL."""
    t = F.trim(text)
    number = t.try_cast("double")
    return F.when(t.rlike(PLAIN_NUMBER) & (F.abs(number) < F.lit(float("inf"))), number)


def strict_date(text: Column) -> Column:
    """Parse YYYY-MM-DD text as a date; NULL when it is not a real calendar date."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def pct_change(x: Column, base: Column) -> Column:
    """(x / base - 1) * 100, NULL when either is NULL or the base is zero."""
    return (F.try_divide(x, base) - F.lit(1.0)) * F.lit(100.0)


def log_change(x: Column, prev: Column) -> Column:
    """100 * (ln x - ln prev), NULL unless both are positive."""
    return F.lit(100.0) * (safe_log(x) - safe_log(prev))


def safe_log(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def regime_flag(x: Column) -> Column:
    """Round half to even; keep the result as an integer only when it is 0 or 1."""
    r = F.bround(x, 0)
    return F.when(r.isin(0.0, 1.0), r.cast("int"))


def round_half_up(x: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` places half away from zero, as an exact decimal."""
    return x.cast(f"decimal(38,{scale})")


def to_decimal_18(x: Column) -> Column:
    """DECIMAL(38,18) storage form of a double; NaN, infinity or overflow give NULL."""
    finite = F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)
    return finite.try_cast("decimal(38,18)")


def latest_row_order(*leading: str) -> Column:
    """Ordering for "the latest row wins" among observations of one key.

    Rows compare by the ``leading`` columns (a date, ``created_at``); rows
    equal there prefer a non-NULL value, then the greater value, so the
    choice never depends on row order.
    """
    return F.struct(*[F.col(c) for c in leading], F.col("value").isNotNull(), F.col("value"))


def prefer_latest(order: list[str], rest: list[str]) -> Column:
    """Ordering that picks one row per key: greatest ``order`` columns first.

    Rows equal in ``order`` are told apart by the remaining columns, each
    preferring non-NULL and then the greater value, so duplicates that
    disagree resolve the same way on every run.
    """
    tail = [x for c in rest for x in (F.col(c).isNotNull(), F.col(c))]
    return F.struct(*[F.col(c) for c in order], *tail)
