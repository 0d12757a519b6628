"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a month whose date is missing; it is a real group that sorts last.
UNKNOWN_MONTH = "NaT"

# Days-on-market buckets: right-closed intervals (low, high] and their labels.
# A value of 0 falls in no bucket.
DOM_BUCKETS = [
    (0, 7, "0-7 days"),
    (7, 30, "8-30 days"),
    (30, 90, "31-90 days"),
    (90, None, "90+ days"),
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even on the binary value: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a NULL or zero divisor (never infinity)."""
    return F.try_divide(col_of(num), col_of(den))


def month_key(date_col: str | Column, unknown: str = UNKNOWN_MONTH) -> Column:
    """``yyyy-MM`` of a date, or the unknown-month label when it is NULL."""
    return F.coalesce(F.date_format(col_of(date_col), "yyyy-MM"), F.lit(unknown))


def flag(cond: Column) -> Column:
    """A boolean flag that is false, never NULL, when the test is unknown."""
    return F.coalesce(cond, F.lit(False))


def any_of(flags: list[Column]) -> Column:
    return reduce(or_, flags) if flags else F.lit(False)


def dom_bucket(dom: str | Column = "DaysOnMarket") -> Column:
    """Right-closed days-on-market bucket label; 0, negatives and NULL give NULL."""
    d = col_of(dom)
    expr = None
    for low, high, label in DOM_BUCKETS:
        cond = d > low if high is None else (d > low) & (d <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def dom_bucket_order(bucket: str | Column = "dom_bucket") -> Column:
    """1-based position of a bucket label, for sorting in bucket order."""
    b = col_of(bucket)
    expr = None
    for i, (_, _, label) in enumerate(DOM_BUCKETS, start=1):
        expr = F.when(b == label, i) if expr is None else expr.when(b == label, i)
    return expr


def exact_mean(c: str | Column, decimals: int) -> Column:
    """Mean that does not depend on summation order.

    Values with at most ``decimals`` fractional digits are scaled to integers and
    summed as longs, which is exact and associative; the quotient is taken in
    decimal arithmetic and only then converted to double. A plain ``avg`` of
    doubles can change its last bits with the partitioning, which flips ties
    after rounding.
    """
    x = col_of(c)
    scaled = F.rint(x * F.lit(float(10**decimals))).cast("long")
    total = F.sum(scaled).cast("decimal(20,0)")
    denom = (F.count(x) * F.lit(10**decimals)).cast("decimal(18,0)")
    return F.when(F.count(x) > 0, (total / denom).cast("double"))


def numeric_text(c: str | Column) -> Column:
    """Parse trimmed text that is a plain decimal number; anything else is NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date in one explicit format; unparseable text gives NULL."""
    return F.try_to_date(F.trim(col_of(c)), fmt)
