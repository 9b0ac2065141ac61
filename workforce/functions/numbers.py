"""Exact decimal results and checks on numeric text.

Rates and means are reported as fixed-scale decimals, rounded once, halves
away from zero.  Spark's decimal ``avg`` and ``/`` round the quotient to six
places before any final cast, so a value such as 50/10001 would round twice
(0.004999 -> 0.005000 -> 0.01).  Here the rounding is done in integer
arithmetic instead:

    units = (2 * 10**scale * |a| + b) div (2 * b),   negated when a < 0

which is the true quotient rounded half away from zero.  ``a`` is widened to
``decimal(38,0)`` so that sums over very large tables cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce.functions._col import as_col
from workforce.schema import INT32_MAX, INT32_MIN

WIDE = "decimal(38,0)"


def quotient_sql(num: str, den: str, precision: int, scale: int = 2) -> str:
    """:func:`exact_quotient` of two SQL expressions, as SQL text."""
    factor = 10**scale
    a, b = f"CAST({num} AS {WIDE})", f"CAST({den} AS {WIDE})"
    units = f"((abs({a}) * {2 * factor} + {b}) div ({b} * 2))"
    return (f"CASE WHEN {b} > 0 THEN CAST(CAST(CASE WHEN {a} < 0 THEN -{units} ELSE {units} END"
            f" AS {WIDE}) / CAST({factor} AS {WIDE}) AS decimal({precision},{scale})) END")


def exact_quotient(num: Column | str, den: Column | str, precision: int, scale: int = 2) -> Column:
    """``num / den`` rounded once, halves away from zero, as ``decimal(precision, scale)``.

    Null when ``den`` is zero or null, or when ``num`` is null.  ``den`` must
    be non-negative (a count).  Column names are turned into one SQL
    expression, which keeps plan building cheap.
    """
    factor = 10**scale
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(quotient_sql(num, den, precision, scale))
    a = as_col(num).cast(WIDE)
    b = as_col(den).cast(WIDE)
    units = F.call_function("div", F.abs(a) * F.lit(2 * factor) + b, b * F.lit(2))
    signed = F.when(a < 0, -units).otherwise(units).cast(WIDE)
    value = signed / F.lit(factor).cast(WIDE)
    return F.when(b > 0, value.cast(f"decimal({precision},{scale})"))


def rate_pct(hits: Column | str, total: Column | str) -> Column:
    """``100 * hits / total`` as ``decimal(5,2)``; null when total is zero."""
    if isinstance(hits, str) and isinstance(total, str):
        return exact_quotient_scaled(hits, total, 100, precision=5)
    return exact_quotient(as_col(hits).cast(WIDE) * F.lit(100), total, precision=5)


def exact_quotient_scaled(num: str, den: str, multiplier: int, precision: int,
                          scale: int = 2) -> Column:
    """``multiplier * num / den`` for non-negative named columns, rounded once."""
    factor = 10**scale
    a, b = f"CAST({num} AS {WIDE})", f"CAST({den} AS {WIDE})"
    units = f"(({a} * {2 * factor * multiplier} + {b}) div ({b} * 2))"
    return F.expr(f"CASE WHEN {b} > 0 THEN CAST(CAST({units} AS {WIDE}) / CAST({factor} AS {WIDE})"
                  f" AS decimal({precision},{scale})) END")


def decimal_mean(total: Column | str, count: Column | str, precision: int) -> Column:
    """Mean from an exact sum and a non-null count, as ``decimal(precision, 2)``."""
    return exact_quotient(total, count, precision=precision)


def int_text_fits(c: Column | str) -> Column:
    """True when text is, without surrounding spaces, a signed 32-bit integer.

    Accepts an optional sign and digits only: ``12.0``, ``1,250`` and ``n/a``
    do not fit, `` 12`` does.  Null fits.  The pattern is checked first
    because ``try_cast`` alone would also accept tabs and fractions.
    """
    t = F.trim(as_col(c))
    ok = t.rlike(r"^[+-]?[0-9]+\z") & t.try_cast("bigint").between(INT32_MIN, INT32_MAX)
    return as_col(c).isNull() | F.coalesce(ok, F.lit(False))


def parse_int_text(c: Column | str, target: str = "int") -> Column:
    """Parse integer text that passes :func:`int_text_fits`; null otherwise."""
    return F.when(int_text_fits(c), F.trim(as_col(c)).try_cast(target))


def text_fits(c: Column | str, max_len: int) -> Column:
    """True when text has at most ``max_len`` characters; null fits."""
    return as_col(c).isNull() | (F.length(as_col(c)) <= max_len)
