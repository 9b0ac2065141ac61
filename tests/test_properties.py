"""Property tests: Spark expressions against plain-Python brute force."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from workforce.functions import decimal_mean, int_text_fits, rate_pct


def python_round(num: int, den: int) -> Decimal | None:
    if den == 0:
        return None
    return (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_mean_matches_decimal_rounding(spark, rows):
    got = [r[0] for r in spark.createDataFrame(rows, "s long, n long")
           .select(decimal_mean("s", "n", 38)).collect()]
    # Python's Decimal divides with 28 significant digits, enough for these sizes.
    assert got == [python_round(s, n) for s, n in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1,
                max_size=60))
def test_rate_matches_decimal_rounding(spark, rows):
    rows = [(min(h, n), n) for h, n in rows]
    got = [r[0] for r in spark.createDataFrame(rows, "h long, n long")
           .select(rate_pct("h", "n").cast("decimal(12,2)")).collect()]
    assert got == [python_round(100 * h, n) for h, n in rows]


INT_PATTERN = re.compile(r"[+-]?[0-9]+")
texts = st.one_of(
    st.none(),
    st.integers(-2**40, 2**40).map(str),
    st.text(alphabet=" \t+-0123456789.,na/", max_size=14),
)


def python_fits(v: str | None) -> bool:
    if v is None:
        return True
    t = v.strip(" ")
    return bool(INT_PATTERN.fullmatch(t)) and -2**31 <= int(t) <= 2**31 - 1


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=80))
def test_integer_text_check_matches_brute_force(spark, values):
    rows = [(v,) for v in values]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(int_text_fits("s")).collect()]
    assert got == [python_fits(v) for v in values]
