"""Column expressions: exact rounding, text checks, cleaning, bands and buckets."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from workforce.functions import (
    blank_to_null,
    clean_flag,
    decimal_mean,
    flag_group,
    int_text_fits,
    rate_pct,
    risk_bucket,
    tenure_band,
    text_fits,
    trim_spaces,
)


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_rate_rounds_once_half_away_from_zero(spark):
    rows = [(1, 32), (201, 20000), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4)]
    got = one_col(spark, rows, "h long, n long", rate_pct("h", "n"))
    assert got == [D("3.13"), D("1.01"), D("33.33"), D("66.67"), D("0.00"), None, None]


def test_mean_rounds_exactly(spark):
    rows = [(23, 40), (50, 10001), (-29, 200), (29, 200), (0, 0)]
    got = one_col(spark, rows, "s long, n long", decimal_mean("s", "n", 12))
    assert got == [D("0.58"), D("0.00"), D("-0.15"), D("0.15"), None]


def test_integer_text_fits(spark):
    rows = [(" 12",), ("12 ",), ("+5",), ("-7",), ("12.0",), ("1,250",), ("n/a",), ("\t7",),
            ("4294967296",), ("2147483647",), ("-2147483648",), ("2147483648",), ("",),
            (None,), ("0000000000000000000012",)]
    got = one_col(spark, rows, "s string", int_text_fits("s"))
    assert got == [True, True, True, True, False, False, False, False,
                   False, True, True, False, False, True, True]


def test_text_fits_counts_characters(spark):
    rows = [("Yes",), ("Sometimes",), ("é" * 5,), (None,)]
    assert one_col(spark, rows, "s string", text_fits("s", 5)) == [True, False, True, True]


def test_trim_removes_spaces_only(spark):
    # Made-up labels: a leading tab and a trailing no-break space must survive.
    rows = [("  Sales ",), ("\tSales",), ("Sales ",), ("   ",), (None,)]
    assert one_col(spark, rows, "s string", trim_spaces("s")) == [
        "Sales", "\tSales", "Sales ", "", None]
    assert one_col(spark, rows, "s string", blank_to_null("s")) == [
        "Sales", "\tSales", "Sales ", None, None]


def test_flags(spark):
    rows = [(" Yes",), ("YES ",), ("yes",), ("nO",), ("Y",), ("Unknown ",), (None,)]
    assert one_col(spark, rows, "s string", clean_flag("s")) == [
        "Yes", "Yes", "Yes", "No", "Y", "Unknown", None]
    assert one_col(spark, rows, "s string", flag_group("s")) == [
        "Yes", "Yes", "Yes", "No", "Y", "Unknown ", None]


def test_tenure_band_edges(spark):
    rows = [(-1,), (0,), (1,), (2,), (3,), (5,), (6,), (10,), (11,), (None,)]
    assert one_col(spark, rows, "y int", tenure_band("y")) == [
        "<1 year", "<1 year", "1-2 years", "1-2 years", "3-5 years", "3-5 years",
        "6-10 years", "6-10 years", "10+ years", "10+ years"]


def test_risk_bucket_edges(spark):
    rows = [(90,), (60,), (59,), (30,), (29,), (0,)]
    assert one_col(spark, rows, "s int", risk_bucket("s")) == [
        "High", "High", "Medium", "Medium", "Low", "Low"]


def test_out_of_range_ratings_earn_nothing(spark):
    from workforce.functions import segment_risk_score
    df = spark.createDataFrame(
        [("No", 0, 5, 0, 2), ("no", 5, 0, 5, -1), ("YES", None, None, None, None)],
        "OverTime string, JobSatisfaction int, WorkLifeBalance int, "
        "EnvironmentSatisfaction int, YearsAtCompany int")
    assert [r[0] for r in df.select(segment_risk_score()).collect()] == [0, 10, 30]
    assert F is not None
