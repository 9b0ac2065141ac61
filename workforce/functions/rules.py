"""Business rules: tenure bands and the explainable risk scores.

Two rule sets exist.  The segment score (five rules, 0-90) groups current
employees into High, Medium and Low risk.  The action score (four rules,
0-80) ranks the employees on the high-risk action list; it leaves out
environment satisfaction, so the two scores differ by 0 or 10.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce.functions._col import as_col

# Tenure bands: (label, inclusive upper bound in years); anything above the
# last bound, or null, falls into the catch-all band.
TENURE_BANDS: list[tuple[str, int]] = [
    ("<1 year", 0),
    ("1-2 years", 2),
    ("3-5 years", 5),
    ("6-10 years", 10),
]
TENURE_CATCH_ALL = "10+ years"


# Age bands (label, inclusive upper bound) over the employee dimension.
AGE_BANDS: list[tuple[str, int]] = [
    ("<25", 24),
    ("25-34", 34),
    ("35-44", 44),
    ("45-54", 54),
]
AGE_CATCH_ALL = "55+"

# Monthly income bands (label, inclusive upper bound).
INCOME_BANDS: list[tuple[str, int]] = [
    ("<3000", 2999),
    ("3000-4999", 4999),
    ("5000-9999", 9999),
]
INCOME_CATCH_ALL = "10000+"
UNKNOWN_BAND = "unknown"


def band(value: Column | str, bands: Sequence[tuple[str, int]], catch_all: str,
         null_label: str | None = None) -> Column:
    """Label of the first band whose inclusive upper bound holds, else ``catch_all``.

    A null value gets ``null_label`` when given, otherwise ``catch_all``.
    """
    v = as_col(value)
    expr = F.when(v.isNull(), F.lit(null_label)) if null_label is not None else None
    for label, upper in bands:
        expr = (F.when(v <= upper, F.lit(label)) if expr is None
                else expr.when(v <= upper, F.lit(label)))
    return expr.otherwise(F.lit(catch_all)) if expr is not None else F.lit(catch_all)


def tenure_band(years: Column | str = "YearsAtCompany",
                bands: Sequence[tuple[str, int]] = TENURE_BANDS,
                catch_all: str = TENURE_CATCH_ALL) -> Column:
    """Band label for years at the company; null tenure falls into the catch-all band."""
    return band(years, bands, catch_all)


def age_band(age: Column | str = "Age") -> Column:
    return band(age, AGE_BANDS, AGE_CATCH_ALL, UNKNOWN_BAND)


def income_band(income: Column | str = "MonthlyIncome") -> Column:
    return band(income, INCOME_BANDS, INCOME_CATCH_ALL, UNKNOWN_BAND)


@dataclass(frozen=True)
class RiskRule:
    """One explainable rule: a name, its points, and the SQL condition that earns them."""

    name: str
    points: int
    condition: str

    def flag(self) -> Column:
        """True when the rule flags the row; a null input never flags."""
        return F.coalesce(F.expr(self.condition), F.lit(False))

    def score(self) -> Column:
        return F.when(self.flag(), F.lit(self.points)).otherwise(F.lit(0))


def _low_rating(name: str) -> str:
    # A low rating is exactly 1 or 2; out-of-range 0 and 5 earn nothing.
    return f"{name} IN (1, 2)"


OVERTIME = RiskRule("overtime", 30, "lower(trim(OverTime)) = 'yes'")
LOW_JOB_SATISFACTION = RiskRule("low_job_satisfaction", 20, _low_rating("JobSatisfaction"))
LOW_WORKLIFE_BALANCE = RiskRule("low_worklife_balance", 20, _low_rating("WorkLifeBalance"))
LOW_ENVIRONMENT_SATISFACTION = RiskRule(
    "low_environment_satisfaction", 10, _low_rating("EnvironmentSatisfaction"))
SHORT_TENURE = RiskRule("short_tenure", 10, "YearsAtCompany < 2")

SEGMENT_RULES: tuple[RiskRule, ...] = (
    OVERTIME,
    LOW_JOB_SATISFACTION,
    LOW_WORKLIFE_BALANCE,
    LOW_ENVIRONMENT_SATISFACTION,
    SHORT_TENURE,
)
ACTION_RULES: tuple[RiskRule, ...] = (
    OVERTIME,
    LOW_JOB_SATISFACTION,
    LOW_WORKLIFE_BALANCE,
    SHORT_TENURE,
)

# Risk buckets: (label, minimum score), highest first; below the last is Low.
RISK_BUCKETS: list[tuple[str, int]] = [("High", 60), ("Medium", 30)]
LOWEST_BUCKET = "Low"


def risk_score(rules: Sequence[RiskRule] = SEGMENT_RULES) -> Column:
    """Sum of the points of every rule that flags the row (an int)."""
    total = F.lit(0)
    for rule in rules:
        total = total + rule.score()
    return total.cast("int")


def segment_risk_score() -> Column:
    return risk_score(SEGMENT_RULES)


def action_risk_score() -> Column:
    return risk_score(ACTION_RULES)


def risk_bucket(score: Column | str = "risk_score",
                buckets: Sequence[tuple[str, int]] = RISK_BUCKETS,
                lowest: str = LOWEST_BUCKET) -> Column:
    """Bucket label for a score: the first bucket whose minimum it reaches."""
    s = as_col(score)
    expr = None
    for label, minimum in buckets:
        expr = (F.when(s >= minimum, F.lit(label)) if expr is None
                else expr.when(s >= minimum, F.lit(label)))
    return expr.otherwise(F.lit(lowest)) if expr is not None else F.lit(lowest)
