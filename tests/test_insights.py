"""KPI cube, pay gaps, rule odds, monthly turnover and label spellings against plain Python over the same rows."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from workforce.functions.rules import SEGMENT_RULES
from workforce.plans import history, insights, reports, spellings
from workforce.sources.tables import Warehouse, read_feed, read_staging


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def flag(text):
    return {"yes": "Yes", "no": "No"}.get((text or "").strip(" ").lower(), text)


def rounded(numerator, denominator):
    return (Decimal(numerator) / Decimal(denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP) if denominator else None


def test_cube_counts_every_combination(spark, folder):
    wh = Warehouse.published(spark, folder)
    jobs = {r.job_key: r for r in wh.dim_job.collect()}
    bands = {r.snapshot_id: r.tenure_band for r in reports.employee_tenure_bands(wh).collect()}
    groups = defaultdict(list)
    for r in wh.fact.collect():
        if job := jobs.get(r.job_key):
            values = (job.Department, job.JobRole, flag(job.OverTime), bands[r.snapshot_id])
            for kept in product((True, False), repeat=4):
                groups[tuple(v if k else None for v, k in zip(values, kept))].append(r)
    want = {}
    for key, rows in groups.items():
        left = sum(flag(r.Attrition) == "Yes" for r in rows)
        means = []
        for column in ("MonthlyIncome", "YearsAtCompany", "WorkLifeBalance", "JobSatisfaction"):
            known = [r[column] for r in rows if r[column] is not None]
            means.append(rounded(sum(known), len(known)))
        want[key] = (len(rows), left, rounded(100 * left, len(rows)), *means)
    got = insights.dashboard_kpi_cube(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_pay_gap_to_the_median_of_peers(spark, folder):
    wh = Warehouse.published(spark, folder)
    scores = {(r.snapshot_id, r.EmployeeNumber): r for r in reports.segment_risk_scores(wh).collect()}
    rows = [r for r in reports.current_star_rows(wh).collect() if r.MonthlyIncome is not None]
    peers = defaultdict(list)
    for r in rows:
        peers[r.Department, r.JobRole, r.JobLevel].append(r.MonthlyIncome)
    medians = {key: statistics.median(incomes) for key, incomes in peers.items()}
    want = Counter()
    for r in rows:
        median, score = medians[r.Department, r.JobRole, r.JobLevel], scores[r.snapshot_id, r.EmployeeNumber]
        if score.risk_bucket == "High" and r.MonthlyIncome < median:
            want[r.snapshot_id, r.EmployeeNumber, r.Department, r.JobRole, r.JobLevel, score.risk_score,
                 r.MonthlyIncome, float(median), float(median - r.MonthlyIncome)] += 1
    assert Counter(map(tuple, insights.high_risk_pay_gap(spark, folder).collect())) == want


def test_rule_odds_leave_no_slope(spark, folder):
    """At the maximum, each weight equals the leavers a rule flags beyond those expected."""
    wh = Warehouse.published(spark, folder)
    got = {r.rule: r for r in insights.risk_rule_odds(spark, folder).collect()}
    assert [(r.name, r.points) for r in SEGMENT_RULES] == [(r.rule, r.points) for r in got.values()]
    star = [r for r in reports.star_rows(wh).select(
        "Attrition", *[rule.flag().alias(rule.name) for rule in SEGMENT_RULES]).collect()
        if flag(r.Attrition) in ("Yes", "No")]
    weights = {name: math.log(r.odds_ratio) for name, r in got.items()}
    scores = [(sum(w for name, w in weights.items() if r[name]), flag(r.Attrition) == "Yes", r) for r in star]
    low, high = -50.0, 50.0
    for _ in range(100):  # the constant for which as many are expected to leave as did
        middle = (low + high) / 2
        expected = sum(1 / (1 + math.exp(-middle - s)) for s, _, _ in scores)
        low, high = (middle, high) if expected < sum(left for _, left, _ in scores) else (low, middle)
    for name, weight in weights.items():
        surplus = sum(left - 1 / (1 + math.exp(-low - s)) for s, left, r in scores if r[name])
        assert surplus == pytest.approx(weight, abs=1e-4)


def test_rule_odds_without_contrast(spark, sf001):
    wh = Warehouse.published(spark, sf001)
    stayed = Warehouse(wh.dim_job, wh.dim_employee, wh.fact.where("Attrition = 'No'"))
    assert [r.odds_ratio for r in insights.rule_odds(stayed).collect()] == [None] * 5


def test_turnover_month_by_month(spark, folder):
    people = defaultdict(list)
    for r in history.employee_states(read_feed(spark, folder)).collect():
        people[r.EmployeeNumber].append((r.extracted_at, r.Department, r.Attrition))
    months = sorted({(at.year, at.month) for states in people.values() for at, _, _ in states})
    (year, month), last, want = months[0], months[-1], {}
    while (year, month) <= last:
        headcount, leavers = Counter(), Counter()
        for states in people.values():
            states.sort(key=lambda s: s[0])
            past = [s for s in states if (s[0].year, s[0].month) <= (year, month)]
            if past and past[-1][2] == "No":
                headcount[past[-1][1]] += 1
            for before, state in zip([None, *past], past):
                if (state[0].year, state[0].month) == (year, month) and state[2] == "Yes" and (
                        before is None or before[2] != "Yes"):
                    leavers[state[1]] += 1
        for department in headcount.keys() | leavers.keys():
            h, n = headcount[department], leavers[department]
            want[year, month, department] = (h, n, rounded(100 * n, h + n))
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    got = insights.monthly_turnover(spark, folder).collect()
    assert all(r.month.day == 1 for r in got) and len(got) == len(want)
    assert {(r.month.year, r.month.month, r.Department): tuple(r)[2:] for r in got} == want


def test_turnover_of_an_empty_feed(spark, sf001):
    assert insights.turnover_by_month(history.employee_states(read_feed(spark, sf001).limit(0))).isEmpty()


def test_spellings_share_the_most_frequent_form(spark, folder):
    rows = read_staging(spark, folder).collect()
    for_column = {r.column_name for r in spellings.unify_label_spellings(spark, folder).collect()}
    want = {}
    for column in for_column:
        counts = Counter(r[column] for r in rows if r[column] is not None)
        forms = Counter()
        for value, n in counts.items():
            forms[value.strip()] += n
        for value, n in counts.items():
            same = [f for f in forms if f.lower() == value.strip().lower()]
            want[column, value] = (min(same, key=lambda f: (-forms[f], f)) or None, n)
    got = {(r.column_name, r.value): (r.label, r.rows) for r in spellings.unify_label_spellings(spark, folder).collect()}
    assert len(for_column) == 8 and got == want


def test_spellings_of_odd_values(spark):
    # Made-up labels: a no-break space, a tab, a blank value and a tie.
    values = ["Sales", "sales ", "\tSALES", "Sales ", "  ", "", None, "b", "B", "In  ner"]
    stg = spark.createDataFrame([(v,) for v in values], "Department string")
    got = {r.value: r.label for r in spellings.label_spellings(stg, ("Department",)).collect()}
    assert got == {"Sales": "Sales", "sales ": "Sales", "\tSALES": "Sales", "Sales ": "Sales", "  ": None,
                   "": None, "b": "B", "B": "B", "In  ner": "In  ner"}
