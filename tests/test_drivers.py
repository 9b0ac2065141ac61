"""Retention and driver strength against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from workforce.plans import drivers
from workforce.sources.tables import Warehouse


def outcome(flag):
    return {"yes": 1, "no": 0}.get((flag or "").strip(" ").lower())


@pytest.fixture(scope="module")
def small(odd, spark):
    return Warehouse.published(spark, odd)


def test_retention_equals_a_step_by_step_estimate(spark, small, odd):
    departments = {r.job_key: r.Department for r in small.dim_job.collect()}
    people = {}
    for r in small.fact.collect():
        if r.job_key in departments and outcome(r.Attrition) is not None and r.YearsAtCompany is not None:
            people.setdefault(departments[r.job_key], []).append((max(0, r.YearsAtCompany), outcome(r.Attrition)))
    want = {}
    for department, rows in people.items():
        share = 1.0
        for year in sorted({y for y, _ in rows}):
            at_risk, leavers = sum(y >= year for y, _ in rows), rows.count((year, 1))
            share *= 1 - leavers / at_risk
            want[department, year] = (at_risk, leavers, pytest.approx(share))
    got = drivers.retention_curve(spark, odd).collect()
    assert want and {(r.Department, r.years): (r.at_risk, r.leavers, r.retained_share) for r in got} == want


def test_driver_strength_equals_the_contingency_table(spark, small, odd):
    star = small.fact.join(small.dim_job, "job_key").join(small.dim_employee, "employee_key").collect()
    star = [r for r in star if outcome(r.Attrition) is not None]
    got = {r.attribute: r for r in drivers.attrition_driver_strength(spark, odd).collect()}
    assert len(got) == 31
    n, left = len(star), sum(outcome(r.Attrition) for r in star)
    for name in ("OverTime", "Gender", "MonthlyIncome"):
        cells = Counter((r[name], outcome(r.Attrition)) for r in star)
        sizes = Counter(r[name] for r in star)
        chi = sum((cells[v, o] - size * part / n) ** 2 / (size * part / n)
                  for v, size in sizes.items() for o, part in ((1, left), (0, n - left)))
        want = math.sqrt(max(0, chi / n - (len(sizes) - 1) / (n - 1)) / (1 - 1 / (n - 1)))
        assert (got[name].groups, got[name].strength) == (len(sizes), pytest.approx(want, abs=1e-9))


def test_attributes_without_known_outcomes(spark, sf001):
    wh = Warehouse.published(spark, sf001)
    unknown = Warehouse(wh.dim_job, wh.dim_employee, wh.fact.limit(0))
    found = drivers.driver_strength(unknown).collect()
    assert len(found) == 31 and {(r.groups, r.strength) for r in found} == {(0, 0.0)}
