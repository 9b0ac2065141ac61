"""Reports over the hand-checked twelve-row warehouse."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from golden import golden_staging
from workforce.plans import quality, reports, warehouse
from workforce.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse.build_star(golden_staging(spark)).warehouse()


def rows(df, key=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=key or (lambda r: tuple(str(v) for v in r)))


def test_table_counts_keep_null_education_rows(wh):
    counts = dict(rows(quality.audit_table_counts(wh)))
    assert counts == {"dim_employee": 12, "dim_job": 6, "fact_employee_snapshot": 12}


def test_raw_and_cleaned_outcome_spellings(spark, wh):
    raw = dict(rows(quality.audit_attrition_distribution(golden_staging(spark))))
    assert raw == {"No": 8, "Yes": 2, "Yes ": 1, "Unknown": 1}
    assert dict(rows(quality.audit_fact_distribution(wh))) == {"No": 8, "Yes": 3, "Unknown": 1}


def test_overall_and_department(wh):
    assert rows(reports.attrition_overall(wh)) == [(12, 3, D("25.00"))]
    assert rows(reports.attrition_by_department(wh)) == [
        ("Research", 5, 2, D("40.00")), ("Sales", 7, 1, D("14.29"))]


def test_jobrole_and_overtime(wh):
    assert rows(reports.attrition_by_jobrole(wh)) == [
        ("Research", "Director", 1, 0, D("0.00")), ("Research", "Scientist", 4, 2, D("50.00")),
        ("Sales", "Manager", 1, 0, D("0.00")), ("Sales", "Rep", 6, 1, D("16.67"))]
    assert rows(reports.attrition_by_overtime(wh)) == [
        ("No", 5, 1, D("20.00")), ("Yes", 7, 2, D("28.57"))]


def test_tenure_bands(wh):
    got = dict((r[0], r[1:]) for r in rows(reports.attrition_by_tenure_band(wh)))
    assert got == {"<1 year": (2, 1, D("50.00")), "1-2 years": (4, 2, D("50.00")),
                   "3-5 years": (2, 0, D("0.00")), "6-10 years": (2, 0, D("0.00")),
                   "10+ years": (2, 0, D("0.00"))}
    assert rows(reports.key_driver_tenure_band(wh)) == rows(reports.attrition_by_tenure_band(wh))


def test_executive_summary(wh):
    assert rows(reports.executive_summary(wh)) == [
        (12, 3, D("25.00"), D("4850.08"), D("5.08"), D("2.42"), D("2.33"))]


def test_key_driver_size_threshold(wh):
    assert rows(reports.key_driver_department_role(wh)) == []
    got = rows(reports.key_driver_department_role(wh, min_size=4))
    assert [(r[0], r[1]) for r in got] == [("Research", "Scientist"), ("Sales", "Rep")]


def test_key_driver_overtime_means(wh):
    assert rows(reports.key_driver_overtime(wh)) == [
        ("No", 5, 1, D("20.00"), D("2.80"), D("3.00")),
        ("Yes", 7, 2, D("28.57"), D("2.00"), D("2.00"))]


def test_segment_scores(wh):
    got = dict(rows(reports.segment_risk_scores(wh).select("EmployeeNumber", "risk_score")))
    assert got == {1: 90, 2: 80, 3: 60, 4: 50, 5: 30, 6: 20, 7: 10, 8: 0}


def test_segment_minus_action_is_zero_or_ten(wh):
    seg = dict(rows(reports.segment_risk_scores(wh).select("snapshot_id", "risk_score")))
    act = dict(rows(reports.action_risk_scores(wh).select("snapshot_id", "risk_score")))
    assert seg.keys() == act.keys()
    assert {seg[k] - act[k] for k in seg} <= {0, 10}


def test_risk_segments(wh):
    got = dict((r[0], r[1:]) for r in rows(reports.risk_segments_current_employees(wh)))
    assert got == {"High": (3, D("76.67"), D("2333.33"), D("1.00")),
                   "Medium": (2, D("40.00"), D("3250.00"), D("4.00")),
                   "Low": (3, D("10.00"), D("7333.67"), D("9.00"))}


def test_top_high_risk_order_and_ranks(wh):
    got = [tuple(r) for r in reports.top_high_risk_employees(wh).collect()]
    assert [r[0] for r in got] == [1, 2, 4, 3, 5, 6, 7, 8]
    assert [r[8] for r in got] == [80, 80, 50, 50, 30, 20, 0, 0]
    assert [r[9] for r in got] == [1, 1, 2, 2, 3, 4, 5, 5]
    first = [tuple(r) for r in reports.top_high_risk_employees(wh, k=1).collect()]
    assert [r[0] for r in first] == [1]


def test_grouped_reports_sum_to_overall(wh):
    total = rows(reports.attrition_overall(wh))[0][0]
    for report in (reports.attrition_by_department, reports.attrition_by_jobrole,
                   reports.attrition_by_overtime, reports.attrition_by_tenure_band):
        assert sum(r["employees"] for r in report(wh).collect()) == total


def test_empty_fact(spark, wh):
    empty = Warehouse(wh.dim_job, wh.dim_employee, wh.fact.limit(0))
    assert rows(reports.attrition_overall(empty)) == [(0, None, None)]
    assert rows(reports.attrition_by_department(empty)) == []
    assert rows(quality.audit_nulls(golden_staging(spark).limit(0))) == [
        (None, None, None, None)]


def test_staging_audit_on_empty_staging(spark):
    empty = golden_staging(spark).limit(0)
    got = sorted(map(tuple, quality.staging_audit(empty).collect()), key=str)
    assert got == sorted([("row_count", None, 0), ("nulls", "EmployeeNumber", 0),
                          ("nulls", "Department", 0), ("nulls", "JobRole", 0),
                          ("nulls", "MonthlyIncome", 0)], key=str)
