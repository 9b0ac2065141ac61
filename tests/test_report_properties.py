"""Relations that must hold between reports over the same warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workforce.functions.labels import is_flag_no
from workforce.plans import reports
from workforce.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.published(spark, sf001)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_key_driver_is_the_large_part_of_jobrole(wh):
    full = as_set(reports.attrition_by_jobrole(wh))
    large = as_set(reports.key_driver_department_role(wh))
    assert large == {r for r in full if r[2] >= 15}


def test_department_overtime_sums_to_department(wh):
    split = reports.attrition_by_department_overtime(wh).groupBy("Department").agg(
        F.sum("employees").alias("n"), F.sum("attrition_yes").alias("y"))
    whole = reports.attrition_by_department(wh).select(
        "Department", F.col("employees").alias("n"), F.col("attrition_yes").alias("y"))
    assert as_set(split) == as_set(whole)


def test_risk_segments_cover_joined_current_employees(wh):
    total = reports.risk_segments_current_employees(wh).agg(F.sum("employees")).first()[0]
    joined = reports.current_star_rows(wh).count()
    assert total == joined
    assert joined <= wh.fact.where(is_flag_no("Attrition")).count()


def test_risk_by_department_sums_to_segments(wh):
    by_dept = reports.risk_segments_by_department(wh).groupBy("risk_bucket").agg(
        F.sum("employees").alias("n"))
    segments = reports.risk_segments_current_employees(wh).select("risk_bucket", "employees")
    assert as_set(by_dept) == as_set(segments)


def test_top_list_is_the_head_of_the_action_scores(wh):
    top = [r["risk_score"] for r in reports.top_high_risk_employees(wh).collect()]
    best = [r[0] for r in reports.action_risk_scores(wh).orderBy(F.desc("risk_score"))
            .select("risk_score").limit(25).collect()]
    assert top == best


def test_prevalence_matches_the_scores(wh):
    prevalence = {r["rule"]: r["employees_flagged"]
                  for r in reports.risk_factor_prevalence(wh).collect()}
    scored = reports.current_star_rows(wh)
    assert prevalence["short_tenure"] == scored.where(F.col("YearsAtCompany") < 2).count()


def test_tenure_bands_sum_to_the_fact(wh):
    total = reports.attrition_by_tenure_band(wh).agg(F.sum("employees")).first()[0]
    assert total == wh.fact.count()


def test_readout_sections_in_order(wh):
    rows = reports.executive_readout(wh).collect()
    sections = [r["section"] for r in rows]
    assert sections[0] == "executive_summary"
    order = ["executive_summary", "top_department_role_drivers", "overtime_drivers_by_rate",
             "tenure_drivers_by_size"]
    assert sections == sorted(sections, key=order.index)
    roles = [r for r in rows if r["section"] == "top_department_role_drivers"]
    assert len(roles) <= 10
    assert [r["attrition_rate_pct"] for r in roles] == sorted(
        (r["attrition_rate_pct"] for r in roles), reverse=True)
    tenure = [r["employees"] for r in rows if r["section"] == "tenure_drivers_by_size"]
    assert tenure == sorted(tenure, reverse=True)
    summary = reports.executive_summary(wh).first()
    assert rows[0]["employees"] == summary["total_employees"]
