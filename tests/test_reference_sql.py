"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

import oracle
from workforce.plans import jobs
from workforce.plans import sql as reference_sql

ORDERED = {"tenure_drivers_by_size", "overtime_drivers_by_rate", "top_department_role_drivers",
           "top_high_risk_employees", "quarantine_summary"}
# Jobs whose input is prepared outside the library (stream replay, older staging rows).
PREPARED_ELSEWHERE = {"stream_stage_feed", "stream_feed_audit",
                      "stream_feed_attrition_by_department", "reload_staging_replace"}
NAMES = [n for n in reference_sql.available() if n not in PREPARED_ELSEWHERE]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    oracle.assert_same(df, sf001, reference_sql.load(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    oracle.assert_same(df, odd, reference_sql.load(name), ordered=name in ORDERED)
