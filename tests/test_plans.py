"""Physical plans stay distributed and JVM-side."""

from __future__ import annotations

from workforce.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_or_nested_loops(spark, sf001):
    for name in ["attrition_by_department", "risk_segments_current_employees",
                 "top_high_risk_employees", "staging_row_violations", "check_types_feed",
                 "executive_summary", "attrition_by_gender"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                    "CartesianProduct"):
            assert bad not in text, (name, bad)


def test_dimension_reports_aggregate_before_the_join(spark, sf001):
    text = spark.sparkContext._jvm.java.lang.String(
        jobs.attrition_by_department(spark, sf001)._jdf.queryExecution().optimizedPlan()
        .toString())
    lines = str(text).splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    assert any("Aggregate" in line for line in lines[join_at + 1:])


def test_top_k_avoids_a_global_sort(spark, sf001):
    text = plan(jobs.top_high_risk_employees(spark, sf001))
    assert "TakeOrderedAndProject" in text or "TopK" in text


def test_per_department_top_k_limits_before_shuffle(spark, sf001):
    text = plan(jobs.top_high_risk_by_department(spark, sf001))
    assert "WindowGroupLimit" in text


def test_scans_prune_columns(spark, sf001):
    df = jobs.attrition_by_tenure_band(spark, sf001)
    text = plan(df)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("MonthlyRate" not in line for line in read_schema)
