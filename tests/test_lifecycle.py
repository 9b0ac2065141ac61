"""End-to-end refresh: reruns add nothing, views follow the tables they read."""

from __future__ import annotations

from golden import GOLDEN_ROWS, golden_staging
from workforce.plans import jobs, views, warehouse
from workforce.sources import staging
from workforce.sources.tables import Warehouse


def test_refresh_twice_from_a_new_session_gives_the_same_summary(spark, sf001, tmp_path):
    root = str(tmp_path / "refresh")
    first = [tuple(r) for r in jobs.refresh_and_summarize(spark, sf001, root=root).collect()]
    second = [tuple(r) for r in
              jobs.refresh_and_summarize(spark.newSession(), sf001, root=root).collect()]
    assert first == second
    staged = staging.read_staging_table(spark, f"{root}/stg/staging").count()
    assert staged == jobs.audit_row_count(spark, sf001).first()[0]


def test_views_reflect_the_tables_after_publishing_again(spark, tmp_path):
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark, GOLDEN_ROWS[:6]), target)
    views.publish_views(Warehouse.built(spark, target))
    assert views.read_view(spark, "attrition_overall").first()["total_employees"] == 6
    warehouse.rebuild_warehouse(golden_staging(spark), target)
    views.publish_views(Warehouse.built(spark, target))
    assert views.read_view(spark, "attrition_overall").first()["total_employees"] == 12
    counts = dict(map(tuple, views.view_row_counts(
        spark, [views.VIEW_PREFIX + n for n in views.REPORT_VIEWS]).collect()))
    assert counts["v_top_high_risk_employees"] == 8
    assert counts["v_attrition_by_department"] == 2
