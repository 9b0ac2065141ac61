"""Versioned tables, lasting names and guarded loads: what others see while jobs fail or overlap."""

from __future__ import annotations

import decimal
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_ROWS, golden_staging
from workforce.plans import named, views, warehouse
from workforce.sources import staging, versions
from workforce.sources.tables import Warehouse


def failing(df):
    """``df`` with a column that raises an error once rows are written; made up for the tests."""
    first = df.columns[0]
    return df.withColumn(first, F.when(F.rand() < 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col(first)))


@pytest.mark.parametrize("broken", range(3))
def test_a_failed_write_leaves_the_old_warehouse_in_force(spark, tmp_path, broken):
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark, GOLDEN_ROWS[:6]), target)
    before = versions.current_version(spark, target)
    tables = dict(list(warehouse.build_star(golden_staging(spark)).tables().items())[:3])
    name = list(tables)[broken]
    with pytest.raises(Exception, match="made-up failure"):
        versions.publish_version(spark, target, tables | {name: failing(tables[name])})
    assert versions.current_version(spark, target) == before
    assert Warehouse.built(spark, target).fact.count() == 6
    assert not list((tmp_path / "dw" / "_workforce").iterdir())
    warehouse.rebuild_warehouse(golden_staging(spark), target)
    assert Warehouse.built(spark, target).fact.count() == 12


def test_of_two_publishers_from_one_version_the_second_is_refused(spark, tmp_path, monkeypatch):
    target, one = str(tmp_path / "t"), spark.range(1)
    versions.publish_version(spark, target, {"a": one})
    with monkeypatch.context() as patched:  # both saw version 1 before either published
        patched.setattr(versions, "_numbers", lambda *_: [1])
        versions.publish_version(spark, target, {"a": spark.range(2)})
        with pytest.raises(versions.VersionConflict):
            versions.publish_version(spark, target, {"a": spark.range(3)})
    assert spark.read.parquet(f"{versions.current_version(spark, target)}/a.parquet").count() == 2


def test_simultaneous_loads_add_each_row_once(spark, tmp_path):
    source, stg = str(tmp_path / "landed"), str(tmp_path / "staging")
    golden_staging(spark).write.parquet(source)
    staging.stage_copy(golden_staging(spark).limit(0)).write.parquet(stg)
    with ThreadPoolExecutor(4) as pool:
        done = list(pool.map(lambda _: staging.load_staging_once(spark.newSession(), source, stg), range(4)))
    assert sum(done) == 1 and staging.read_staging_table(spark, stg).count() == 12


def test_a_broken_load_leaves_no_rows_and_no_lock(spark, tmp_path, monkeypatch):
    source, stg = str(tmp_path / "landed"), str(tmp_path / "staging")
    golden_staging(spark).write.parquet(source)
    copy = staging.stage_copy
    with monkeypatch.context() as patched:
        patched.setattr(staging, "stage_copy", lambda rows: failing(copy(rows)))
        with pytest.raises(Exception, match="made-up failure"):
            staging.load_staging_once(spark, source, stg)
    assert staging.is_empty_table(spark, stg)
    assert staging.load_staging_once(spark, source, stg)
    assert staging.read_staging_table(spark, stg).count() == 12


def test_named_reports_equal_the_reports_and_follow_a_rebuild(spark, tmp_path, sf001):
    root = str(tmp_path / "named")
    found = {r.object_name: r for r in named.rebuild_named_warehouse(spark, sf001, root, prefix="n1_").collect()}
    built = Warehouse.built(spark, f"{root}/warehouse")
    assert len(found) == 14 and found["dw.fact_employee_snapshot"].rows == built.fact.count()
    assert found["rpt.v_attrition_overall"].employees == built.fact.count()
    assert found["dw.dim_job"].employees is None
    reader = spark.newSession()
    for report, build in views.REPORT_VIEWS.items():
        by_name, direct = reader.table(f"n1_rpt.v_{report}"), build(built)
        assert by_name.columns == direct.columns

        def rows(df):
            return sorted((tuple(float(v) if isinstance(v, decimal.Decimal) else v for v in r) for r in df.collect()), key=str)

        assert rows(by_name) == rows(direct), report


def test_named_reports_of_an_empty_warehouse(spark, tmp_path):
    target = str(tmp_path / "dw")
    staging.ensure_layers(spark, str(tmp_path), "n2_")
    warehouse.rebuild_warehouse(golden_staging(spark).limit(0), target)
    named.attach_tables(spark, target, "n2_")
    named.publish_named_views(spark, "n2_")
    found = {r.object_name: (r.rows, r.employees) for r in named.named_contents(spark.newSession(), "n2_").collect()}
    assert found["rpt.v_executive_summary"] == (1, 0) and found["rpt.v_attrition_by_department"] == (0, None)
