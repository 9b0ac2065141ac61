"""Warehouse builds: strict rejection, quarantine, keys and row-count properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_ROWS, golden_staging
from workforce.plans import quality, warehouse
from workforce.sources.tables import Warehouse
from workforce.sources.versions import current_version

# Made-up dirty rows: a repeated employee number, a null department and an
# over-long overtime flag.
DIRTY = [
    (11, "Sales", "Rep", "No", "Marketing", "No", 3, 3, 3, 4, 2100),
    (13, None, "Rep", "No", "Marketing", "No", 3, 3, 3, 4, 2100),
    (14, "Sales", "Rep", "Sometimes", "Marketing", "No", 3, 3, 3, 4, 2100),
]


def test_strict_rebuild_writes_when_valid(spark, tmp_path):
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark), target)
    built = Warehouse.built(spark, target)
    counts = dict(map(tuple, quality.audit_table_counts(built).collect()))
    assert counts == {"dim_employee": 12, "dim_job": 6, "fact_employee_snapshot": 12}
    assert quality.check_foreign_keys(built).count() == 0
    assert quality.check_unique_keys(built).count() == 0


def test_strict_rebuild_rejects_and_keeps_previous_tables(spark, tmp_path):
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark), target)
    with pytest.raises(warehouse.WarehouseValidationError) as err:
        warehouse.rebuild_warehouse(golden_staging(spark, GOLDEN_ROWS + DIRTY), target)
    assert set(err.value.violations) == {
        ("not_null", "Department", 1), ("unique", "EmployeeNumber", 1),
        ("length", "OverTime", 1)}
    assert Warehouse.built(spark, target).fact.count() == 12


def test_quarantine_build_keeps_valid_rows_only(spark, tmp_path):
    target = str(tmp_path / "dw")
    warehouse.build_with_quarantine(golden_staging(spark, GOLDEN_ROWS + DIRTY), target)
    sizes = dict(map(tuple, warehouse.table_sizes(spark, target).collect()))
    # Employee 11 appears twice, so both copies are quarantined with 13 and 14.
    assert sizes == {"dim_job": 6, "dim_employee": 11, "fact_employee_snapshot": 11,
                     "quarantine": 4}
    q = spark.read.parquet(f"{current_version(spark, target)}/quarantine.parquet")
    reasons = sorted((r["EmployeeNumber"], r["reason"], r["column_name"])
                     for r in q.select("EmployeeNumber", F.explode("reasons").alias("x"))
                     .select("EmployeeNumber", "x.reason", "x.column_name").collect())
    assert reasons == [(11, "duplicate", None), (11, "duplicate", None),
                       (13, "null", "Department"), (14, "too_long", "OverTime")]


def test_fact_keys_match_dimensions_and_rerun_is_stable(spark):
    stg = golden_staging(spark, GOLDEN_ROWS + DIRTY)
    a = warehouse.build_star(stg)
    b = warehouse.build_star(stg.repartition(5))
    assert sorted(map(tuple, a.fact.collect())) == sorted(map(tuple, b.fact.collect()))
    wh = a.warehouse()
    assert quality.check_foreign_keys(wh).count() == 0
    keys = [r[0] for r in wh.dim_employee.select("employee_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_staging_row_violations_one_row_per_reason(spark):
    stg = golden_staging(spark, GOLDEN_ROWS + DIRTY)
    got = sorted(map(tuple, quality.staging_row_violations(stg).collect()), key=str)
    assert got == sorted([(11, "duplicate", None), (11, "duplicate", None),
                          (13, "null", "Department"), (14, "too_long", "OverTime")], key=str)


def test_sf_counts_are_consistent(spark, sf001):
    from workforce.plans import jobs
    sizes = dict(map(tuple, jobs.build_warehouse_quarantine(spark, sf001).collect()))
    total = jobs.audit_row_count(spark, sf001).first()[0]
    assert sizes["dim_employee"] == sizes["fact_employee_snapshot"]
    assert sizes["fact_employee_snapshot"] + sizes["quarantine"] == total


def test_returned_star_can_be_read_after_the_build(spark, tmp_path):
    for build in (warehouse.rebuild_warehouse, warehouse.build_with_quarantine):
        star = build(golden_staging(spark, GOLDEN_ROWS[:6]), str(tmp_path / build.__name__))
        assert (star.fact.count(), star.quarantine.count()) == (6, 0) and star.dim_job.count() > 0
