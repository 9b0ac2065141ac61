"""Wide rows are shuffled no more often than a job needs, and results don't depend on how they are joined."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_ROWS, golden_staging
from workforce.operators import joins
from workforce.plans import model, named, quality, refresh, warehouse
from workforce.sources import staging_merge, versions
from workforce.sources.tables import Warehouse, read_feed, read_staging

REPEATED = [*GOLDEN_ROWS, GOLDEN_ROWS[2], GOLDEN_ROWS[2]]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def unmeasured(spark):
    """Spark broadcasts nothing by itself, as with tables too large for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_numbers_are_found_without_moving_staging(spark, unmeasured, monkeypatch):
    flagged = quality.with_duplicate_flag(golden_staging(spark, REPEATED))
    assert "Exchange hashpartitioning" not in plan(flagged)
    few = rows(flagged)
    monkeypatch.setattr(quality, "FEW_NUMBERS", 0)
    assert rows(quality.with_duplicate_flag(golden_staging(spark, REPEATED))) == few
    assert sum(r[-1] for r in few) == 3


def test_only_employee_numbers_are_sorted_for_keys(spark, monkeypatch):
    sorted_columns, assign = [], warehouse.assign_sequential_keys

    def watched(df, order, *args, **options):
        sorted_columns.append((df.columns, list(order)))
        return assign(df, order, *args, **options)

    monkeypatch.setattr(warehouse, "assign_sequential_keys", watched)
    star = warehouse.build_star(golden_staging(spark))
    assert sorted_columns and all(columns == order for columns, order in sorted_columns)
    assert [r.employee_key for r in star.dim_employee.orderBy("EmployeeNumber").collect()] == list(range(1, 13))


def test_rows_find_their_job_without_moving(spark, unmeasured, monkeypatch):
    valid = warehouse.valid_staging(golden_staging(spark))
    jobs = warehouse.build_dim_job(valid)
    found = warehouse.lookup_job_keys(valid, jobs)
    assert "SortMergeJoin" not in plan(found)
    few = rows(found)
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    assert rows(warehouse.lookup_job_keys(valid, jobs)) == few


def test_fact_rows_meet_their_employee_without_job_labels(spark, unmeasured):
    fact = warehouse.build_star(golden_staging(spark)).fact
    shuffled = re.findall(r"Exchange hashpartitioning\(EmployeeNumber.*\n(.*)", plan(fact))
    assert shuffled and not any("JobRole" in below for below in shuffled)


def test_published_tables_are_named_without_a_copy(spark, tmp_path, sf001):
    root = str(tmp_path / "named")
    assert named.rebuild_named_warehouse(spark, sf001, root, prefix="n3_").count() == 14
    assert versions.current_version(spark, f"{root}/warehouse").endswith("1")


def test_loaded_fact_rows_are_numbered_by_their_keys_alone(spark, tmp_path, monkeypatch):
    seen, number = [], refresh.assign_sequential_keys
    monkeypatch.setattr(refresh, "assign_sequential_keys",
                        lambda df, *args: seen.append(df.columns) or number(df, *args))
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark), target)
    refresh.update_fact(golden_staging(spark), target)
    assert seen == [["employee_key", "EmployeeNumber"]]
    assert [r.snapshot_id for r in Warehouse.built(spark, target).fact.orderBy("employee_key").collect()] == list(range(13, 25))


def test_a_preview_aggregates_no_column_values(spark):
    wh = warehouse.build_star(golden_staging(spark)).warehouse()
    changed = golden_staging(spark, GOLDEN_ROWS[1:]).withColumn(
        "Age", F.when(F.col("EmployeeNumber") == 3, 99).otherwise(F.col("Age")))
    preview = refresh.preview_refresh(warehouse.valid_staging(changed), wh)
    assert "min(Age" not in plan(preview)
    assert rows(preview) == [(1, "removed", None), (3, "changed", ["Age"])]


def test_kept_keys_join_jobs_without_moving_rows(spark, unmeasured):
    valid = warehouse.valid_staging(golden_staging(spark))
    jobs = warehouse.build_dim_job(valid)
    matched = refresh._match_jobs(valid, jobs)
    assert "SortMergeJoin" not in plan(matched) and matched.where("job_key IS NULL").isEmpty()


def test_a_feed_run_writes_no_staging_rows(spark, tmp_path, sf001):
    root = str(tmp_path / "merged")
    staging_merge.start_staging(spark, read_staging(spark, sf001), root)
    first = versions.newest_with(spark, root, staging_merge.TABLE)
    staging_merge.apply_feed(spark, read_feed(spark, sf001), root)
    assert versions.newest_with(spark, root, staging_merge.TABLE) == first
    assert not versions.newest_with(spark, root, staging_merge.RECORDS).startswith(first.rpartition("/")[0])


def test_the_model_joins_the_warehouse_once(spark, sf001):
    assert "Join" not in plan(model.attrition_propensity(Warehouse.published(spark, sf001)).scored)
