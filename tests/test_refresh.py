"""Merged staging, histories and warehouse refreshes against step-by-step Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_ROWS, golden_staging
from workforce.plans import history, refresh, warehouse
from workforce.schema import DIM_EMPLOYEE_COLUMNS, FACT_COLUMNS, JOB_ATTRIBUTES, STAGING_NAMES
from workforce.sources import staging_merge
from workforce.sources.feed import staged_lines, with_failures
from workforce.sources.tables import Warehouse, read_feed, read_staging
from workforce.sources.versions import current_version, publish_version


def fitting_lines(feed) -> list:
    lines = staged_lines(with_failures(feed), keep=("extracted_at",)).where("EmployeeNumber IS NOT NULL").collect()
    return sorted(lines, key=lambda r: (r.extracted_at, r.source_file.encode(), r.line_no))


def plain(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_merged_staging_holds_the_newest_record_in_any_order(spark, tmp_path, folder):
    feed, base = read_feed(spark, folder), read_staging(spark, folder)
    newest = {r.EmployeeNumber: tuple(r[c] for c in STAGING_NAMES) for r in fitting_lines(feed)}
    expected = plain([r for r in base.collect() if r.EmployeeNumber not in newest] + list(newest.values()))
    files = [r[0] for r in feed.select("source_file").distinct().orderBy("source_file").collect()]
    random.Random(1).shuffle(files)
    root = str(tmp_path / "merged")
    staging_merge.start_staging(spark, base, root)
    for part in (files[::2], files[1::2], files[::2]):
        staging_merge.apply_feed(spark, feed.where(F.col("source_file").isin(part)), root)
    assert plain(staging_merge.read_merged(spark, root).select(*STAGING_NAMES).collect()) == expected


def test_histories_equal_a_walk_over_the_states(spark, folder):
    feed = read_feed(spark, folder)
    states = defaultdict(dict)
    cleaned = {tuple(r) for r in history.employee_states(feed).collect()}
    for r in cleaned:
        states[r[0]][r[1]] = r[2:]
    assert {(r.EmployeeNumber, r.extracted_at) for r in fitting_lines(feed)} == {r[:2] for r in cleaned}
    expected = []
    for number, dated in states.items():
        periods = []
        for moment in sorted(dated):
            if not periods or periods[-1][1] != dated[moment]:
                periods.append((moment, dated[moment]))
        for (start, state), end in zip(periods, [*(p[0] for p in periods[1:]), None]):
            expected.append((number, start, end, *state))
    assert plain(history.employee_history(spark, folder).collect()) == plain(expected)


def test_a_returning_state_starts_a_new_period(spark):
    rows = [(7, day, "Sales" if day % 4 < 2 else None) for day in range(8)]
    states = spark.createDataFrame(rows, "EmployeeNumber long, day int, Department string").select(
        "EmployeeNumber", F.timestamp_seconds(F.col("day") * 86400).alias("extracted_at"),
        *[F.col(c) if c == "Department" else F.lit(None).cast("int").alias(c) for c in history.STATE])
    found = history.employee_periods(states).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.Department) for r in found] == [
        (1, 3, "Sales"), (3, 5, None), (5, 7, "Sales"), (7, None, None)]


def test_previewed_changes_equal_a_comparison_by_hand(spark, folder):
    valid, wh = warehouse.valid_staging(read_staging(spark, folder)), Warehouse.published(spark, folder)
    new = {r.EmployeeNumber: r.asDict() for r in valid.collect()}
    jobs = {r.job_key: r.asDict() for r in wh.dim_job.collect()}
    facts, old = defaultdict(list), defaultdict(list)
    for r in wh.fact.collect():
        facts[r.employee_key].append(r.asDict() | jobs.get(r.job_key, {}))
    for r in wh.dim_employee.where("EmployeeNumber IS NOT NULL").collect():
        old[r.EmployeeNumber] += [r.asDict() | fact for fact in facts[r.employee_key] or [{}]]
    expected = []
    for number in new.keys() | old.keys():
        if number not in old or number not in new:
            expected.append((number, "removed" if number in old else "added", None))
        elif changed := sorted({c for row in old[number] for c in refresh.COMPARED if row.get(c) != new[number][c]}):
            expected.append((number, "changed", changed))
    assert len(refresh.COMPARED) == 32
    assert plain(refresh.preview_warehouse_refresh(spark, folder).collect()) == plain(expected)


def test_rebuilds_keep_published_keys(spark, tmp_path):
    target = str(tmp_path / "dw")
    warehouse.rebuild_warehouse(golden_staging(spark, GOLDEN_ROWS[2:]), target)

    def keys():
        wh = Warehouse.built(spark, target)
        assert wh.fact.join(wh.dim_job, "job_key").join(wh.dim_employee, "employee_key").count() == wh.fact.count()
        employees = {r.EmployeeNumber: r.employee_key for r in wh.dim_employee.collect()}
        return employees, {tuple(r[c] for c in JOB_ATTRIBUTES): r.job_key for r in wh.dim_job.collect()}

    published, jobs = keys()
    # Employees 1 and 2 are new with low numbers, 12 with its job is missing.
    refresh.rebuild_keeping_keys(golden_staging(spark, GOLDEN_ROWS[:11]), target)
    kept, kept_jobs = keys()
    assert {n: kept[n] for n in range(3, 12)} == {n: published[n] for n in range(3, 12)}
    assert {kept[1], kept[2]} == {11, 12} and all(jobs[j] == key for j, key in kept_jobs.items())
    late = (99, "Legal", "Clerk", "No", "Law", "No", 3, 3, 3, 4, 2100)
    refresh.rebuild_keeping_keys(golden_staging(spark, [*GOLDEN_ROWS, late]), target)
    again, again_jobs = keys()
    assert again == {**kept, 12: published[12], 99: 13}
    assert again_jobs.items() >= jobs.items() and max(again_jobs.values()) == len(jobs) + 1


def test_kept_keys_of_whole_tables(spark, folder):
    valid, wh = warehouse.valid_staging(read_staging(spark, folder)), Warehouse.published(spark, folder)
    employees, jobs = {}, {}
    for r in wh.dim_employee.collect():
        employees[r.EmployeeNumber] = min(r.employee_key, employees.get(r.EmployeeNumber, r.employee_key))
    for r in wh.dim_job.collect():
        job = tuple(r[c] for c in JOB_ATTRIBUTES)
        jobs[job] = min(r.job_key, jobs.get(job, r.job_key))
    top = [max(d.agg(F.max(k)).first()[0] or 0, 0) for d, k in ((wh.dim_employee, "employee_key"), (wh.dim_job, "job_key"))]
    found = {r.EmployeeNumber: r for r in refresh.rebuild_published_keeping_keys(spark, folder).collect()}
    rows, new_jobs, new_employees = valid.collect(), {}, set()
    assert found.keys() == {r.EmployeeNumber for r in rows}
    for r in rows:
        got, job = found[r.EmployeeNumber], tuple(r[c] for c in JOB_ATTRIBUTES)
        assert got.new_employee == (r.EmployeeNumber not in employees) and got.new_job == (job not in jobs)
        if got.new_employee:
            new_employees.add(got.employee_key)
        else:
            assert got.employee_key == employees[r.EmployeeNumber]
        assert got.job_key == (new_jobs.setdefault(job, got.job_key) if got.new_job else jobs[job])
    assert new_employees == set(range(top[0] + 1, top[0] + 1 + len(new_employees)))
    assert set(new_jobs.values()) == set(range(top[1] + 1, top[1] + 1 + len(new_jobs)))


def test_an_extract_replaces_and_adds_fact_rows(spark, folder):
    stg, wh = read_staging(spark, folder), Warehouse.published(spark, folder)
    employees, jobs = defaultdict(list), defaultdict(list)
    for r in wh.dim_employee.collect():
        employees[r.EmployeeNumber].append(r.employee_key)
    for r in wh.dim_job.collect():
        jobs[tuple(r[c] for c in JOB_ATTRIBUTES)].append(r.job_key)
    loaded = {}
    for r in warehouse.valid_staging(stg).collect():
        own, job = employees[r.EmployeeNumber], jobs[tuple(r[c] for c in JOB_ATTRIBUTES)]
        if len(own) == len(job) == 1:
            loaded[own[0]] = (own[0], job[0], *(r[c] for c in FACT_COLUMNS[3:]))
    old = wh.fact.select(*FACT_COLUMNS).collect()
    kept = [r for r in old if r.employee_key not in loaded]
    found = refresh.update_fact_from_extract(spark, folder).select(*FACT_COLUMNS).collect()
    assert plain(r for r in found if r.employee_key not in loaded) == plain(kept)
    new = [r for r in found if r.employee_key in loaded]
    assert plain(r[1:] for r in new) == plain(loaded.values())
    assert len({r.snapshot_id for r in new} - {r.snapshot_id for r in kept}) == len(new)


def test_rows_without_a_match_are_set_aside(spark, tmp_path):
    target = str(tmp_path / "dw")
    wh = warehouse.build_star(golden_staging(spark)).warehouse()
    twice = wh.dim_employee.where("EmployeeNumber = 3").withColumn("employee_key", F.lit(77).cast("long"))
    publish_version(spark, target, wh.tables() | {
        "dim_employee": wh.dim_employee.where("EmployeeNumber != 2").unionByName(twice.select(*DIM_EMPLOYEE_COLUMNS))})
    # Made up: a job nobody had, a row without a number and a very frequent number.
    extra = [(5, "Legal", "Clerk", "No", None, "No", 3, 3, 3, 4, 2100), (None, *GOLDEN_ROWS[0][1:])]
    rows = [r for r in GOLDEN_ROWS if r[0] not in (5, 6)] + extra + [GOLDEN_ROWS[5]] * 40
    version = refresh.update_fact(golden_staging(spark, rows), target)
    aside = spark.read.parquet(f"{version}/set_aside.parquet").groupBy("EmployeeNumber", "reason").count().collect()
    assert {tuple(r) for r in aside} == {(2, "unknown employee", 1), (3, "ambiguous employee", 1),
                                        (5, "unknown job", 1), (None, "invalid", 1), (6, "invalid", 40)}
    assert current_version(spark, target) == version and Warehouse.built(spark, target).fact.count() == 12
