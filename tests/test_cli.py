"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from workforce.__main__ import job_names, main


def test_lists_the_jobs():
    names = job_names()
    assert {"attrition_by_department", "refresh_and_summarize", "stage_feed_files"} <= set(names)
    assert all(not n.startswith("_") for n in names)


def test_writes_a_result(spark, sf001, tmp_path):
    out = str(tmp_path / "overtime")
    main(["attrition_by_overtime", sf001, "--out", out])
    rows = {r["OverTime"]: r["employees"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"Yes", "No"}
