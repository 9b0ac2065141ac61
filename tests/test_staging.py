"""Landing data: load once, replace, layers, CSV by header name, feed typing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import golden_rows, golden_staging
from workforce.plans import quality
from workforce.functions.numbers import int_text_fits
from workforce.schema import STAGING_NAMES, STAGING_SCHEMA
from workforce.sources import staging
from workforce.sources.feed import stage_feed


@pytest.fixture()
def landed(spark, tmp_path):
    path = str(tmp_path / "landed.parquet")
    df = golden_staging(spark)
    df.unionByName(df.limit(1)).write.parquet(path)
    return path


def test_load_once_then_rerun_from_new_session_adds_nothing(spark, landed, tmp_path):
    stg = str(tmp_path / "staging")
    assert staging.load_staging_once(spark, landed, stg)
    assert not staging.load_staging_once(spark.newSession(), landed, stg)
    rows = staging.read_staging_table(spark, stg).collect()
    assert len(rows) == 13
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, spark.read.parquet(landed).select(*STAGING_NAMES).collect()), key=str)


def test_load_once_with_missing_source_does_nothing(spark, tmp_path):
    stg = str(tmp_path / "staging")
    assert not staging.load_staging_once(spark, str(tmp_path / "missing"), stg)
    assert staging.is_empty_table(spark, stg)


def test_load_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "reordered.parquet")
    golden_staging(spark).select(*reversed(STAGING_NAMES)).write.parquet(path)
    stg = str(tmp_path / "staging")
    staging.load_staging_once(spark, path, stg)
    got = sorted(map(tuple, staging.read_staging_table(spark, stg).collect()), key=str)
    assert got == sorted(golden_rows(), key=str)


def test_missing_column_is_refused(spark):
    with pytest.raises(staging.StagingSchemaError):
        staging.stage_copy(golden_staging(spark).drop("Age"))


def test_replace_overrides_guard_and_keeps_old_rows_on_missing_source(spark, landed, tmp_path):
    stg = str(tmp_path / "staging")
    golden_staging(spark).limit(3).write.parquet(stg)
    with pytest.raises(FileNotFoundError):
        staging.replace_staging(spark, str(tmp_path / "missing"), stg)
    assert staging.read_staging_table(spark, stg).count() == 3
    staging.replace_staging(spark, landed, stg)
    staging.replace_staging(spark, landed, stg)
    assert staging.read_staging_table(spark, stg).count() == 13


def test_ensure_layers_keeps_existing_rows(spark, landed, tmp_path):
    root = str(tmp_path / "layers")
    stg = staging.ensure_layers(spark, root, prefix="t1_")
    assert staging.is_empty_table(spark, stg)
    staging.load_staging_once(spark, landed, stg)
    assert staging.ensure_layers(spark, root, prefix="t1_") == stg
    assert spark.table("t1_stg.staging").count() == 13


def write_csv(tmp_path, header, lines):
    path = tmp_path / "extract.csv"
    path.write_text("\n".join([",".join(header)] + [",".join(x) for x in lines]) + "\n")
    return str(path)


def test_stage_csv_by_header_name(spark, tmp_path):
    header = list(reversed(STAGING_NAMES))
    rows = golden_rows()
    lines = [["" if v is None else str(v) for v in reversed(r)] for r in rows]
    path = write_csv(tmp_path, header, lines)
    got = staging.stage_csv(spark, path)
    assert got.schema == STAGING_SCHEMA
    # An empty CSV field is null: the blank education field of row 4 reads as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_stage_csv_rejects_values_that_do_not_fit(spark, tmp_path):
    header = STAGING_NAMES
    row = ["" if v is None else str(v) for v in golden_rows()[0]]
    row[STAGING_NAMES.index("DailyRate")] = "n/a"
    path = write_csv(tmp_path, header, [row])
    with pytest.raises(staging.StagingSchemaError):
        staging.stage_csv(spark, path)


def test_feed_lines_split_into_staged_and_quarantined(spark):
    from workforce.schema import FEED_SCHEMA
    base = {n: "1" for n in STAGING_NAMES}
    base.update({"Attrition": "No", "Department": "Sales", "OverTime": "Yes", "Gender": "Male"})
    good = dict(base, EmployeeNumber=" 42")
    bad = dict(base, EmployeeNumber="4294967296", OverTime="Sometimes")
    rows = [("f.csv", i + 2, None, None, *[r[n] for n in STAGING_NAMES])
            for i, r in enumerate([good, bad, good])]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    staged, quarantine = stage_feed(feed)
    assert [(r["line_no"], r["EmployeeNumber"]) for r in staged.orderBy("line_no").collect()] == [
        (2, 42), (4, 42)]
    assert [list(r["failing_columns"]) for r in quarantine.collect()] == [
        ["EmployeeNumber", "OverTime"]]
    counts = dict(map(tuple, quality.check_types_feed(feed).collect()))
    assert counts["EmployeeNumber"] == 1 and counts["OverTime"] == 1 and counts["Age"] == 0


def test_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    old, bad = str(tmp_path / "staging"), str(tmp_path / "bad")
    good = golden_staging(spark).limit(5)
    good.write.parquet(old)
    good.withColumn("Age", F.lit("not a number")).write.parquet(bad)  # made up to break the cast
    with pytest.raises(Exception):
        staging.replace_staging(spark, bad, old)
    assert spark.read.parquet(old).count() == 5


def test_staging_table_follows_the_current_root(spark, tmp_path):
    for name in ("one", "two"):
        staging.ensure_layers(spark, str(tmp_path / name), prefix="moved_")
        where = spark.sql("DESCRIBE TABLE EXTENDED moved_stg.staging").where("col_name = 'Location'").first()
        assert f"/{name}/stg/staging" in where.data_type


def test_csv_lines_of_wrong_length_are_refused(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text(",".join(STAGING_NAMES) + "\n" + ",".join(["1"] * 20) + "\n")  # made-up short line
    with pytest.raises(Exception):
        staging.stage_csv(spark, str(path)).collect()


def test_integers_with_a_line_end_do_not_fit(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(int_text_fits("t")).collect()] == [True, False, False]
