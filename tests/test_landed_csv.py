"""Landed CSV folders load whole or not at all."""

from __future__ import annotations

import csv
import io

from workforce.schema import INTEGER_COLUMNS, STAGING_NAMES
from workforce.session import new_work_dir
from workforce.sources import landed_csv
from workforce.sources.staging import read_staging_table


def csv_text(columns, *changes, end="\n"):
    """A made-up file with one line per dict of changed values."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(columns)
    for changed in changes:
        writer.writerow([changed.get(c, "1" if c in INTEGER_COLUMNS else "x") for c in columns])
    return out.getvalue()


def test_faulty_folders_add_nothing(spark):
    good = csv_text(STAGING_NAMES[::-1], {"JobRole": ' R&D, "new" ', "Age": " 41", "Department": ""}, {}, end="\r\n")
    plain = csv_text(STAGING_NAMES, {})
    faulty = {"value": csv_text(STAGING_NAMES, {"Age": "12.0"}), "label": csv_text(STAGING_NAMES, {"Gender": "g" * 11}),
              "short": plain + "1,2\n", "long": plain + plain.splitlines()[1] + ",1\n",
              "blank": plain + "\n", "missing": None, "header": csv_text(STAGING_NAMES[1:], {}), "empty": csv_text(STAGING_NAMES[1:])}
    rows = [("good", "good/1", good), ("good", "good/2", plain), ("none", "none/1", csv_text(STAGING_NAMES))]
    for name, content in faulty.items():
        rows += [(name, f"{name}/1", plain), (name, f"{name}/2", content)]
    target = new_work_dir(spark, "test-staging")
    files = spark.createDataFrame(rows, "folder string, source_file string, content string")
    faults = {r.folder: r for r in landed_csv.stage_folders(files, target).collect()}
    assert set(faults) == set(faulty)
    assert all(r.source_file == f"{name}/2" for name, r in faults.items())
    assert faults["value"].fault == "Age does not fit"
    staged = read_staging_table(spark, target).collect()
    assert len(staged) == 3
    assert [(r.Age, r.Department) for r in staged if r.JobRole == ' R&D, "new" '] == [(41, None)]
