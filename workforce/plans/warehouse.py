"""Build the star schema from staging.

Cleaning trims labels of spaces, folds any casing of the two yes/no flags to
``Yes``/``No`` and turns a blank education field into null.  A staging row
is fit for the warehouse when its required columns are present, its
employee number is on no other row, and its cleaned labels fit their
declared lengths; rows sharing an employee number are all kept out, since
picking a survivor silently would hide a data problem.

Two builds exist.  :func:`rebuild_warehouse` is strict: it validates first
and, on any violation, raises without touching the existing tables.
:func:`build_with_quarantine` builds from the valid rows and writes the
rest, with their reasons, to a quarantine table.

Plan shape: the classification (one partial aggregate of employee-number
counts plus one join of repeated numbers) is written once to a work table
split by validity, then the dimensions, the fact and the quarantine are cut
from it.  The job dimension is a distinct over six labels (collapsed
map-side, so the hottest job costs nothing), and the fact finds its job key
with an equi-join that treats two null education fields as equal.  Keys come
from :func:`assign_sequential_keys`, which never funnels rows through one task.
Only the employee numbers go through it; the rows then meet their keys in one
shuffle of the columns that a table needs;
``snapshot_id`` equals ``employee_key``, as the fact has one row per
employee.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import cleaned_label
from workforce.operators.joins import broadcast_if_few
from workforce.operators.keys import assign_sequential_keys
from workforce.plans.quality import (
    build_violations,
    classify_staging,
    is_unfit,
    row_reason_array,
    with_duplicate_flag,
)
from workforce.session import new_work_dir, remove_work_dir
from workforce.sources.tables import Warehouse, table_path
from workforce.sources.versions import current_version, publish_version
from workforce.schema import (
    CLEANED_LABELS,
    DIM_EMPLOYEE_COLUMNS,
    DIM_JOB_COLUMNS,
    EMPLOYEE_ATTRIBUTES,
    FACT_COLUMNS,
    FACT_MEASURES,
    JOB_ATTRIBUTES,
    STAGING_NAMES,
)


class WarehouseValidationError(ValueError):
    """Staging breaks the warehouse's rules; nothing was written."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        lines = ", ".join(f"{rule}:{col}={n}" for rule, col, n in violations)
        super().__init__(f"staging has {len(violations)} rule violations: {lines}")


def clean_columns(columns: list[str] = STAGING_NAMES) -> list[Column]:
    """Select list that cleans the labels among ``columns`` and keeps the rest."""
    return [cleaned_label(c) if c in CLEANED_LABELS else F.col(c) for c in columns]


def clean_staging_labels(stg: DataFrame) -> DataFrame:
    """Employee number and the eight cleaned labels, one row per staging row."""
    return stg.select("EmployeeNumber", *[cleaned_label(c) for c in sorted(CLEANED_LABELS)])


def valid_staging(stg: DataFrame) -> DataFrame:
    """Cleaned staging rows that are fit for the warehouse."""
    return with_duplicate_flag(stg).where(~is_unfit()).select(*clean_columns())


def assign_employee_keys(stg: DataFrame) -> DataFrame:
    """One key 1..n per distinct non-null employee number, in number order."""
    numbers = stg.select("EmployeeNumber").where(F.col("EmployeeNumber").isNotNull()).distinct()
    return assign_sequential_keys(numbers, ["EmployeeNumber"], "employee_key")


def build_dim_job(valid: DataFrame) -> DataFrame:
    """One keyed row per distinct cleaned job combination; null education equals null."""
    combos = valid.select(*JOB_ATTRIBUTES).distinct()
    return assign_sequential_keys(combos, JOB_ATTRIBUTES, "job_key").select(*JOB_ATTRIBUTES, "job_key")


def lookup_job_keys(rows: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Add ``job_key`` by matching six cleaned attributes (inner join).

    Five attributes must be equal and non-null; the education field also
    matches when both sides are null.  Unless there are very many jobs, the rows stay
    where they are.
    """
    j = broadcast_if_few(dim_job).select("job_key", *[F.col(c).alias(f"_j_{c}") for c in JOB_ATTRIBUTES])
    cond = [rows[c] == j[f"_j_{c}"] for c in JOB_ATTRIBUTES if c != "EducationField"]
    cond.append(rows["EducationField"].eqNullSafe(j["_j_EducationField"]))
    return rows.join(j, cond, "inner").drop(*[f"_j_{c}" for c in JOB_ATTRIBUTES])


@dataclass(frozen=True)
class Star:
    """A built star schema plus the rows kept out of it."""

    dim_job: DataFrame
    dim_employee: DataFrame
    fact: DataFrame
    quarantine: DataFrame

    def warehouse(self) -> Warehouse:
        """The three star tables in the published layout."""
        return Warehouse(self.dim_job.select(*DIM_JOB_COLUMNS),
                         self.dim_employee.select(*DIM_EMPLOYEE_COLUMNS),
                         self.fact.select(*FACT_COLUMNS))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_job": self.dim_job.select(*DIM_JOB_COLUMNS),
            "dim_employee": self.dim_employee.select(*DIM_EMPLOYEE_COLUMNS),
            "fact_employee_snapshot": self.fact.select(*FACT_COLUMNS),
            "quarantine": self.quarantine,
        }


def write_classified(stg: DataFrame, work_dir: str) -> DataFrame:
    """Classify staging once and write it to ``work_dir`` split by validity.

    Valid rows and quarantined rows then come back as columnar reads of
    their own partition, so the classification (a join and forty checks per
    row) runs once however many tables are cut from it, and the lineage ends
    at a written table in the shared folder.
    """
    classified = classify_staging(stg).withColumn("_ok", F.size("_reasons") == 0)
    classified.write.mode("overwrite").partitionBy("_ok").parquet(work_dir)
    return stg.sparkSession.read.schema(classified.schema).parquet(work_dir)


def build_star(stg: DataFrame, checkpoint: bool = True, work_dir: str | None = None) -> Star:
    """Build both dimensions, the fact and the quarantine from staging.

    With ``work_dir`` the classified rows are written there first (see
    :func:`write_classified`); without it everything stays lazy, which suits
    callers that use one of the tables.  The employee numbers' keys, which the
    fact and the employee dimension must share, are cut from their lineage
    with a reliable checkpoint.
    """
    if work_dir:
        classified = write_classified(stg, work_dir)
        valid = classified.where("_ok").select(*clean_columns())
        quarantine = classified.where("NOT _ok").select(*STAGING_NAMES, F.col("_reasons").alias("reasons"))
    else:
        flagged = with_duplicate_flag(stg)
        valid = flagged.where(~is_unfit()).select(*clean_columns())
        quarantine = flagged.where(is_unfit()).select(*STAGING_NAMES, row_reason_array().alias("reasons"))
    keys = assign_sequential_keys(valid.select("EmployeeNumber"), ["EmployeeNumber"], "employee_key",
                                  checkpoint=checkpoint)
    # Hashing the narrow keys spares a sort of the wide rows, and a job's key is narrower than its labels.
    narrow = keys.hint("shuffle_hash")
    dim_employee = valid.join(narrow, "EmployeeNumber").select("employee_key", *EMPLOYEE_ATTRIBUTES)
    dim_job = build_dim_job(valid)
    fact = lookup_job_keys(valid, dim_job).join(narrow, "EmployeeNumber").select(
        F.col("employee_key").alias("snapshot_id"), "employee_key", "job_key",
        "EmployeeNumber", "Attrition", *FACT_MEASURES)
    return Star(dim_job, dim_employee, fact, quarantine)


def _written(star: Star, version: str, quarantine: DataFrame) -> Star:
    """``star`` read back from ``version``; the built frames read a work folder that is gone."""
    spark = star.fact.sparkSession
    return Star(**{field: spark.read.parquet(table_path(version, name)) for field, name in (
        ("dim_job", "dim_job"), ("dim_employee", "dim_employee"), ("fact", "fact_employee_snapshot"))},
        quarantine=quarantine)


def rebuild_warehouse(stg: DataFrame, target: str) -> Star:
    """Strict full refresh: validate, then publish the three tables as the next version in ``target``.

    Raises :class:`WarehouseValidationError` before any write when staging
    breaks a rule.  That, or a failure while writing, leaves the previous
    warehouse in force.
    """
    found = [(r["rule"], r["column_name"], int(r["violations"]))
             for r in build_violations(stg).collect()]
    if found:
        raise WarehouseValidationError(found)
    work = new_work_dir(stg.sparkSession, "classified")
    star = build_star(stg, work_dir=work)
    tables = star.tables()
    tables.pop("quarantine")
    try:
        version = publish_version(stg.sparkSession, target, tables)
    finally:
        remove_work_dir(stg.sparkSession, work)
    return _written(star, version, stg.sparkSession.createDataFrame([], star.quarantine.schema))  # nothing was kept out


def build_with_quarantine(stg: DataFrame, target: str) -> Star:
    """Build from the valid rows and write the invalid ones, with reasons, to quarantine."""
    work = new_work_dir(stg.sparkSession, "classified")
    star = build_star(stg, work_dir=work)
    try:
        version = publish_version(stg.sparkSession, target, star.tables())
    finally:
        remove_work_dir(stg.sparkSession, work)
    return _written(star, version, stg.sparkSession.read.parquet(table_path(version, "quarantine")))


def table_sizes(spark, target: str, names=("dim_job", "dim_employee", "fact_employee_snapshot",
                                           "quarantine")) -> DataFrame:
    """(table_name, rows) for the tables in force in ``target``."""
    out, version = None, current_version(spark, target)
    for name in names:
        part = spark.read.parquet(table_path(version, name)).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
