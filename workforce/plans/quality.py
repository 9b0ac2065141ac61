"""Audits of staging and checks of the warehouse.

Audits report what a person should look at before building (row count, raw
outcome spellings, repeated employee numbers, nulls in key fields).  Checks
turn the warehouse's constraints (required columns, unique keys, foreign
keys, declared text lengths) into jobs that return their violations; Parquet
enforces none of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import trim_spaces
from workforce.functions.numbers import int_text_fits, text_fits
from workforce.operators.checks import null_counts, orphans, repeated_values, unpivot_counts
from workforce.operators.joins import broadcast_if_few
from workforce.schema import (
    CLEANED_LABELS,
    INTEGER_COLUMNS,
    LABEL_LENGTHS,
    REQUIRED_COLUMNS,
    STAGING_NAMES,
    WAREHOUSE_LAYOUT,
    WAREHOUSE_OPTIONAL,
)
from workforce.sources.tables import Warehouse

FEW_NUMBERS = 2_000_000  # a broadcast number takes some tens of bytes
AUDIT_NULL_COLUMNS = ["EmployeeNumber", "Department", "JobRole", "MonthlyIncome"]


# ---------------------------------------------------------------- staging audits

def audit_row_count(stg: DataFrame) -> DataFrame:
    """One row: ``Total_Employees``, every staging row counted."""
    return stg.agg(F.count(F.lit(1)).alias("Total_Employees"))


def audit_attrition_distribution(stg: DataFrame) -> DataFrame:
    """Rows per raw outcome spelling, largest first; null is one spelling."""
    return (stg.groupBy("Attrition").agg(F.count(F.lit(1)).alias("Employee_Count"))
            .orderBy(F.col("Employee_Count").desc()))


def audit_duplicate_keys(stg: DataFrame) -> DataFrame:
    """Employee numbers held by more than one row (null counts as one number)."""
    return repeated_values(stg, "EmployeeNumber", "Duplicate_Count")


def audit_nulls(stg: DataFrame) -> DataFrame:
    """One row of null counts for the four key fields; all null on an empty table."""
    return stg.agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"Null_{c}")
        for c in AUDIT_NULL_COLUMNS
    ])


def staging_audit(stg: DataFrame) -> DataFrame:
    """The four staging audits as one (audit, item, value) table."""
    count = audit_row_count(stg).select(
        F.lit("row_count").alias("audit"), F.lit(None).cast("string").alias("item"),
        F.col("Total_Employees").alias("value"))
    spellings = stg.groupBy("Attrition").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("attrition").alias("audit"), F.col("Attrition").alias("item"), "value")
    dups = audit_duplicate_keys(stg).select(
        F.lit("duplicate_keys").alias("audit"),
        F.col("EmployeeNumber").cast("string").alias("item"),
        F.col("Duplicate_Count").alias("value"))
    nulls = audit_nulls(stg)
    null_rows = unpivot_counts(nulls, [f"Null_{c}" for c in AUDIT_NULL_COLUMNS], "item", "value",
                               zero_on_empty=True).select(
        F.lit("nulls").alias("audit"), F.regexp_replace("item", "^Null_", "").alias("item"),
        F.col("value").cast("long").alias("value"))
    return count.unionByName(spellings).unionByName(dups).unionByName(null_rows)


def approx_distinct_employees(stg: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Row count, an estimate of distinct employee numbers, and the implied repeats.

    HyperLogLog++ with a relative standard deviation of 1% keeps the estimate
    within 2% of the truth about 95% of the time, in a fixed few kilobytes
    per task however large the table is.
    """
    agg = stg.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("EmployeeNumber", relative_sd).cast("double")
        .alias("approx_distinct"),
        F.count(F.lit(1)).alias("_all") - F.count("EmployeeNumber"))
    nulls = agg.columns[-1]
    return agg.select(
        "rows", "approx_distinct",
        (F.col("rows") - F.col("approx_distinct") - F.col(nulls)).cast("double")
        .alias("approx_duplicate_rows"))


def check_not_null_staging(stg: DataFrame) -> DataFrame:
    """Null count of every required staging column (0 included)."""
    return null_counts(stg, REQUIRED_COLUMNS)


def check_types_feed(feed: DataFrame) -> DataFrame:
    """Per staging column, how many landed values do not fit its type or declared length."""
    misfit = []
    for c in STAGING_NAMES:
        fits = int_text_fits(c) if c in INTEGER_COLUMNS else text_fits(c, LABEL_LENGTHS[c])
        misfit.append(F.sum(F.when(fits, 0).otherwise(1)).cast("long").alias(c))
    return unpivot_counts(feed.agg(*misfit), STAGING_NAMES, "column_name", "violations")


# ---------------------------------------------------------------- staging row validity

def label_too_long(c: str) -> Column:
    """The cleaned label (spaces trimmed) is longer than its declared length."""
    return F.coalesce(F.length(trim_spaces(c)) > LABEL_LENGTHS[c], F.lit(False))


def _row_checks(dup_col: str | None) -> list[tuple[str, str | None, Column]]:
    """(reason, column_name, condition) of everything that keeps a row out."""
    checks = [("null", c, F.col(c).isNull()) for c in REQUIRED_COLUMNS]
    if dup_col:
        checks.append(("duplicate", None, F.col(dup_col)))
    return checks + [("too_long", c, label_too_long(c)) for c in CLEANED_LABELS]


def is_unfit(dup_col: str | None = "_duplicate") -> Column:
    """The row is kept out of the warehouse, for whatever reason."""
    first, *others = [cond for _, _, cond in _row_checks(dup_col)]
    for cond in others:
        first = first | cond
    return first


def row_reason_array(dup_col: str | None = "_duplicate") -> Column:
    """Array of (reason, column_name) structs explaining why a row is invalid.

    A cheap combined test runs first; the reasons are only assembled for
    rows that fail it, and valid rows get an empty array.  The array is a
    ``concat`` of one-element arrays, which stays in generated code (a
    lambda ``filter`` would be interpreted row by row).
    """
    empty = F.array().cast(reasons_type())

    def reason(name: str, column: str | None, cond) -> Column:
        entry = F.struct(F.lit(name).alias("reason"),
                         F.lit(column).cast("string").alias("column_name"))
        return F.when(cond, F.array(entry)).otherwise(empty)

    reasons = F.concat(*[reason(name, column, cond) for name, column, cond in _row_checks(dup_col)])
    return F.when(is_unfit(dup_col), reasons).otherwise(empty)


def reasons_type() -> str:
    return "array<struct<reason:string,column_name:string>>"


def repeated_numbers(stg: DataFrame) -> DataFrame:
    """Non-null employee numbers held by more than one row.

    A partial aggregate over the one column: a number on a third of all rows
    costs one row per task before the shuffle.
    """
    return (stg.select("EmployeeNumber").where(F.col("EmployeeNumber").isNotNull())
            .groupBy("EmployeeNumber").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("EmployeeNumber"))


def with_duplicate_flag(stg: DataFrame, name: str = "_duplicate") -> DataFrame:
    """Add ``name``: true when the row's non-null employee number is on more than one row.

    The repeated numbers are found first.  Up to ``FEW_NUMBERS`` of them are
    broadcast, so staging's wide rows stay where they are; otherwise both sides are
    shuffled and adaptive execution splits a hot number.  Rows with a null number
    skip the join, since null keys would all land in one task.
    """
    repeated = broadcast_if_few(repeated_numbers(stg).withColumn(name, F.lit(True)).checkpoint(), FEW_NUMBERS)
    keyed = stg.where(F.col("EmployeeNumber").isNotNull())
    flagged = keyed.join(repeated, "EmployeeNumber", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False)))
    unkeyed = stg.where(F.col("EmployeeNumber").isNull()).withColumn(name, F.lit(False))
    return flagged.unionByName(unkeyed)


def classify_staging(stg: DataFrame) -> DataFrame:
    """Staging rows with ``_reasons``: an empty array for rows fit for the warehouse."""
    flagged = with_duplicate_flag(stg)
    return flagged.withColumn("_reasons", row_reason_array()).drop("_duplicate")


def staging_row_violations(stg: DataFrame) -> DataFrame:
    """One row per staging row and reason it is kept out of the warehouse."""
    return (classify_staging(stg)
            .select("EmployeeNumber", F.explode("_reasons").alias("r"))
            .select("EmployeeNumber", "r.reason", "r.column_name"))


def quarantine_summary(stg: DataFrame) -> DataFrame:
    """Rows kept out of the warehouse per reason and column, largest first."""
    return (staging_row_violations(stg).groupBy("reason", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "reason", "column_name"))


def build_violations(stg: DataFrame) -> DataFrame:
    """Rule violations that block a strict rebuild: (rule, column_name, violations).

    ``not_null``: rows with the required column null.  ``unique``: employee
    numbers (non-null) held by more than one row.  ``length``: rows whose
    cleaned label exceeds its declared length.  Columns without violations
    give no row.
    """
    per_row = stg.agg(
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"n_{c}")
          for c in REQUIRED_COLUMNS],
        *[F.sum(F.when(label_too_long(c), 1).otherwise(0)).cast("long").alias(f"l_{c}")
          for c in CLEANED_LABELS])
    not_null = unpivot_counts(per_row.select([f"n_{c}" for c in REQUIRED_COLUMNS]),
                              [f"n_{c}" for c in REQUIRED_COLUMNS], "column_name", "violations")
    length = unpivot_counts(per_row.select([f"l_{c}" for c in CLEANED_LABELS]),
                            [f"l_{c}" for c in CLEANED_LABELS], "column_name", "violations")
    unique = (repeated_values(stg.where(F.col("EmployeeNumber").isNotNull()), "EmployeeNumber")
              .agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit("unique").alias("rule"), F.lit("EmployeeNumber").alias("column_name"),
                      "violations"))
    out = (not_null.select(F.lit("not_null").alias("rule"),
                           F.regexp_replace("column_name", "^n_", "").alias("column_name"),
                           "violations")
           .unionByName(unique)
           .unionByName(length.select(F.lit("length").alias("rule"),
                                      F.regexp_replace("column_name", "^l_", "")
                                      .alias("column_name"), "violations")))
    return out.where(F.col("violations") > 0)


# ---------------------------------------------------------------- warehouse checks

def audit_table_counts(wh: Warehouse) -> DataFrame:
    """Rows in each warehouse table."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                             "rows")
              for name, df in wh.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_fact_distribution(wh: Warehouse) -> DataFrame:
    """Fact rows per stored outcome value, largest first."""
    return (wh.fact.groupBy("Attrition").agg(F.count(F.lit(1)).alias("employees"))
            .orderBy(F.col("employees").desc()))


KEY_CHECKS = [
    ("dim_job", "job_key"),
    ("dim_employee", "employee_key"),
    ("dim_employee", "EmployeeNumber"),
    ("fact_employee_snapshot", "snapshot_id"),
]


def check_unique_keys(wh: Warehouse) -> DataFrame:
    """Key values held by more than one row, in each primary and natural key."""
    tables = wh.tables()
    out = None
    for table, key in KEY_CHECKS:
        part = repeated_values(tables[table], key, "occurrences", "key_value").select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
            F.col("key_value").cast("long").alias("key_value"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose employee or job key has no dimension row (one row per miss)."""
    emp = orphans(wh.fact.select("snapshot_id", "employee_key"), wh.dim_employee,
                  "employee_key").select("snapshot_id", F.lit("dim_employee").alias("missing_from"))
    job = orphans(wh.fact.select("snapshot_id", "job_key"), wh.dim_job, "job_key").select(
        "snapshot_id", F.lit("dim_job").alias("missing_from"))
    return emp.unionByName(job)


def check_not_null_warehouse(wh: Warehouse) -> DataFrame:
    """Null count of every required warehouse column (0 included)."""
    out = None
    for table, df in wh.tables().items():
        required = [c for c in WAREHOUSE_LAYOUT[table] if c not in WAREHOUSE_OPTIONAL[table]]
        part = null_counts(df, required).select(F.lit(table).alias("table_name"), "column_name",
                                                "violations")
        out = part if out is None else out.unionByName(part)
    return out


def post_build_checks(wh: Warehouse) -> DataFrame:
    """Table sizes, fact outcome values, repeated keys and orphans as (check, item, value)."""
    sizes = audit_table_counts(wh).select(F.lit("table_rows").alias("check"),
                                          F.col("table_name").alias("item"),
                                          F.col("rows").alias("value"))
    outcomes = wh.fact.groupBy("Attrition").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("attrition").alias("check"), F.col("Attrition").alias("item"), "value")
    tables = wh.tables()
    dup_parts = []
    for table, key in KEY_CHECKS:
        n = (repeated_values(tables[table], key).agg(F.count(F.lit(1)).alias("value"))
             .select(F.lit("duplicate_keys").alias("check"),
                     F.lit(f"{table}.{key}").alias("item"), "value"))
        dup_parts.append(n)
    miss = (check_foreign_keys(wh).groupBy("missing_from").agg(F.count(F.lit(1)).alias("n")))
    orphan_rows = (
        wh.tables()["dim_employee"].sparkSession.createDataFrame(
            [("dim_employee",), ("dim_job",)], "item string")
        .join(miss.withColumnRenamed("missing_from", "item"), "item", "left")
        .select(F.lit("orphans").alias("check"), "item",
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value")))
    out = sizes.unionByName(outcomes)
    for p in dup_parts:
        out = out.unionByName(p)
    return out.unionByName(orphan_rows)
