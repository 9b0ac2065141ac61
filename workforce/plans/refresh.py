"""Refreshing a published warehouse from a new extract without losing its keys.

:func:`preview_refresh` lists what a rebuild would change.  :func:`rebuild_keeping_keys`
rebuilds all tables while known employees and jobs keep their surrogate keys.
:func:`update_fact` loads the extract into the existing fact and leaves the
dimensions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators.joins import broadcast_if_few
from workforce.operators.keys import assign_sequential_keys
from workforce.plans.quality import is_unfit, with_duplicate_flag
from workforce.plans.warehouse import clean_columns, valid_staging
from workforce.schema import (
    DIM_EMPLOYEE_COLUMNS,
    DIM_JOB_COLUMNS,
    EMPLOYEE_ATTRIBUTES,
    FACT_COLUMNS,
    FACT_MEASURES,
    JOB_ATTRIBUTES,
)
from workforce.session import new_work_dir, path_exists
from workforce.sources.tables import Warehouse, read_staging, table_path
from workforce.sources.versions import current_version, publish_version

COMPARED = sorted({*JOB_ATTRIBUTES, *EMPLOYEE_ATTRIBUTES, "Attrition", *FACT_MEASURES} - {"EmployeeNumber"})
_JOB_MATCH = " AND ".join(f"r.{c} {'<=>' if c == 'EducationField' else '='} j.{c}" for c in JOB_ATTRIBUTES)


# ---------------------------------------------------------------- preview

def preview_refresh(valid: DataFrame, wh: Warehouse) -> DataFrame:
    """(EmployeeNumber, change, changed_columns) of employees that a rebuild adds, removes or changes.

    ``valid`` has the cleaned rows that the rebuild would store, one per number.  Each
    old row meets the new row of its number once and leaves one bit per differing
    column, null being a value; only these bits are combined over a number's old rows.
    """
    old = (wh.dim_employee.where("EmployeeNumber IS NOT NULL").join(wh.fact, "employee_key", "left")
           .join(broadcast_if_few(wh.dim_job), "job_key", "left").select("EmployeeNumber", *COMPARED))
    new = valid.select("EmployeeNumber", F.lit(True).alias("_new"), *[F.col(c).alias(f"_new_{c}") for c in COMPARED])
    differs = [F.when(F.col(c).eqNullSafe(F.col(f"_new_{c}")), 0).otherwise(1 << i) for i, c in enumerate(COMPARED)]
    bits = differs[0].cast("long")
    for bit in differs[1:]:
        bits = bits.bitwiseOR(bit)
    compared = (old.join(new, "EmployeeNumber", "left").select("EmployeeNumber", "_new", bits.alias("_bits"))
                .groupBy("EmployeeNumber").agg(F.max("_new").alias("_new"), F.bit_or("_bits").alias("_bits")))
    names = F.array_compact(F.array(*[
        F.when(F.col("_bits").bitwiseAND(F.lit(1 << i)) != 0, F.lit(c)) for i, c in enumerate(COMPARED)]))
    changed = compared.where("_new IS NULL OR _bits != 0").select(
        "EmployeeNumber", F.when(F.col("_new"), "changed").otherwise("removed").alias("change"),
        F.when(F.col("_new"), names).alias("changed_columns"))
    added = valid.select("EmployeeNumber").join(wh.dim_employee.select("EmployeeNumber"), "EmployeeNumber", "left_anti")
    return changed.unionByName(added.withColumn("change", F.lit("added")), allowMissingColumns=True)


def preview_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_refresh(valid_staging(read_staging(spark, data_dir)), Warehouse.published(spark, data_dir))


# ---------------------------------------------------------------- keys that survive a rebuild

def _match_jobs(rows: DataFrame, jobs: DataFrame, how: str = "left") -> DataFrame:
    """Rows with the columns of ``jobs`` that aren't job attributes; a null education field matches null.

    Unless there are very many jobs, the rows stay where they are.
    """
    return rows.alias("r").join(broadcast_if_few(jobs).alias("j"), F.expr(_JOB_MATCH), how).select(
        "r.*", *[f"j.{c}" for c in jobs.columns if c not in JOB_ATTRIBUTES])


def _numbered_from(highest: int | None, rows: DataFrame, order: list[str], key: str) -> DataFrame:
    return assign_sequential_keys(rows, order, key).withColumn(key, F.col(key) + (highest or 0))


def extend_keys(known: DataFrame, rows: DataFrame, natural: list[str], key: str) -> DataFrame:
    """``known`` keys and a new one for each combination of ``natural`` in ``rows`` that has none.

    New keys follow the highest known one without gaps.  Known keys stay, whether
    or not ``rows`` still has their owner, so none is ever given to another.  A null
    equals a null.
    """
    same = F.expr(" AND ".join(f"r.{c} <=> k.{c}" for c in natural))
    new = rows.select(*natural).distinct().alias("r").join(known.alias("k"), same, "left_anti")
    highest = known.agg(F.max(key)).first()[0]
    return known.select(*natural, key).unionByName(_numbered_from(highest, new, natural, key).select(*natural, key))


def rebuild_keeping_keys(stg: DataFrame, target: str) -> str:
    """Publish the next version of the warehouse in ``target`` from the valid rows of staging.

    The keys of all employees and jobs that were ever published are kept in two
    tables of the version, also of those missing from this extract.  Where
    several published rows share an employee number or a job, the lowest key counts.
    """
    spark, before = stg.sparkSession, current_version(stg.sparkSession, target)
    wh = Warehouse.built(spark, target)

    def known(name: str, dimension: DataFrame) -> DataFrame:
        path = table_path(before, name)
        return spark.read.parquet(path) if path_exists(spark, path) else dimension

    work = new_work_dir(spark, "keyed")
    valid_staging(stg).write.parquet(f"{work}/valid")
    valid = spark.read.parquet(f"{work}/valid")
    employee_keys = extend_keys(known("employee_keys", wh.dim_employee), valid, ["EmployeeNumber"], "employee_key")
    job_keys = extend_keys(known("job_keys", wh.dim_job), valid, JOB_ATTRIBUTES, "job_key")
    employee_keys.write.parquet(f"{work}/employee_keys")
    job_keys.write.parquet(f"{work}/job_keys")
    employee_keys, job_keys = (spark.read.parquet(f"{work}/{name}") for name in ("employee_keys", "job_keys"))
    lowest = employee_keys.where("EmployeeNumber IS NOT NULL").groupBy("EmployeeNumber").agg(
        F.min("employee_key").alias("employee_key"))
    jobs = job_keys.groupBy(*JOB_ATTRIBUTES).agg(F.min("job_key").alias("job_key"))
    keyed = _match_jobs(valid.join(lowest.hint("shuffle_hash"), "EmployeeNumber"), jobs, "inner").withColumn("snapshot_id", F.col("employee_key"))
    return publish_version(spark, target, {
        "dim_job": jobs.join(keyed.select("job_key").distinct(), "job_key", "left_semi").select(*DIM_JOB_COLUMNS),
        "dim_employee": keyed.select(*DIM_EMPLOYEE_COLUMNS),
        "fact_employee_snapshot": keyed.select(*FACT_COLUMNS),
        "employee_keys": employee_keys, "job_keys": job_keys})


def rebuild_published_keeping_keys(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the published warehouse from staging and return each fact row's keys, and which of them are new."""
    target = target or new_work_dir(spark, "kept-keys")
    published = Warehouse.published(spark, data_dir)
    publish_version(spark, target, published.tables())
    rebuild_keeping_keys(read_staging(spark, data_dir), target)
    wh = Warehouse.built(spark, target)

    def is_new(key: str, dimension: DataFrame) -> Column:
        # New keys follow the highest published one.
        return F.col(key) > (dimension.agg(F.max(key)).first()[0] or 0)

    return wh.fact.join(wh.dim_employee, "employee_key").select(
        "EmployeeNumber", "employee_key", "job_key",
        is_new("employee_key", published.dim_employee).alias("new_employee"),
        is_new("job_key", published.dim_job).alias("new_job"))


# ---------------------------------------------------------------- incremental fact load

def match_extract(stg: DataFrame, wh: Warehouse) -> DataFrame:
    """Cleaned staging rows with both keys, and ``reason`` for those that can't be loaded.

    A row is loaded when it is valid and exactly one employee and one job of the
    warehouse match it.
    """
    flagged = with_duplicate_flag(stg)
    rows = flagged.select(*clean_columns(), F.when(is_unfit(), "invalid").alias("invalid"))
    employees = (wh.dim_employee.where("EmployeeNumber IS NOT NULL").groupBy("EmployeeNumber")
                 .agg(F.min("employee_key").alias("employee_key"), F.count("*").alias("employees")))
    jobs = wh.dim_job.groupBy(*JOB_ATTRIBUTES).agg(F.min("job_key").alias("job_key"), F.count("*").alias("jobs"))
    # Invalid rows, among them all those without a number, stay out of the joins.
    valid = _match_jobs(
        rows.where("invalid IS NULL").join(employees.hint("shuffle_hash"), "EmployeeNumber", "left"), jobs)
    reason = (F.when(F.col("employees").isNull(), "unknown employee").when(F.col("employees") > 1, "ambiguous employee")
              .when(F.col("jobs").isNull(), "unknown job").when(F.col("jobs") > 1, "ambiguous job"))
    return valid.withColumn("reason", reason).drop("invalid", "employees", "jobs").unionByName(
        rows.where("invalid IS NOT NULL").withColumnRenamed("invalid", "reason"), allowMissingColumns=True)


def update_fact(stg: DataFrame, target: str) -> str:
    """Load an extract into the fact of the warehouse in ``target`` and publish it as the next version.

    A loaded row replaces all fact rows of its employee or is added; all other
    fact rows stay as they are.  Rows that can't be loaded go, with the reason, to
    the version's table ``set_aside``.
    """
    spark, wh = stg.sparkSession, Warehouse.built(stg.sparkSession, target)
    work = new_work_dir(spark, "matched")
    match_extract(stg, wh).write.parquet(work)
    matched = spark.read.parquet(work)
    loaded = matched.where("reason IS NULL").drop("reason")
    kept = wh.fact.join(loaded.select("employee_key").hint("shuffle_hash"), "employee_key", "left_anti")
    highest = wh.fact.agg(F.max("snapshot_id")).first()[0]
    # A loaded row's number is its own, so only the keys need sorting.
    ids = _numbered_from(highest, loaded.select("employee_key", "EmployeeNumber"), ["employee_key", "EmployeeNumber"], "snapshot_id")
    numbered = loaded.join(ids.select("EmployeeNumber", "snapshot_id").hint("shuffle_hash"), "EmployeeNumber")
    return publish_version(spark, target, {
        "dim_job": wh.dim_job, "dim_employee": wh.dim_employee,
        "fact_employee_snapshot": kept.select(*FACT_COLUMNS).unionByName(numbered.select(*FACT_COLUMNS)),
        "set_aside": matched.where("reason IS NOT NULL").drop("employee_key", "job_key")})


def update_fact_from_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load staging into the published warehouse's fact and return the fact."""
    target = target or new_work_dir(spark, "updated-fact")
    publish_version(spark, target, Warehouse.published(spark, data_dir).tables())
    update_fact(read_staging(spark, data_dir), target)
    return Warehouse.built(spark, target).fact
