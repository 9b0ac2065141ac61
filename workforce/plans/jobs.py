"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler (or ``spark-submit``) calls.  The
folder holds ``staff_snapshot``, ``staff_feed_lines`` and the published
warehouse (``wh_dim_job``, ``wh_dim_employee``, ``wh_fact_snapshot``) as
Parquet.  Jobs that write keep their output under a fresh folder in the
session's shared checkpoint folder, unless a target is given.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.plans import model, quality, reports, views, warehouse
from workforce.schema import JOB_ATTRIBUTES
from workforce.session import new_work_dir
from workforce.sources import feed, staging
from workforce.sources.tables import (
    STAGING_TABLE,
    Warehouse,
    read_feed,
    read_staging,
    table_path,
)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.published(spark, data_dir)


def attrition_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_overall(_wh(spark, data_dir))


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_department(_wh(spark, data_dir))


def attrition_by_jobrole(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_jobrole(_wh(spark, data_dir))


def attrition_by_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_overtime(_wh(spark, data_dir))


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_tenure_band(_wh(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(_wh(spark, data_dir))


def key_driver_department_role(spark: SparkSession, data_dir: str,
                               min_size: int = 15) -> DataFrame:
    return reports.key_driver_department_role(_wh(spark, data_dir), min_size)


def key_driver_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_driver_overtime(_wh(spark, data_dir))


def key_driver_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_driver_tenure_band(_wh(spark, data_dir))


def risk_segments_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_segments_current_employees(_wh(spark, data_dir))


def top_high_risk_employees(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return reports.top_high_risk_employees(_wh(spark, data_dir), k)


def top_department_role_drivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_department_role_drivers(_wh(spark, data_dir), k)


def overtime_drivers_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overtime_drivers_by_rate(_wh(spark, data_dir))


def tenure_drivers_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tenure_drivers_by_size(_wh(spark, data_dir))


def attrition_by_business_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_business_travel(_wh(spark, data_dir))


def attrition_by_job_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_job_level(_wh(spark, data_dir))


def attrition_by_education_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_education_field(_wh(spark, data_dir))


def attrition_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_marital_status(_wh(spark, data_dir))


def attrition_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_gender(_wh(spark, data_dir))


def attrition_by_department_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_department_overtime(_wh(spark, data_dir))


def attrition_by_department_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_department_tenure_band(_wh(spark, data_dir))


def risk_segments_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_segments_by_department(_wh(spark, data_dir))


def top_high_risk_by_department(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_high_risk_by_department(_wh(spark, data_dir), k)


def attrition_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_risk_bucket(_wh(spark, data_dir))


def attrition_by_job_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_job_satisfaction(_wh(spark, data_dir))


def attrition_by_worklife_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_worklife_balance(_wh(spark, data_dir))


def attrition_by_environment_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_environment_satisfaction(_wh(spark, data_dir))


def risk_factor_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_factor_prevalence(_wh(spark, data_dir))


def unused_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unused_job_rows(_wh(spark, data_dir))


def employees_without_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employees_without_snapshot(_wh(spark, data_dir))


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_employees(_wh(spark, data_dir))


def employee_tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_tenure_bands(_wh(spark, data_dir))


def segment_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_risk_scores(_wh(spark, data_dir))


def action_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.action_risk_scores(_wh(spark, data_dir))


def employee_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_star_view(_wh(spark, data_dir))


def attrition_by_tenure_band_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_tenure_band_overtime(_wh(spark, data_dir))


def attrition_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_age_band(_wh(spark, data_dir))


def attrition_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attrition_by_income_band(_wh(spark, data_dir))


def executive_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_readout(_wh(spark, data_dir))


# ---------------------------------------------------------------- audits and checks

def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir)


def audit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_row_count(_stg(spark, data_dir))


def audit_attrition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_attrition_distribution(_stg(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_duplicate_keys(_stg(spark, data_dir))


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_nulls(_stg(spark, data_dir))


def check_not_null_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_staging(_stg(spark, data_dir))


def check_types_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_types_feed(read_feed(spark, data_dir))


def staging_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_row_violations(_stg(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(_stg(spark, data_dir))


def audit_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_table_counts(_wh(spark, data_dir))


def audit_fact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_fact_distribution(_wh(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_keys(_wh(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_wh(spark, data_dir))


def check_not_null_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_warehouse(_wh(spark, data_dir))


def post_build_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.post_build_checks(_wh(spark, data_dir))


# ---------------------------------------------------------------- warehouse build

def clean_staging_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.clean_staging_labels(_stg(spark, data_dir))


def build_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_star(_stg(spark, data_dir)).dim_job.select(
        *JOB_ATTRIBUTES, "job_key")


def build_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_star(_stg(spark, data_dir)).dim_employee


def build_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_star(_stg(spark, data_dir)).fact


def assign_employee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.assign_employee_keys(_stg(spark, data_dir))


def lookup_job_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _stg(spark, data_dir).select(*warehouse.clean_columns())
    return warehouse.lookup_job_keys(cleaned, _wh(spark, data_dir).dim_job).select(
        "EmployeeNumber", "job_key")


def build_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Strict rebuild into ``target``; returns the rule violations (empty on success).

    On violations nothing is written.  Callers that must fail should use
    :func:`workforce.plans.warehouse.rebuild_warehouse`, which raises.
    """
    target = target or new_work_dir(spark, "warehouse")
    stg = _stg(spark, data_dir)
    schema = "rule string, column_name string, violations bigint"
    try:
        warehouse.rebuild_warehouse(stg, target)
    except warehouse.WarehouseValidationError as err:
        return spark.createDataFrame(err.violations, schema)
    return spark.createDataFrame([], schema)


def build_warehouse_quarantine(spark: SparkSession, data_dir: str,
                               target: str | None = None) -> DataFrame:
    """Build from valid rows, quarantine the rest; returns the written table sizes."""
    target = target or new_work_dir(spark, "warehouse")
    warehouse.build_with_quarantine(_stg(spark, data_dir), target)
    return warehouse.table_sizes(spark, target)


# ---------------------------------------------------------------- staging lifecycle

def load_staging_once(spark: SparkSession, data_dir: str,
                      staging_path: str | None = None) -> DataFrame:
    """Load the landed extract into staging unless staging already holds rows."""
    staging_path = staging_path or new_work_dir(spark, "staging")
    staging.load_staging_once(spark, table_path(data_dir, STAGING_TABLE), staging_path)
    return staging.read_staging_table(spark, staging_path)


def reload_staging_replace(spark: SparkSession, data_dir: str, staging_path: str) -> DataFrame:
    """Replace staging's rows with the landed extract's."""
    staging.replace_staging(spark, table_path(data_dir, STAGING_TABLE), staging_path)
    return staging.read_staging_table(spark, staging_path)


def stage_and_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ensure layers, load staging once, then run the four staging audits."""
    root = root or new_work_dir(spark, "layers")
    staging_path = staging.ensure_layers(spark, root)
    staging.load_staging_once(spark, table_path(data_dir, STAGING_TABLE), staging_path)
    return quality.staging_audit(staging.read_staging_table(spark, staging_path))


def stage_feed_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type landed feed lines; append fitting lines to staging, quarantine the rest.

    The checked lines feed two writes, so they are persisted (memory, then
    local disk) for the duration of the job; a lost executor only means its
    blocks are recomputed.
    """
    target = (target or new_work_dir(spark, "feed")).rstrip("/")
    checked = feed.with_failures(read_feed(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        feed.staged_lines(checked).write.mode("append").parquet(f"{target}/staging")
        feed.quarantined_lines(checked).write.mode("append").parquet(f"{target}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{target}/staging")


# ---------------------------------------------------------------- views

def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = views.publish_views(_wh(spark, data_dir))
    return views.view_row_counts(spark, names)


def read_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    views.publish_views(_wh(spark, data_dir), ["executive_summary"])
    return views.read_view(spark, "executive_summary")


def refresh_and_summarize(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load staging once, rebuild the warehouse from valid rows, publish the views,
    and return the executive summary read through its view."""
    root = (root or new_work_dir(spark, "refresh")).rstrip("/")
    staging_path = staging.ensure_layers(spark, root)
    staging.load_staging_once(spark, table_path(data_dir, STAGING_TABLE), staging_path)
    target = f"{root}/dw"
    warehouse.build_with_quarantine(staging.read_staging_table(spark, staging_path), target)
    views.publish_views(Warehouse.built(spark, target))
    return views.read_view(spark, "executive_summary")


# ---------------------------------------------------------------- estimates and models

def approx_distinct_employees(spark: SparkSession, data_dir: str,
                              relative_sd: float = 0.01) -> DataFrame:
    return quality.approx_distinct_employees(_stg(spark, data_dir), relative_sd)


def attrition_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees' modelled probability of leaving, highest first."""
    scored = model.attrition_propensity(_wh(spark, data_dir)).scored
    return scored.orderBy(F.col("attrition_probability").desc(), "snapshot_id")
