"""Attrition and risk reports over the star schema.

Each report is a function of a :class:`~workforce.sources.tables.Warehouse`
returning a lazy DataFrame.  Reports over job or employee attributes reduce
the fact to partial counts per dimension key before joining (see
:mod:`workforce.operators.aggregate`); reports that need one row per employee
join the fact to the job dimension (bounded by its label combinations, so
Spark broadcasts it when its measured size is under the broadcast threshold)
and to the employee dimension (which grows with the data, so it is a shuffle
join, with adaptive execution splitting any skewed key).

A flag counts as Yes (No) when, without surrounding spaces, it reads yes
(no) in any case; ``Unknown`` or null outcomes count in headcounts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.labels import flag_group, is_flag_no, is_flag_yes
from workforce.functions.numbers import decimal_mean, rate_pct
from workforce.functions.rules import (
    ACTION_RULES,
    SEGMENT_RULES,
    age_band,
    income_band,
    risk_bucket,
    risk_score,
    tenure_band,
)
from workforce.operators.aggregate import Mean, attrition_by, attrition_by_dimension
from workforce.operators.checks import keep_known_keys
from workforce.operators.ranking import (
    top_k,
    top_k_matched,
    with_dense_rank,
)
from workforce.sources.tables import Warehouse

EXECUTIVE_MEANS = (
    Mean("avg_monthly_income", "MonthlyIncome", 12),
    Mean("avg_years_at_company", "YearsAtCompany", 12),
    Mean("avg_worklife_balance", "WorkLifeBalance", 12),
    Mean("avg_job_satisfaction", "JobSatisfaction", 12),
)
OVERTIME_MEANS = (
    Mean("avg_job_satisfaction", "JobSatisfaction", 10),
    Mean("avg_worklife_balance", "WorkLifeBalance", 10),
)


# ---------------------------------------------------------------- overall

def attrition_overall(wh: Warehouse) -> DataFrame:
    """One row over every fact row: headcount, leavers and rate.  Empty gives (0, null, null)."""
    return attrition_by(wh.fact, total_name="total_employees")


def executive_summary(wh: Warehouse) -> DataFrame:
    """Overall attrition plus mean income, tenure, work-life balance and job satisfaction."""
    return attrition_by(wh.fact, means=EXECUTIVE_MEANS, total_name="total_employees")


# ---------------------------------------------------------------- job attributes

def attrition_by_job(wh: Warehouse, keys, means=(), fact_keys=(), min_size=None) -> DataFrame:
    """Attrition per job-dimension attribute(s), joining only partial counts."""
    return attrition_by_dimension(wh.fact, wh.dim_job, "job_key", keys, means, fact_keys,
                                  min_size)


def attrition_by_department(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, ["Department"])


def attrition_by_jobrole(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, ["Department", "JobRole"])


def attrition_by_overtime(wh: Warehouse) -> DataFrame:
    """Overtime groups: any casing of yes/no folds to Yes/No; other values stay as stored."""
    return attrition_by_job(wh, {"OverTime": flag_group("OverTime")})


def attrition_by_business_travel(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, ["BusinessTravel"])


def attrition_by_job_level(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, ["JobLevel"])


def attrition_by_education_field(wh: Warehouse) -> DataFrame:
    """Per education field as stored; an unknown (null) field is its own group."""
    return attrition_by_job(wh, ["EducationField"])


def attrition_by_department_overtime(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, {"Department": F.col("Department"),
                                 "OverTime": flag_group("OverTime")})


def attrition_by_department_tenure_band(wh: Warehouse) -> DataFrame:
    return attrition_by_job(wh, ["Department"], fact_keys={"tenure_band": tenure_band()})


def attrition_by_tenure_band_overtime(wh: Warehouse) -> DataFrame:
    """Per tenure band split by overtime group: the two drivers side by side."""
    return attrition_by_job(wh, {"OverTime": flag_group("OverTime")},
                            fact_keys={"tenure_band": tenure_band()}).select(
        "tenure_band", "OverTime", "employees", "attrition_yes", "attrition_rate_pct")


def key_driver_department_role(wh: Warehouse, min_size: int = 15) -> DataFrame:
    """Department and role groups of at least ``min_size`` employees."""
    return attrition_by_job(wh, ["Department", "JobRole"], min_size=min_size)


def key_driver_overtime(wh: Warehouse) -> DataFrame:
    """Overtime groups with mean job satisfaction and work-life balance."""
    return attrition_by_job(wh, {"OverTime": flag_group("OverTime")}, means=OVERTIME_MEANS)


def top_department_role_drivers(wh: Warehouse, k: int = 10, min_size: int = 15) -> DataFrame:
    """The ``k`` large department-role groups with the highest (rounded) attrition rate."""
    order = [F.col("attrition_rate_pct").desc(), F.col("employees").desc(),
             F.col("Department").asc(), F.col("JobRole").asc()]
    return top_k(key_driver_department_role(wh, min_size), order, k)


def overtime_drivers_by_rate(wh: Warehouse) -> DataFrame:
    return key_driver_overtime(wh).orderBy(F.col("attrition_rate_pct").desc_nulls_last(),
                                           F.col("OverTime").asc())


# ---------------------------------------------------------------- employee attributes

def attrition_by_employee(wh: Warehouse, keys) -> DataFrame:
    return attrition_by_dimension(wh.fact, wh.dim_employee, "employee_key", keys)


def attrition_by_gender(wh: Warehouse) -> DataFrame:
    return attrition_by_employee(wh, ["Gender"])


def attrition_by_marital_status(wh: Warehouse) -> DataFrame:
    return attrition_by_employee(wh, ["MaritalStatus"])


def attrition_by_age_band(wh: Warehouse) -> DataFrame:
    """Per age band of the employee dimension (unknown age is its own band)."""
    return attrition_by_employee(wh, {"age_band": age_band()})


# ---------------------------------------------------------------- fact attributes

def attrition_by_income_band(wh: Warehouse) -> DataFrame:
    """Per monthly income band over every fact row (unknown income is its own band)."""
    return attrition_by(wh.fact, {"income_band": income_band()})


def attrition_by_tenure_band(wh: Warehouse) -> DataFrame:
    """Per tenure band over every fact row (no join)."""
    return attrition_by(wh.fact, {"tenure_band": tenure_band()})


def key_driver_tenure_band(wh: Warehouse) -> DataFrame:
    """The tenure report under its key-driver name."""
    return attrition_by_tenure_band(wh)


def tenure_drivers_by_size(wh: Warehouse) -> DataFrame:
    return key_driver_tenure_band(wh).orderBy(F.col("employees").desc(),
                                              F.col("tenure_band").asc())


def attrition_by_job_satisfaction(wh: Warehouse) -> DataFrame:
    return attrition_by(wh.fact, ["JobSatisfaction"])


def attrition_by_worklife_balance(wh: Warehouse) -> DataFrame:
    return attrition_by(wh.fact, ["WorkLifeBalance"])


def attrition_by_environment_satisfaction(wh: Warehouse) -> DataFrame:
    return attrition_by(wh.fact, ["EnvironmentSatisfaction"])


# ---------------------------------------------------------------- row-level views

def current_employees(wh: Warehouse) -> DataFrame:
    """Fact rows whose outcome is flag No.  ``Unknown`` and null are not current."""
    return (wh.fact.where(is_flag_no("Attrition"))
            .select("snapshot_id", "employee_key", "job_key", "Attrition"))


def employee_tenure_bands(wh: Warehouse) -> DataFrame:
    return wh.fact.select("snapshot_id", "YearsAtCompany", tenure_band().alias("tenure_band"))


def star_rows(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows that match both dimensions, with all three tables' columns."""
    fact = wh.fact if fact is None else fact
    return (fact.join(wh.dim_job, "job_key", "inner")
            .join(wh.dim_employee, "employee_key", "inner"))


def employee_star_view(wh: Warehouse) -> DataFrame:
    """The denormalised warehouse: each matching fact row with its employee and job."""
    return star_rows(wh).select(
        "snapshot_id", "EmployeeNumber", "Age", "Gender", "MaritalStatus",
        "Department", "JobRole", "JobLevel", "BusinessTravel", "OverTime", "EducationField",
        "Attrition", "MonthlyIncome", "YearsAtCompany", "JobSatisfaction", "WorkLifeBalance",
        "EnvironmentSatisfaction")


def current_star_rows(wh: Warehouse) -> DataFrame:
    """Current employees' fact rows joined to both dimensions."""
    return star_rows(wh, wh.fact.where(is_flag_no("Attrition")))


def segment_risk_scores(wh: Warehouse) -> DataFrame:
    """Five-factor score and bucket for every current employee."""
    scored = current_star_rows(wh).withColumn("risk_score", risk_score(SEGMENT_RULES))
    return scored.select("snapshot_id", "EmployeeNumber", "risk_score",
                         risk_bucket("risk_score").alias("risk_bucket"))


def action_risk_scores(wh: Warehouse) -> DataFrame:
    """Four-factor action score for every current employee."""
    return current_star_rows(wh).select(
        "snapshot_id", "EmployeeNumber", risk_score(ACTION_RULES).alias("risk_score"))


# ---------------------------------------------------------------- risk reports

def _scored_parts(wh: Warehouse, fact: DataFrame, rules, group_job: list[str],
                  measures: list[str]) -> DataFrame:
    """Partial counts of scored rows that match both dimensions.

    The fact is joined to the job dimension (bounded size) to score each row,
    reduced to partial sums per (employee_key, score, job groups), and only
    then matched to the employee dimension's keys.  Duplicated or hot
    employee keys collapse on the map side before the shuffle.
    """
    scored = (fact.join(wh.dim_job, "job_key", "inner")
              .withColumn("risk_score", risk_score(rules)))
    aggs = [F.count(F.lit(1)).alias("employees"),
            F.sum(F.when(is_flag_yes("Attrition"), 1).otherwise(0)).alias("attrition_yes")]
    for m in measures:
        aggs += [F.sum(F.col(m).cast("long")).alias(f"_sum_{m}"),
                 F.count(F.col(m)).alias(f"_n_{m}")]
    per_employee = scored.groupBy("employee_key", "risk_score", *group_job).agg(*aggs)
    return keep_known_keys(per_employee, wh.dim_employee, "employee_key")


def risk_segments_current_employees(wh: Warehouse) -> DataFrame:
    """Current employees per five-factor bucket: size, mean score, income and tenure."""
    parts = _scored_parts(wh, wh.fact.where(is_flag_no("Attrition")), SEGMENT_RULES, [],
                          ["MonthlyIncome", "YearsAtCompany"])
    grouped = (parts.withColumn("risk_bucket", risk_bucket("risk_score"))
               .groupBy("risk_bucket")
               .agg(F.sum("employees").alias("employees"),
                    F.sum(F.col("risk_score").cast("long") * F.col("employees")).alias("_score"),
                    F.sum("_sum_MonthlyIncome").alias("_inc"),
                    F.sum("_n_MonthlyIncome").alias("_inc_n"),
                    F.sum("_sum_YearsAtCompany").alias("_yac"),
                    F.sum("_n_YearsAtCompany").alias("_yac_n")))
    return grouped.select(
        "risk_bucket", "employees",
        decimal_mean("_score", "employees", 10).alias("avg_risk_score"),
        decimal_mean("_inc", "_inc_n", 12).alias("avg_monthly_income"),
        decimal_mean("_yac", "_yac_n", 10).alias("avg_years_at_company"))


def risk_segments_by_department(wh: Warehouse) -> DataFrame:
    """Current employees per department and five-factor bucket, with mean score."""
    parts = _scored_parts(wh, wh.fact.where(is_flag_no("Attrition")), SEGMENT_RULES,
                          ["Department"], [])
    grouped = (parts.withColumn("risk_bucket", risk_bucket("risk_score"))
               .groupBy("Department", "risk_bucket")
               .agg(F.sum("employees").alias("employees"),
                    F.sum(F.col("risk_score").cast("long") * F.col("employees")).alias("_score")))
    return grouped.select("Department", "risk_bucket", "employees",
                          decimal_mean("_score", "employees", 10).alias("avg_risk_score"))


def attrition_by_risk_bucket(wh: Warehouse) -> DataFrame:
    """Five-factor bucket against outcomes, over all employees (leavers too)."""
    parts = _scored_parts(wh, wh.fact, SEGMENT_RULES, [], [])
    grouped = (parts.withColumn("risk_bucket", risk_bucket("risk_score"))
               .groupBy("risk_bucket")
               .agg(F.sum("employees").alias("employees"),
                    F.sum("attrition_yes").alias("attrition_yes")))
    return grouped.select("risk_bucket", "employees", "attrition_yes",
                          rate_pct("attrition_yes", "employees").alias("attrition_rate_pct"))


def risk_factor_prevalence(wh: Warehouse, rules=SEGMENT_RULES) -> DataFrame:
    """For each rule: how many current employees it flags, their share and its points."""
    current = wh.fact.where(is_flag_no("Attrition")).join(wh.dim_job, "job_key", "inner")
    flags = [F.when(rule.flag(), 1).otherwise(0).alias(rule.name) for rule in rules]
    per_employee = keep_known_keys(
        current.select("employee_key", *flags)
        .groupBy("employee_key", *[r.name for r in rules])
        .agg(F.count(F.lit(1)).alias("_rows")),
        wh.dim_employee, "employee_key")
    wide = per_employee.agg(
        F.sum("_rows").alias("_total"),
        *[F.sum(F.col(r.name) * F.col("_rows")).alias(r.name) for r in rules])
    stacked = wide.select(
        "_total",
        F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.points).alias("points"),
                     F.coalesce(F.col(r.name), F.lit(0)).cast("long").alias("employees_flagged"))
            for r in rules])).alias("r"))
    return stacked.select(
        "r.rule", "r.points", "r.employees_flagged",
        rate_pct("r.employees_flagged", F.coalesce("_total", F.lit(0))).alias("pct_flagged"))


def _action_order(*, with_employee: bool = True) -> list:
    """Highest score first, then lowest income, then employee number and snapshot."""
    number = [F.col("EmployeeNumber").asc_nulls_first()] if with_employee else []
    return [F.col("risk_score").desc(), F.col("MonthlyIncome").asc_nulls_first(), *number,
            F.col("snapshot_id").asc()]


def _highest_risks(wh: Warehouse, k: int, group: tuple[str, ...] = (), rank_name: str = "rank") -> DataFrame:
    """The ``k`` current employees with the highest action score, overall or per ``group``."""
    scored = (wh.fact.where(is_flag_no("Attrition")).join(wh.dim_job, "job_key", "inner")
              .withColumn("risk_score", risk_score(ACTION_RULES)))
    return top_k_matched(scored, wh.dim_employee.select("employee_key", "EmployeeNumber"), "employee_key",
                         _action_order(with_employee=False), _action_order(), k, group, rank_name)


def top_high_risk_employees(wh: Warehouse, k: int = 25) -> DataFrame:
    """The ``k`` current employees with the highest action score, lowest income first among
    equals, with the dense rank of their score."""
    ranked = with_dense_rank(_highest_risks(wh, k), "risk_score", "risk_rank", _action_order())
    return ranked.select(
        "EmployeeNumber", "Department", "JobRole", "OverTime", "YearsAtCompany",
        "MonthlyIncome", "JobSatisfaction", "WorkLifeBalance", "risk_score", "risk_rank")


def top_high_risk_by_department(wh: Warehouse, k: int = 5) -> DataFrame:
    """Per department, the ``k`` current employees with the highest action score."""
    return _highest_risks(wh, k, ("Department",), "dept_rank").select(
        "Department", "dept_rank", "EmployeeNumber", "snapshot_id",
        "risk_score", "MonthlyIncome").orderBy("Department", "dept_rank")


# ---------------------------------------------------------------- coverage

def unused_job_rows(wh: Warehouse) -> DataFrame:
    """Job dimension rows no fact row refers to."""
    # Distinct first: a job key on a tenth of the fact collapses map-side.
    used = wh.fact.select("job_key").where(F.col("job_key").isNotNull()).distinct()
    return (wh.dim_job.join(used, "job_key", "left_anti")
            .select("job_key", "Department", "JobRole", "JobLevel", "OverTime"))


def employees_without_snapshot(wh: Warehouse) -> DataFrame:
    """Employee dimension rows with no fact row."""
    used = (wh.fact.select("employee_key").where(F.col("employee_key").isNotNull())
            .distinct())
    return (wh.dim_employee.join(used, "employee_key", "left_anti")
            .select("employee_key", "EmployeeNumber"))


# ---------------------------------------------------------------- readout

def executive_readout(wh: Warehouse, k: int = 10, min_size: int = 15) -> DataFrame:
    """The executive summary and the three ordered key-driver lists as one readout.

    One row per readout line: ``section`` and ``position`` give the order,
    ``segment`` names the group, and the trio plus the summary means follow.
    """
    summary = executive_summary(wh).select(
        F.lit("executive_summary").alias("section"), F.lit(1).alias("position"),
        F.lit("all employees").alias("segment"),
        F.col("total_employees").alias("employees"), "attrition_yes", "attrition_rate_pct",
        "avg_monthly_income", "avg_years_at_company", "avg_worklife_balance",
        "avg_job_satisfaction")

    def section(df: DataFrame, name: str, segment, order) -> DataFrame:
        # Each list is at most a few rows, so numbering them in one window is cheap.
        w = Window.orderBy(*order)
        return df.select(
            F.lit(name).alias("section"), F.row_number().over(w).alias("position"),
            segment.alias("segment"), "employees", "attrition_yes", "attrition_rate_pct",
            F.lit(None).cast("decimal(12,2)").alias("avg_monthly_income"),
            F.lit(None).cast("decimal(12,2)").alias("avg_years_at_company"),
            (F.col("avg_worklife_balance").cast("decimal(12,2)")
             if "avg_worklife_balance" in df.columns
             else F.lit(None).cast("decimal(12,2)")).alias("avg_worklife_balance"),
            (F.col("avg_job_satisfaction").cast("decimal(12,2)")
             if "avg_job_satisfaction" in df.columns
             else F.lit(None).cast("decimal(12,2)")).alias("avg_job_satisfaction"))

    roles = section(top_department_role_drivers(wh, k, min_size), "top_department_role_drivers",
                    F.concat_ws(" / ", "Department", "JobRole"),
                    [F.col("attrition_rate_pct").desc(), F.col("employees").desc(),
                     F.col("Department"), F.col("JobRole")])
    overtime = section(key_driver_overtime(wh), "overtime_drivers_by_rate",
                       F.col("OverTime"),
                       [F.col("attrition_rate_pct").desc_nulls_last(), F.col("OverTime")])
    tenure = section(key_driver_tenure_band(wh), "tenure_drivers_by_size",
                     F.col("tenure_band"), [F.col("employees").desc(), F.col("tenure_band")])
    return (summary.unionByName(roles).unionByName(overtime).unionByName(tenure)
            .orderBy(F.when(F.col("section") == "executive_summary", 0)
                     .when(F.col("section") == "top_department_role_drivers", 1)
                     .when(F.col("section") == "overtime_drivers_by_rate", 2)
                     .otherwise(3), "position"))
