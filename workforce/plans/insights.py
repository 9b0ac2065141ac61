"""Figures behind the reports: the dashboard's KPI layer, pay gaps of people at risk, the rules' odds and turnover over time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.labels import flag_group, is_flag_no, is_flag_yes
from workforce.functions.numbers import rate_pct
from workforce.functions.rules import SEGMENT_RULES, RiskRule, risk_bucket, risk_score, tenure_band
from workforce.operators.aggregate import attrition_parts, finish
from workforce.operators.checks import keep_known_keys
from workforce.plans.history import employee_states
from workforce.plans.reports import EXECUTIVE_MEANS, current_star_rows
from workforce.sources.tables import Warehouse, read_feed

KPI_ATTRIBUTES = ("Department", "JobRole", "OverTime", "tenure_band")
PEERS = ["Department", "JobRole", "JobLevel"]


def kpi_cube(wh: Warehouse) -> DataFrame:
    """The executive figures for every combination of department, role, overtime and tenure band.

    An attribute is null where a row covers all its values; the row with four
    nulls covers everyone.  The cube is taken over counts per job and tenure
    band, so its sixteen groupings repeat a few thousand rows, not the fact.
    """
    parts = attrition_parts(wh.fact, {"job_key": "job_key", "tenure_band": tenure_band()},
                            [mean.column for mean in EXECUTIVE_MEANS])
    sums = [c for c in parts.columns if c not in ("job_key", "tenure_band")]
    combined = (parts.join(wh.dim_job, "job_key").withColumn("OverTime", flag_group("OverTime"))
                .cube(*KPI_ATTRIBUTES).agg(*[F.sum(c).alias(c) for c in sums]))
    return finish(combined, KPI_ATTRIBUTES, EXECUTIVE_MEANS)


def pay_gaps(wh: Warehouse) -> DataFrame:
    """Current employees at high risk who earn less than the median of their peers, and by how much.

    Peers share department, role and job level; a person is among their own
    peers.  The exact median comes from counts per income, which are added up
    before the shuffle, so the most common job costs no more than others.
    """
    paid = (current_star_rows(wh).where("MonthlyIncome IS NOT NULL")
            .select("snapshot_id", "EmployeeNumber", *PEERS, risk_score().alias("risk_score"), "MonthlyIncome"))
    medians = (paid.groupBy(*PEERS, "MonthlyIncome").agg(F.count("*").alias("rows"))
               .groupBy(*PEERS).agg(F.percentile("MonthlyIncome", F.lit(0.5), F.col("rows")).alias("peer_median")))
    return (paid.where(risk_bucket() == "High").join(medians, PEERS).where("MonthlyIncome < peer_median")
            .select("snapshot_id", "EmployeeNumber", *PEERS, "risk_score", "MonthlyIncome", "peer_median",
                    (F.col("peer_median") - F.col("MonthlyIncome")).alias("pay_gap")))


def fit_log_odds(flags: np.ndarray, stayed: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Weights of binary ``flags`` (a row per group of people) that best explain who left.

    They maximise the log-likelihood minus half the sum of their squares; the
    constant is free.  Newton's method, with steps halved while they overshoot.
    """
    x = np.column_stack([np.ones(len(flags)), flags])
    penalty = np.array([0.0] + [1.0] * flags.shape[1])

    def value(w: np.ndarray) -> float:
        z = x @ w
        return float(left @ z - (left + stayed) @ np.logaddexp(0, z) - penalty @ w**2 / 2)

    weights = np.zeros(x.shape[1])
    weights[0] = np.log(left.sum() / stayed.sum())
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (left - (left + stayed) * chance) - penalty * weights
        bend = (x.T * ((left + stayed) * chance * (1 - chance))) @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        while value(weights + step) < value(weights) and np.abs(step).max() > 1e-12:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights[1:]


def rule_odds(wh: Warehouse, rules: tuple[RiskRule, ...] = SEGMENT_RULES) -> DataFrame:
    """For each rule, the factor by which it raises the odds of leaving while the others are equal.

    Spark counts stayers and leavers per combination of triggered rules, at most
    two to the power of their number; the odds are fitted to these counts.  They
    are null when nobody left or nobody stayed.
    """
    names = [rule.name for rule in rules]
    known = (wh.fact.where(is_flag_yes("Attrition") | is_flag_no("Attrition")).join(wh.dim_job, "job_key")
             .select("employee_key", is_flag_yes("Attrition").cast("int").alias("left"),
                     *[rule.flag().cast("int").alias(rule.name) for rule in rules]))
    per_employee = known.groupBy("employee_key", *names).agg(F.count("*").alias("rows"), F.sum("left").alias("left"))
    cells = (keep_known_keys(per_employee, wh.dim_employee, "employee_key")
             .groupBy(*names).agg(F.sum("rows").alias("rows"), F.sum("left").alias("left")).collect())
    left = np.array([c["left"] for c in cells], "f8")
    stayed = np.array([c["rows"] for c in cells], "f8") - left
    odds: list[float | None] = [None] * len(rules)
    if left.sum() and stayed.sum():
        odds = np.exp(fit_log_odds(np.array([[c[n] for n in names] for c in cells], "f8"), stayed, left)).tolist()
    return wh.fact.sparkSession.createDataFrame(
        [(rule.name, rule.points, ratio) for rule, ratio in zip(rules, odds)],
        "rule string, points int, odds_ratio double")


def turnover_by_month(states: DataFrame) -> DataFrame:
    """Headcount, leavers and turnover rate per calendar month and department.

    ``states`` has one row per employee and extraction (see
    :func:`~workforce.plans.history.employee_states`); a state lasts until the
    employee's next one.  Someone counts for a month if they are employed at its
    end.  Someone has left in the month of the first state that says so.

    A state adds its employee in one month and takes them away in the month of
    the next state.  These changes are summed per month and department, and
    adding them up along the calendar gives the headcount, so no employee is
    repeated for every month they stay.
    """
    in_time = Window.partitionBy("EmployeeNumber").orderBy("extracted_at")
    dated = states.select(
        "Department", F.trunc("extracted_at", "month").alias("month"),
        F.trunc(F.lead("extracted_at").over(in_time), "month").alias("until"),
        F.col("Attrition").eqNullSafe("No").cast("int").alias("employed"),
        (F.col("Attrition").eqNullSafe("Yes") & ~F.lag("Attrition").over(in_time).eqNullSafe("Yes"))
        .cast("int").alias("left"))
    changes = (dated.select("Department", F.explode(F.array(
        F.struct("month", F.col("employed").alias("change"), "left"),
        F.struct(F.col("until").alias("month"), (-F.col("employed")).alias("change"), F.lit(0).alias("left")))).alias("c"))
        .select("Department", "c.*").where("month IS NOT NULL")
        .groupBy("Department", "month").agg(F.sum("change").alias("change"), F.sum("left").alias("leavers")).checkpoint())
    first, last = changes.agg(F.min("month"), F.max("month")).first()
    calendar = (changes.select("Department").distinct()
                .select("Department", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"),
                                                           F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        F.lit(0).alias("change"), F.lit(0).alias("leavers")))
    so_far = Window.partitionBy("Department").orderBy("month")
    return (changes.unionByName(calendar).groupBy("month", "Department")
            .agg(F.sum("change").alias("change"), F.sum("leavers").alias("leavers"))
            .select("month", "Department", F.sum("change").over(so_far).alias("headcount"), "leavers")
            .where("headcount > 0 OR leavers > 0")
            .withColumn("turnover_pct", rate_pct(F.col("leavers"), F.col("headcount") + F.col("leavers"))))


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_cube(Warehouse.published(spark, data_dir))


def high_risk_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_gaps(Warehouse.published(spark, data_dir))


def risk_rule_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_odds(Warehouse.published(spark, data_dir))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_by_month(employee_states(read_feed(spark, data_dir)))
