"""How strongly attributes go with leaving, and how long hires stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.labels import is_flag_no, is_flag_yes
from workforce.sources.tables import Warehouse

NOT_ATTRIBUTES = {"EmployeeNumber", "Attrition", "snapshot_id", "employee_key", "job_key"}


def _known_outcomes(fact: DataFrame) -> DataFrame:
    """Fact rows of leavers (``left`` 1) and current employees (0); unknown outcomes are left out."""
    return (fact.where(is_flag_yes("Attrition") | is_flag_no("Attrition"))
            .withColumn("left", F.when(is_flag_yes("Attrition"), 1).otherwise(0)))


def retention(wh: Warehouse) -> DataFrame:
    """Kaplan-Meier share of hires still there after each year, per department.

    Current employees count as present for their years so far.  Negative years
    count as 0, and rows without years or without a job row are left out.  The
    fact is reduced to counts per job and year before it meets the job
    dimension; the windows run over one row per department and year.
    """
    per_job = (_known_outcomes(wh.fact.where(F.col("YearsAtCompany").isNotNull()))
               .groupBy("job_key", F.greatest("YearsAtCompany", F.lit(0)).alias("years"))
               .agg(F.count("*").alias("rows"), F.sum("left").alias("leavers")))
    per_year = (per_job.join(wh.dim_job.select("job_key", "Department"), "job_key")
                .groupBy("Department", "years").agg(F.sum("rows").alias("rows"), F.sum("leavers").alias("leavers")))
    later = Window.partitionBy("Department").orderBy(F.desc("years"))
    earlier = Window.partitionBy("Department").orderBy("years")
    counted = per_year.withColumn("at_risk", F.sum("rows").over(later))
    stayed = F.collect_list(1 - F.col("leavers") / F.col("at_risk")).over(earlier)
    return counted.select("Department", "years", "at_risk", "leavers", F.aggregate(
        stayed, F.lit(1.0), lambda share, x: share * x).alias("retained_share"))


def driver_strength(wh: Warehouse) -> DataFrame:
    """Bias-corrected Cramér's V between each attribute and leaving: attribute, groups, strength.

    0 means no connection and 1 that the attribute tells leavers apart.  Null is
    a value of its own.  Without known outcomes every attribute has no groups and
    strength 0.  Rows are turned into (attribute, value) pairs and
    counted map-side, so a frequent value costs one row a task.
    """
    star = (_known_outcomes(wh.fact).join(wh.dim_job, "job_key")
            .join(wh.dim_employee.drop("EmployeeNumber"), "employee_key"))
    names = [c for c in star.columns if c not in NOT_ATTRIBUTES | {"left"}]
    pairs = star.select("left", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in names])).alias("a"))
    cells = pairs.groupBy("a.attribute", "a.value").agg(F.count("*").alias("rows"), F.sum("left").alias("leavers"))
    # Chi-squared is the sum of (leavers - expected)^2 / rows over the values, over share * (1 - share).
    totals = cells.groupBy("attribute").agg(
        F.sum("rows").alias("n"), F.sum("leavers").alias("l"), F.count("*").alias("groups"))
    share = F.col("l") / F.col("n")
    deviation = F.pow(F.col("leavers") - F.col("rows") * share, F.lit(2)) / F.col("rows")
    spread = (cells.join(totals, "attribute").groupBy("attribute", "n", "l", "groups")
              .agg(F.sum(deviation).alias("deviation")))
    n, r = F.col("n"), F.col("groups")
    phi = F.col("deviation") / (n * share * (1 - share))
    corrected = F.greatest(F.lit(0.0), phi - (r - 1) / (n - 1)) / (1 - 1 / (n - 1))
    undefined = (r == 1) | (r == n) | (F.col("l") == 0) | (F.col("l") == n)
    strengths = spread.select("attribute", "groups", F.when(undefined, 0.0).otherwise(
        F.least(F.lit(1.0), F.sqrt(corrected))).alias("strength"))
    attributes = star.sparkSession.createDataFrame([(name,) for name in names], "attribute string")
    return attributes.join(strengths, "attribute", "left").na.fill(0)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hires still there after each year, per department of the published warehouse."""
    return retention(Warehouse.published(spark, data_dir))


def attrition_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each attribute of the published warehouse goes with leaving."""
    return driver_strength(Warehouse.published(spark, data_dir))
