"""Attrition propensity: learn from past outcomes, score current employees.

The rule scores are explainable but fixed.  This model learns weights from
the warehouse itself: every employee whose outcome is known (flag Yes or No)
is a training example, described by the job labels, the employee's
background and the fact's measures.  It is a Spark ML pipeline (string
indexing, one-hot encoding, vector assembly, logistic regression), so both
training and scoring run distributed on the executors; nothing passes
through the driver but the fitted coefficients.  The steps go over the joined rows
many times, so these are written to a work table once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import flag_group, is_flag_no, is_flag_yes
from workforce.plans.reports import star_rows
from workforce.session import new_work_dir
from workforce.sources.tables import Warehouse

CATEGORICAL = ["Department", "JobRole", "BusinessTravel", "OverTime", "EducationField",
               "Gender", "MaritalStatus"]
NUMERIC = ["JobLevel", "Age", "DistanceFromHome", "Education", "NumCompaniesWorked",
           "TotalWorkingYears", "EnvironmentSatisfaction", "JobInvolvement", "JobSatisfaction",
           "RelationshipSatisfaction", "WorkLifeBalance", "MonthlyIncome", "DailyRate",
           "HourlyRate", "MonthlyRate", "PercentSalaryHike", "StockOptionLevel",
           "PerformanceRating", "TrainingTimesLastYear", "YearsAtCompany", "YearsInCurrentRole",
           "YearsSinceLastPromotion", "YearsWithCurrManager"]


def model_rows(wh: Warehouse) -> DataFrame:
    """Fact rows matching both dimensions, with features and a 1/0 label (null if unknown).

    Missing numbers are imputed as 0 with an indicator column; missing labels
    become their own category.
    """
    rows = star_rows(wh)
    cols = [F.col("snapshot_id"), F.col("EmployeeNumber")]
    for c in CATEGORICAL:
        value = flag_group(c) if c == "OverTime" else F.col(c)
        cols.append(F.coalesce(value, F.lit("(missing)")).alias(c))
    for c in NUMERIC:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    label = (F.when(is_flag_yes("Attrition"), 1.0).when(is_flag_no("Attrition"), 0.0))
    cols.append(label.alias("label"))
    return rows.select(*cols)


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    inputs = ([f"{c}_vec" for c in CATEGORICAL] + NUMERIC + [f"{c}_missing" for c in NUMERIC])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass(frozen=True)
class Propensity:
    model: PipelineModel
    scored: DataFrame


def fit_propensity(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on rows with a known outcome."""
    return propensity_pipeline(reg_param).fit(training.where(F.col("label").isNotNull()))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of leaving for each row."""
    out = model.transform(rows)
    return out.select("snapshot_id", "EmployeeNumber",
                      vector_to_array("probability")[1].alias("attrition_probability"))


def attrition_propensity(wh: Warehouse, reg_param: float = 0.01) -> Propensity:
    """Train on every employee with a known outcome; score the current employees."""
    joined = model_rows(wh)
    work = new_work_dir(joined.sparkSession, "model-rows")
    joined.write.parquet(work)
    rows = joined.sparkSession.read.schema(joined.schema).parquet(work)
    model = fit_propensity(rows, reg_param)
    current = rows.where(F.col("label") == 0.0)
    return Propensity(model, score(model, current))
