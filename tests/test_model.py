"""The propensity model ranks held-out leavers above stayers."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from workforce.plans import model
from workforce.sources.tables import Warehouse


def test_held_out_auc_beats_chance(spark, sf001):
    rows = model.model_rows(Warehouse.published(spark, sf001)).where(F.col("label").isNotNull())
    bucket = F.abs(F.xxhash64("snapshot_id")) % 5
    train, test = rows.where(bucket != 0), rows.where(bucket == 0)
    fitted = model.fit_propensity(train)
    scored = fitted.transform(test).withColumn(
        "p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_scores_only_current_employees(spark, sf001):
    wh = Warehouse.published(spark, sf001)
    result = model.attrition_propensity(wh)
    scored = result.scored
    assert scored.count() == model.model_rows(wh).where(F.col("label") == 0.0).count()
    probs = scored.agg(F.min("attrition_probability"), F.max("attrition_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
