"""Top-k over a join, cut to the first rows of every key beforehand, equals the plain join's top-k."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from workforce.operators.ranking import top_k, top_k_matched, top_k_per_group
from workforce.plans import jobs


def order():
    return [F.col("score").desc(), F.col("income").asc_nulls_first(),
            F.col("number").asc_nulls_first(), F.col("sid").asc()]


def row_order():
    return [F.col("score").desc(), F.col("income").asc_nulls_first(), F.col("sid").asc()]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(7)
    rows = []
    for sid in range(400):
        score = rng.choice([0, 10, 30, 50, 80, None])
        income = rng.choice([None, 1000, 2000, 2000, 3000, rng.randint(1000, 9000)])
        rows.append((sid, 3 if sid % 3 == 0 else sid % 150, score, income))  # a third share one key
    # The best-scored rows point at employee keys with no dimension row.
    rows += [(1000 + i, 5000 + i, 90, None) for i in range(30)]
    facts = spark.createDataFrame(rows, "sid long, key long, score int, income int")
    lookup = spark.createDataFrame([(k, 900 - k if k % 7 else None) for k in range(150)],
                                   "key long, number long")
    return facts, lookup


@pytest.mark.parametrize("k", [1, 5, 25, 60])
def test_matches_plain_join(tables, k):
    facts, lookup = tables
    want = top_k(facts.join(lookup, "key"), order(), k).collect()
    assert top_k_matched(facts, lookup, "key", row_order(), order(), k).collect() == want


@pytest.mark.parametrize("k", [1, 3, 7])
def test_per_group_matches_plain_join(tables, k):
    facts, lookup = tables
    facts = facts.withColumn("dept", F.when(F.col("sid") % 5 != 0, (F.col("sid") % 4).cast("string")))
    columns = ["dept", "rank", "sid", "key", "score", "income", "number"]
    got = top_k_matched(facts, lookup, "key", row_order(), order(), k, ["dept"]).select(columns)
    want = top_k_per_group(facts.join(lookup, "key"), ["dept"], order(), k).select(columns)
    assert set(got.collect()) == set(want.collect())


def test_building_the_lists_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "plans only")
    try:
        jobs.top_high_risk_employees(spark, sf001)
        jobs.top_high_risk_by_department(spark, sf001)
        assert not tracker.getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
