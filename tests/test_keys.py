"""Surrogate keys are 1..n in natural-key order whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from workforce.operators.keys import assign_sequential_keys


def test_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 100003).alias("n")).distinct()
    keyed = assign_sequential_keys(df, ["n"], "key", num_partitions=7)
    rows = keyed.orderBy("n").collect()
    assert [r["key"] for r in rows] == list(range(1, 5001))


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 13 % 3001).alias("n"))
    a = assign_sequential_keys(df.repartition(3), ["n"], "key", num_partitions=4)
    b = assign_sequential_keys(df.repartition(11), ["n"], "key", num_partitions=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_keys_with_null_and_multi_column_order(spark):
    df = spark.createDataFrame([("b", None), ("a", 2), (None, 1), ("a", None)], "x string, y int")
    keyed = assign_sequential_keys(df, ["x", "y"], "key", num_partitions=3)
    got = {(r["x"], r["y"]): r["key"] for r in keyed.collect()}
    assert got == {(None, 1): 1, ("a", None): 2, ("a", 2): 3, ("b", None): 4}
