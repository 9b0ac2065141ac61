"""Surrogate keys 1..n that do not depend on how the input is partitioned.

A key is the row's position in a total order of its natural key, so the same
input always gets the same keys.  Computing positions with a global
``row_number()`` would pull every row into one task.  Instead:

1. range-partition the rows on the natural key and sort inside each
   partition, so partition ``p`` holds a contiguous run of the order;
2. ``monotonically_increasing_id()`` then encodes (partition, position within
   the partition) as ``p << 33 | i``;
3. count rows per partition (one small row per partition), turn the counts
   into running offsets, and add each row's offset to its position.

The offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.  Range boundaries come from sampling,
but the resulting numbering is the global order whatever the boundaries are.
The numbered rows are cut from their lineage with ``checkpoint()`` (a
reliable checkpoint in the shared checkpoint folder), so a lost executor
recomputes from that file rather than re-sampling the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def assign_sequential_keys(df: DataFrame, order: Sequence[str], key_name: str,
                           num_partitions: int | None = None,
                           checkpoint: bool = True) -> DataFrame:
    """Add ``key_name`` = 1..n following ascending ``order`` (nulls first).

    The rows must be distinct on ``order``; ties would be numbered in an
    arbitrary order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols: list[Column] = [F.col(c).asc_nulls_first() for c in order]
    ranged = (df.repartitionByRange(parts, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    if checkpoint:
        ranged = ranged.checkpoint(eager=True)
    located = (ranged
               .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    key = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(1)).cast("long")
    return numbered.withColumn(key_name, key).drop("_mid", "_part", "_pos", "_offset")
