"""Reproducible shuffle of a table into shards of equal row counts.

Every row gets a global number, a keyed permutation of 0..n-1 scatters the
numbers, and the permuted number alone tells shard and slot: shard
``p % shards``, slot ``p div shards``.  Counts therefore differ by one at most,
and any reader can compute where row ``i`` went without a lookup.

The permutation is a Feistel network on two mixed-radix halves (``a * b`` is
the smallest near-square grid with at least n cells).  A value that lands
outside 0..n-1 walks on through the same permutation until it is inside, which
keeps the mapping one-to-one.

Only SQL expressions are used.  Rows are numbered in hash order within fixed
hash ranges, so no task sees more than its ranges and repeated rows, however
many, travel as one row with a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges that are numbered independently; their totals form a table of this many rows.
RANGE_BITS = 12
ROUNDS = 4
# The grid has fewer than sqrt(n) + 1 cells outside 0..n-1, so a walk of this many steps
# ends for every n up to 1,000, and beyond that fails with a chance under 1e-40 a row.
MAX_WALK = 32


def _permuted(seed: int) -> Column:
    """Place of column ``x`` in a permutation of 0..n-1; needs columns ``x``, ``n``, ``a`` and ``b``."""
    def network(x: str) -> str:
        return f"""aggregate(sequence(1, {ROUNDS}), named_struct('l', {x} div b, 'r', {x} % b),
            (s, i) -> IF(i % 2 = 1,
                named_struct('l', (s.l + pmod(xxhash64(s.r, i, {seed}L), a)) % a, 'r', s.r),
                named_struct('l', s.l, 'r', (s.r + pmod(xxhash64(s.l, i, {seed}L), b)) % b)),
            s -> s.l * b + s.r)"""
    return F.expr(f"""aggregate(sequence(2, {MAX_WALK}), {network('x')},
        (p, k) -> IF(p < n, p, {network('p')}),
        p -> IF(p < n, p, CAST(raise_error('the permutation walk did not end') AS BIGINT)))""")


def assign_shards(rows: DataFrame, shards: int, seed: int = 2024) -> DataFrame:
    """``rows`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard).

    The result depends only on the rows' values, the shard count and the seed,
    not on partitioning.  Equal rows are interchangeable and each gets a place
    of its own; null values are ordinary values; an empty table stays empty.
    Columns of ``rows`` may have any name: they are carried in one struct.
    Select narrow rows (keys, sizes) first, since every column is a grouping key.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    counted = (packed.groupBy("row").agg(F.count("*").alias("copies"))
               .withColumn("hash", F.xxhash64("row"))
               .withColumn("range", F.shiftrightunsigned("hash", 64 - RANGE_BITS)))
    everything = Window.partitionBy()
    ranges = (counted.groupBy("range").agg(F.sum("copies").alias("size"))
              .withColumn("total", F.sum("size").over(everything))
              .withColumn("before", F.sum("size").over(everything.orderBy("range")) - F.col("size")))
    inside = Window.partitionBy("range").orderBy("hash", "row")
    numbered = (counted.withColumn("upto", F.sum("copies").over(
                    inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .join(F.broadcast(ranges.drop("size")), "range")
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))))
    number = F.col("before") + F.col("upto") - F.col("copy")
    grid = (numbered.select("row", number.alias("x"), F.col("total").alias("n"))
            .withColumn("a", F.ceil(F.sqrt("n")))
            .withColumn("b", F.ceil(F.col("n") / F.col("a"))))
    return (grid.select("row", _permuted(int(seed)).alias("place"))
            .select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                    F.expr(f"place div {int(shards)}").alias("slot")))
