"""Top-k lists, overall and per group.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own best k rows and only those
are merged, so no full sort or single-partition shuffle of the input happens.
A dense rank over the result is computed *after* the cut; that is exact,
because a row's dense rank depends only on the distinct scores above it, and
the sort keeps all of those inside the first k rows.

A per-group top-k filters ``row_number() <= k``; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so every task forwards at most k rows
per group, and a group holding a third of all rows costs no more to shuffle
than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (which should end in a unique key)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def with_dense_rank(top: DataFrame, score: str, name: str, order: Sequence[Column]) -> DataFrame:
    """Add the dense rank of ``score`` (highest first) to an already cut top-k list.

    The window has no partition; it runs over at most k rows.
    """
    w = Window.orderBy(F.col(score).desc())
    return top.withColumn(name, F.dense_rank().over(w).cast("long")).orderBy(*order)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k_matched(rows: DataFrame, lookup: DataFrame, key: str, row_order: Sequence[Column],
                  order: Sequence[Column], k: int, group: Sequence[str] = (),
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``rows`` inner-joined to ``lookup`` in ``order``, overall or per ``group``.

    ``lookup`` holds one row per ``key``, and ``row_order`` is ``order`` without
    the columns of ``lookup``.  Those are the same for all rows of a key, so a
    key's rows beyond its first ``k`` can never be in the result: they are left
    out before the shuffle, and a key that holds a third of all rows costs no
    more than ``k`` rows a task.  With ``group`` the rows are numbered 1..k in
    ``rank_name``.
    """
    first = top_k_per_group(rows, [key, *group], row_order, k, "_place").drop("_place")
    matched = first.join(lookup, key, "inner")
    return top_k_per_group(matched, group, order, k, rank_name) if group else top_k(matched, order, k)
