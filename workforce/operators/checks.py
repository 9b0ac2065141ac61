"""Data-quality building blocks: null counts, repeated keys, orphans.

Each check is one aggregation (partial on the map side, so wide tables and
hot keys cost little to shuffle) or one anti join, and returns the
violations as rows rather than raising, so a person or a job can act on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                value_col: str = "violations") -> DataFrame:
    """One row per column with the number of rows where it is null (0 included).

    All columns are counted in a single pass, then unpivoted.
    """
    wide = df.agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in columns
    ])
    return unpivot_counts(wide, columns, name_col, value_col, zero_on_empty=True)


def unpivot_counts(wide: DataFrame, columns: Sequence[str], name_col: str, value_col: str,
                   zero_on_empty: bool = True) -> DataFrame:
    """Turn a one-row table of counts into (name, count) rows."""
    stacked = wide.unpivot([], list(columns), name_col, value_col)
    if zero_on_empty:
        stacked = stacked.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0).cast("long")))
    return stacked


def repeated_values(df: DataFrame, key: str | Column, count_name: str = "occurrences",
                    key_name: str | None = None) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each.

    Null is one value: two or more null keys give one row with a null key.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if key_name:
        key_col = key_col.alias(key_name)
    return (df.groupBy(key_col)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` has no row in ``dim``; a null key never matches.

    Null keys are kept aside before the anti join: they cannot match, and in
    the join they would all hash to one task.
    """
    keyed = fact.where(F.col(key).isNotNull())
    missing = keyed.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return missing.unionByName(fact.where(F.col(key).isNull()))


def text_too_long(c: str, max_len: int, cleaner=None) -> Column:
    """True when the (optionally cleaned) text is longer than ``max_len`` characters."""
    value = cleaner(c) if cleaner else F.col(c)
    return F.coalesce(F.length(value) > max_len, F.lit(False))


def keep_known_keys(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` has a row in ``dim`` (each row kept once).

    Written as an inner join with the dimension's distinct keys rather than a
    semi join: Catalyst pushes a semi join below a preceding aggregate, which
    would shuffle the raw rows of a hot key into one task; the inner join
    stays above it, so partial aggregation collapses hot keys first.
    """
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(known, key, "inner")
