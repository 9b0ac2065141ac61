"""Headcount, leavers, exact rates and exact means per segment.

Every attrition report has the same shape: group rows, count them, count the
leavers, and turn the two into a rate.  The counts and the sums behind the
means are *additive*, which this module exploits: a report over a dimension
attribute first reduces the fact to partial counts per dimension key (a
map-side partial aggregate, so a hot key such as the most common job costs
one row per task, never a skewed shuffle), then joins those few rows to the
dimension and adds the partials up.  The big fact never travels through a
join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import is_flag_yes
from workforce.functions.numbers import decimal_mean, rate_pct

Keys = Sequence[str | Column] | Mapping[str, Column | str]


@dataclass(frozen=True)
class Mean:
    """A reported mean: output name, source column and decimal precision (scale 2)."""

    name: str
    column: str
    precision: int = 12


def key_columns(keys: Keys) -> list[Column]:
    """Normalise grouping keys to named Columns."""
    if isinstance(keys, Mapping):
        return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keys.items()]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def key_names(df: DataFrame, keys: Keys) -> list[str]:
    return df.select(*key_columns(keys)).columns


def _sum_name(column: str) -> str:
    return f"_sum_{column}"


def _count_name(column: str) -> str:
    return f"_n_{column}"


def attrition_parts(df: DataFrame, keys: Keys, measures: Sequence[str] = (),
                    outcome: str = "Attrition") -> DataFrame:
    """Additive partial counts per key: ``employees``, ``attrition_yes`` and,
    per measure, the sum and count of its non-null values.

    ``attrition_yes`` sums a 1/0 indicator, so over no rows at all it is null,
    not 0.
    """
    aggs = [
        F.count(F.lit(1)).alias("employees"),
        F.sum(F.when(is_flag_yes(outcome), 1).otherwise(0)).alias("attrition_yes"),
    ]
    for m in dict.fromkeys(measures):
        aggs.append(F.sum(F.col(m).cast("long")).alias(_sum_name(m)))
        aggs.append(F.count(F.col(m)).alias(_count_name(m)))
    return df.groupBy(*key_columns(keys)).agg(*aggs)


def combine_parts(parts: DataFrame, keys: Keys, measures: Sequence[str] = ()) -> DataFrame:
    """Add partial counts up to coarser keys."""
    aggs = [F.sum("employees").alias("employees"), F.sum("attrition_yes").alias("attrition_yes")]
    for m in dict.fromkeys(measures):
        aggs.append(F.sum(_sum_name(m)).alias(_sum_name(m)))
        aggs.append(F.sum(_count_name(m)).alias(_count_name(m)))
    return parts.groupBy(*key_columns(keys)).agg(*aggs)


def finish(parts: DataFrame, names: Sequence[str], means: Sequence[Mean] = (),
           min_size: int | None = None, total_name: str = "employees") -> DataFrame:
    """Final report columns: keys, headcount, leavers, rate, then the means."""
    cols = [F.col(n) for n in names] + [
        F.col("employees").alias(total_name),
        F.col("attrition_yes"),
        rate_pct("attrition_yes", "employees").alias("attrition_rate_pct"),
    ]
    for mean in means:
        cols.append(
            decimal_mean(_sum_name(mean.column), _count_name(mean.column), mean.precision)
            .alias(mean.name))
    out = parts
    if min_size is not None:
        out = out.where(F.col("employees") >= min_size)
    return out.select(*cols)


def attrition_by(df: DataFrame, keys: Keys = (), means: Sequence[Mean] = (),
                 min_size: int | None = None, total_name: str = "employees") -> DataFrame:
    """Headcount, leavers, exact rate and exact means per key (overall when no keys)."""
    measures = [m.column for m in means]
    parts = attrition_parts(df, keys, measures)
    return finish(parts, key_names(df, keys), means, min_size, total_name)


def attrition_by_dimension(fact: DataFrame, dim: DataFrame, join_key: str, keys: Keys,
                           means: Sequence[Mean] = (), fact_keys: Keys = (),
                           min_size: int | None = None) -> DataFrame:
    """Attrition per dimension attribute, without moving the fact through a join.

    The fact is reduced to partial counts per ``join_key`` (plus any
    ``fact_keys``), the partials are inner-joined to the dimension (so fact
    rows with no dimension row drop out, as an inner join would drop them),
    and then added up per ``keys``.  Exact, because every partial is a count
    or an integer sum.
    """
    measures = [m.column for m in means]
    fact_key_cols = key_columns(fact_keys)
    parts = attrition_parts(fact, [F.col(join_key), *fact_key_cols], measures)
    joined = parts.join(dim, join_key, "inner")
    all_keys = key_columns(keys) + [F.col(n) for n in key_names(fact, fact_keys)]
    names = joined.select(*all_keys).columns
    combined = combine_parts(joined, all_keys, measures)
    return finish(combined, names, means, min_size)
