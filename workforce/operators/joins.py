"""Keeping the large side of a join where it is.

Spark plans a join before it knows how many rows an aggregate or a checkpoint
yields.  If it takes a small result for a large one, it shuffles and sorts the other
side with all its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_ROWS = 500_000


def broadcast_if_few(df: DataFrame, few: int | None = None) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``few`` rows.

    The rows are counted now, so ``df`` should be a written table, a checkpoint or
    cheap to compute.
    """
    return F.broadcast(df) if df.count() <= (FEW_ROWS if few is None else few) else df
