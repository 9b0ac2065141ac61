"""Each employee's history from the dated feed: periods in which nothing about them changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.plans.warehouse import clean_columns
from workforce.schema import STAGING_NAMES
from workforce.sources.staging_merge import employee_records
from workforce.sources.tables import read_feed

# Constants and the employee number aren't part of an employee's state.
STATE = [c for c in STAGING_NAMES if c not in ("EmployeeNumber", "EmployeeCount", "Over18")]


def employee_states(feed: DataFrame) -> DataFrame:
    """EmployeeNumber, extracted_at and the cleaned state: one row per employee and extraction.

    Where several lines state an employee at one moment, the last line of the
    last file counts.
    """
    records = employee_records(feed, per=("extracted_at",))
    return records.select("EmployeeNumber", "extracted_at", *clean_columns(STATE))


def employee_periods(states: DataFrame) -> DataFrame:
    """EmployeeNumber, valid_from, valid_to and the state of every period.

    Equal successive states form one period; a state that returns after another
    one starts a new period.  The last period has no end.  An employee has at most
    one state per extraction, so a window over their states stays small however
    many lines the feed repeats.
    """
    in_time = Window.partitionBy("EmployeeNumber").orderBy("extracted_at")
    state = F.struct(*STATE)
    changed = states.withColumn("_new", F.row_number().over(in_time).eqNullSafe(1)
                                | ~state.eqNullSafe(F.lag(state).over(in_time)))
    return changed.where("_new").select(
        "EmployeeNumber", F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"), *STATE)


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_periods(employee_states(read_feed(spark, data_dir)))
