"""Keeping staging up to date from landed feed files.

Every employee's newest record replaces what staging holds about them.  Newer
means extracted later; a file's name and a line's number decide between records of
the same moment.  Staging remembers for each merged row which record it came from,
so files may be applied in any order and over any number of runs: an older
record never replaces a newer one, and applying a file again changes nothing.

The records are kept beside the rows that staging started with and take their place
when staging is read.  So a run costs as much as the feed is large, not staging.
The version that starts staging holds its rows and must stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.schema import FEED_SCHEMA, STAGING_NAMES, STAGING_SCHEMA
from workforce.sources.feed import LINE_KEY, staged_lines, with_failures
from workforce.sources.tables import table_path
from workforce.sources.versions import newest_with, publish_version

ORIGIN = ["extracted_at", *LINE_KEY]  # which record a row came from; null for rows older than the feed
RECORD_SCHEMA = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in (*STAGING_SCHEMA, *FEED_SCHEMA[:3]))}"
TABLE, RECORDS = "staging", "records"


def employee_records(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The newest fitting feed line of each employee, typed, with its origin.

    ``per`` names further columns of the line that keep records apart.  Lines
    that don't fit the staging types or lack an employee number don't count.
    Spark drops all but the newest line of an employee within each task before
    it shuffles.
    """
    return _newest(_fitting_lines(feed), per)


def _fitting_lines(feed: DataFrame) -> DataFrame:
    lines = staged_lines(with_failures(feed), keep=("extracted_at",)).where("EmployeeNumber IS NOT NULL")
    return lines.select(*STAGING_NAMES, *ORIGIN)


def _newest(records: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    newest_first = Window.partitionBy("EmployeeNumber", *per).orderBy(*map(F.desc, ORIGIN))
    return records.withColumn("_at", F.row_number().over(newest_first)).where("_at = 1").drop("_at")


def merge_records(staged: DataFrame, records: DataFrame) -> DataFrame:
    """``staged`` after ``records``, which hold one row per employee; both have the staging columns.

    An employee with a record keeps that alone.  All other rows, repeats and rows
    without an employee number included, stay as they are.
    """
    # Hashing the records' numbers spares a sort of the wide rows.
    numbers = records.select("EmployeeNumber").hint("shuffle_hash")
    untouched = staged.where("EmployeeNumber IS NOT NULL").join(numbers, "EmployeeNumber", "left_anti")
    # Rows without a number match nothing and would all meet in one task of the join.
    return records.unionByName(untouched, allowMissingColumns=True).unionByName(
        staged.where("EmployeeNumber IS NULL"), allowMissingColumns=True)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(newest_with(spark, root, RECORDS))


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Staging in force in ``root``, with the origin of each row."""
    return merge_records(spark.read.schema(STAGING_SCHEMA).parquet(newest_with(spark, root, TABLE)), _records(spark, root))


def start_staging(spark: SparkSession, staged: DataFrame, root: str) -> None:
    """Make ``staged`` the staging in ``root``; all its rows count as older than any record."""
    publish_version(spark, root, {TABLE: staged.select(*STAGING_NAMES), RECORDS: spark.createDataFrame([], RECORD_SCHEMA)})


def apply_feed(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Merge landed feed lines into the staging in ``root``, which changes all at once or not at all."""
    publish_version(spark, root, {RECORDS: _newest(_records(spark, root).unionByName(_fitting_lines(feed)))})
