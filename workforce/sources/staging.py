"""Landing data into the staging table.

Staging is a Parquet table at an explicit path.  Guards are based on the
path, not on a catalog entry: the default catalog forgets its tables when the
session ends while the files remain, so a guard on the catalog would load
the same extract twice from a new session.

Copies are by column *name*: a source whose columns come in another order
loads the same rows, and a source missing a staging column is refused.
Values are copied untouched (no trimming, no case change).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.numbers import int_text_fits, parse_int_text, text_fits
from workforce.schema import (
    INTEGER_COLUMNS,
    LABEL_LENGTHS,
    STAGING_COLUMNS,
    STAGING_NAMES,
    STAGING_SCHEMA,
)
from workforce.session import claim_path, new_work_dir, path_exists, remove_work_dir

LAYERS = ("stg", "dw", "rpt")
FIRST_LOAD = "first-load"


class StagingSchemaError(ValueError):
    """The landed data cannot be matched to the staging schema."""


def stage_copy(source: DataFrame) -> DataFrame:
    """Select the 35 staging columns from ``source`` by name, cast to staging types."""
    missing = [c for c in STAGING_NAMES if c not in source.columns]
    if missing:
        raise StagingSchemaError(f"source lacks staging columns: {missing}")
    return source.select(*[F.col(n).cast(t).alias(n) for n, t in STAGING_COLUMNS])


def is_empty_table(spark: SparkSession, path: str) -> bool:
    """True when no table exists at ``path`` or it holds no rows."""
    if not path_exists(spark, path):
        return True
    return read_staging_table(spark, path).isEmpty()


def load_staging_once(spark: SparkSession, source_path: str, staging_path: str) -> bool:
    """Copy the landed table into staging only if the source exists and staging is empty.

    Returns whether rows were loaded.  A rerun, from this or a new session,
    finds staging non-empty and does nothing.  The rows are written under a name
    that readers skip and enter staging by one rename, which succeeds for one load
    only: of several that start together the others add nothing, and a load that
    breaks off leaves neither rows nor a lock.
    """
    if not path_exists(spark, source_path):
        return False
    if not is_empty_table(spark, staging_path):
        return False
    staging_path = staging_path.rstrip("/")
    loading, loaded = f"{staging_path}/_workforce/{uuid.uuid4().hex}", False
    try:
        stage_copy(spark.read.parquet(source_path)).write.parquet(loading)
        loaded = claim_path(spark, loading, f"{staging_path}/{FIRST_LOAD}")
    finally:
        if not loaded:
            remove_work_dir(spark, loading)
    return loaded


def replace_staging(spark: SparkSession, source_path: str, staging_path: str) -> None:
    """Replace staging's rows with the landed table's, overriding the load-once guard.

    A missing source, or one with a value that does not fit, raises and leaves
    staging as it was: the new rows are written beside it first.
    """
    if not path_exists(spark, source_path):
        raise FileNotFoundError(f"no landed table at {source_path}; staging left unchanged")
    checked = new_work_dir(spark, "replacement")
    stage_copy(spark.read.parquet(source_path)).write.parquet(checked)
    read_staging_table(spark, checked).write.mode("overwrite").parquet(staging_path)
    remove_work_dir(spark, checked)


def read_staging_table(spark: SparkSession, staging_path: str) -> DataFrame:
    return (spark.read.schema(STAGING_SCHEMA).option("recursiveFileLookup", True).parquet(staging_path)
            .select(*STAGING_NAMES))


def ensure_layers(spark: SparkSession, root: str, prefix: str = "") -> str:
    """Create the staging, warehouse and report namespaces and an empty staging table.

    Existing data is kept.  Returns the staging table's path.  Namespaces get
    explicit locations under ``root`` so that nothing lands in the working
    directory.
    """
    root = root.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{root}/{layer}'")
    staging_path = f"{root}/stg/staging"
    if not path_exists(spark, staging_path):
        spark.createDataFrame([], STAGING_SCHEMA).write.mode("ignore").parquet(staging_path)
    name = f"{prefix}stg.staging"
    # The name follows the current root; dropping an external table leaves its files alone.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=staging_path, source="parquet", schema=STAGING_SCHEMA,
                              recursiveFileLookup="true")
    return staging_path


def csv_type_violations(raw: DataFrame) -> DataFrame:
    """Per staging column, how many CSV fields do not fit its type or declared length."""
    aggs = []
    for c in STAGING_NAMES:
        fits = int_text_fits(c) if c in INTEGER_COLUMNS else text_fits(c, LABEL_LENGTHS[c])
        aggs.append(F.sum(F.when(fits, 0).otherwise(1)).cast("long").alias(c))
    return raw.agg(*aggs).unpivot([], STAGING_NAMES, "column_name", "violations")


def stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed employee CSV into the typed staging schema, values untouched.

    Columns are matched by header name.  Every field is read as text, checked
    against its staging type and declared length, and only then parsed; a
    field that does not fit raises instead of being silently nulled, and so
    does a line with too few or too many fields.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "FAILFAST").option("columnPruning", False)
           .option("nullValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [c for c in STAGING_NAMES if c not in raw.columns]
    if missing:
        raise StagingSchemaError(f"CSV lacks staging columns: {missing}")
    bad = [(r["column_name"], r["violations"])
           for r in csv_type_violations(raw).where(F.col("violations") > 0).collect()]
    if bad:
        raise StagingSchemaError(f"CSV values do not fit the staging types: {bad}")
    return raw.select(*[
        (parse_int_text(n, t.simpleString()) if n in INTEGER_COLUMNS else F.col(n)).alias(n)
        for n, t in STAGING_COLUMNS
    ])
