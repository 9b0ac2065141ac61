"""Staging landed CSV files folder by folder: a folder loads whole or not at all."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.numbers import int_text_fits, parse_int_text, text_fits
from workforce.schema import INTEGER_COLUMNS, LABEL_LENGTHS, STAGING_COLUMNS, STAGING_NAMES
from workforce.session import new_work_dir
from workforce.sources.staging import read_staging_table
from workforce.sources.tables import read_parquet, table_path

FILES_TABLE = "staff_csv_files"
_log = logging.getLogger(__name__)


def _fields(line: Column) -> Column:
    """``texts``, the fields of a CSV line, and ``misfit``, set unless there is one per staging column."""
    names = [f"_{i}" for i in range(len(STAGING_NAMES))]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in [*names, "misfit"]),
                        {"escape": '"', "columnNameOfCorruptRecord": "misfit"})
    return F.struct(F.array(*[parsed[n] for n in names]).alias("texts"), parsed["misfit"].alias("misfit"))


def check_lines(files: DataFrame) -> DataFrame:
    """One row per line: folder, source_file, line_no (the header is 1), the staging columns as text, fault.

    ``fault`` says why the line does not fit and is null when it does.  A blank line
    has too few fields, and a file without content lacks its header.  Fields
    are matched to columns by the names in their file's header.
    """
    content = F.regexp_replace(F.coalesce("content", F.lit("")), r"\r?\n\z", "")
    lines = (files.select("folder", "source_file", F.split(content, r"\r?\n").alias("lines"))
             .withColumn("header", _fields(F.col("lines")[0])["texts"])
             .select("folder", "source_file", "header", F.posexplode("lines").alias("at", "line"))
             .select("folder", "source_file", "header", (F.col("at") + 1).alias("line_no"),
                     (F.col("line") == "").alias("blank"), _fields(F.col("line")).alias("fields")))
    named = lines.select("folder", "source_file", "line_no", "header", "blank", "fields.misfit", *[
        F.get("fields.texts", F.array_position("header", c).cast("int") - 1).alias(c) for c in STAGING_NAMES])
    lacking = F.array_except(F.array(*map(F.lit, STAGING_NAMES)), "header")
    faults = [F.when(F.size(lacking) > 0, F.concat(F.lit("header lacks "), F.array_join(lacking, ", "))),
              F.when(F.col("blank") | F.col("misfit").isNotNull(), F.lit("wrong number of fields"))]
    for c in STAGING_NAMES:
        fits = int_text_fits(c) if c in INTEGER_COLUMNS else text_fits(c, LABEL_LENGTHS[c])
        faults.append(F.when((F.col("line_no") > 1) & ~fits, F.lit(f"{c} does not fit")))
    return named.withColumn("fault", F.coalesce(*faults)).drop("header", "blank", "misfit")


def stage_folders(files: DataFrame, staging_path: str) -> DataFrame:
    """Append the folders without any fault to staging; return the first fault of every other folder.

    ``files`` has folder, source_file and content.  The checked lines are
    written once to the shared work folder, since faults and rows both need them.
    """
    spark = files.sparkSession
    work = new_work_dir(spark, "landed-csv")
    check_lines(files).write.parquet(work)
    checked = spark.read.parquet(work)
    faults = (checked.where("fault IS NOT NULL").groupBy("folder")
              .agg(F.min(F.struct("source_file", "line_no", "fault")).alias("first")).select("folder", "first.*"))
    (checked.where("line_no > 1").join(faults, "folder", "left_anti")
     .select(*[(parse_int_text(n, t.simpleString()) if n in INTEGER_COLUMNS else F.col(n)).alias(n)
               for n, t in STAGING_COLUMNS])
     .write.mode("append").parquet(staging_path))
    return faults


def stage_landed_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage all landed folders and return staging; each folder that fails is logged as an error."""
    target = target or new_work_dir(spark, "staging")
    for row in stage_folders(read_parquet(spark, table_path(data_dir, FILES_TABLE)), target).toLocalIterator():
        _log.error("folder %s not staged: %s, line %d: %s", *row)
    return read_staging_table(spark, target)
