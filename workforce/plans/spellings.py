"""One label for all spellings of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.labels import LABEL_CLEANERS
from workforce.sources.tables import read_staging

OUTER_BLANKS = r"(?U)^\s+|\s+\z"  # white space as Unicode defines it, no-break spaces included


def label_spellings(stg: DataFrame, columns: tuple[str, ...] = tuple(LABEL_CLEANERS)) -> DataFrame:
    """(column_name, value, label, rows) for every distinct value of the label ``columns``.

    Values that differ only in case and outer white space are spellings of one
    label, and the most frequent of them, without that white space, names it.
    Values without any text have no label.  Rows are counted per value first, so
    the comparison works on distinct values only.
    """
    values = stg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")).select("v.*")
    counted = (values.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
               .withColumn("form", F.regexp_replace("value", OUTER_BLANKS, "")))
    same_label = Window.partitionBy("column_name", F.lower("form"))
    held = counted.withColumn("held", F.sum("rows").over(Window.partitionBy("column_name", "form")))
    label = F.first("form").over(same_label.orderBy(F.desc("held"), "form"))
    return held.select("column_name", "value", F.when(F.col("form") != "", label).alias("label"), "rows")


def unify_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_spellings(read_staging(spark, data_dir))
