"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the source tables, and returns a DataFrame.  :func:`run` writes every stage's
result to the shared work folder and reads it back, so a lost executor repeats
tasks of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import line_dedup, near_dedup, packing, quality_rules, queries, toxicity
from workforce.session import new_work_dir
from workforce.sources.tables import read_parquet, table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, brought in line with the text."""
    length = F.char_length("text").cast("long")
    return docs.withColumn("n_chars", length) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Faulty lines go, and documents that are short, repetitive or lost too much."""
    return _with_length(quality_rules.keep_clean_documents(docs))


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; without usable labels nothing does, and all stay."""
    scored = toxicity.score_documents(docs, queries.learn_toxicity(spark, sf_dir))
    return scored.where("score <= 0.5").select("row.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A line that several documents share stays in the first of them only."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return _with_length(cleaned.select(*[
        F.col("kept_text" if name == "text" else f"row.`{name}`").alias(name) for name in docs.columns]))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class stays, the one with the smallest id."""
    others = near_dedup.find_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents that are left."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", quality), ("toxicity", toxic), ("line dedup", lines),
          ("near-duplicates", near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_parquet(spark, table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
