"""Importance resampling: draw the documents whose word n-grams look most like a target's.

Words come from a byte table: one translation lower-cases the text and blanks
every separator, and a split at blanks gives the words.  A feature is a run of
words, and its bucket is the CRC-32 of the run; the checksum of a longer run
continues from that of the shorter one.  Bucket counts of the raw documents and
of the target texts are added up over all tasks and give each bucket a gain, the
log of how much more frequent it is in the target.  A document's weight is the
mean gain of its features.  Adding Gumbel noise to the weights and keeping the
highest sums draws without replacement, in proportion to the exponentials.

Only the counts per bucket, a fixed number of them, ever reach Spark's driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts
from workforce.operators.keys import assign_sequential_keys
from workforce.session import new_work_dir

BUCKETS = 10_000
NGRAM = 2
MIN_WORDS = 20
SHARE_PCT = 25
SCALE = 1_000  # gains, weights and noise are whole thousandths

# Letters A-Z become small; bytes of ASCII that are neither letter nor digit become blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_codes(words: list[bytes], longest: int = NGRAM) -> list[int]:
    """Checksums of all runs of 1 to ``longest`` words, joined by one space."""
    codes = run = list(map(crc32, words))
    following = [b" " + word for word in words]
    for length in range(1, longest):
        run = list(map(crc32, following[length:], run))
        codes = codes + run
    return codes


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for texts in text_parts(batch.column(0)):
                for words in (t.encode().translate(WORD_BYTES).split() for t in texts):
                    total.update((np.array(feature_codes(words), "i8") % buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    counted = docs.select(F.col(f"`{text}`")).mapInArrow(count, "bucket long, n long")
    totals = dict(counted.groupBy("bucket").agg(F.sum("n")).collect())
    return [totals.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(raw: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target over raw, rounded down."""
    raw_all, target_all = float(sum(raw) + len(raw)), float(sum(target) + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * raw_all / ((s + 1.0) * target_all)))
                     for s, t in zip(raw, target)], "i8")


def measure_texts(text: Column, gains: np.ndarray) -> Column:
    """Struct of n_words, n_features and weight of a text column."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_parts(texts):
            for words in (t.encode().translate(WORD_BYTES).split() for t in part):
                codes = np.array(feature_codes(words), "i8")
                rows.append((len(words), len(codes), int(gains[codes % len(gains)].sum()) // max(1, len(codes))))
        columns = np.array(rows, "i8").reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return measured(text)


def _noise(doc_id: str, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text", seed: int = 7, share_pct: int = SHARE_PCT) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    Of the documents with at least ``MIN_WORDS`` words, ``share_pct`` percent
    (rounded down) are drawn; ranks count them from 1, best score first and
    equal scores by id.  All others have no rank.  A null or empty text has no
    features and weight 0.  Repeated rows are rows of their own, a row without
    an id takes part like any other, and further columns are ignored.

    Measured documents are written once to the shared work folder, and ranks
    come from a range sort, so no task sees more than its range.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    spark = docs.sparkSession
    folder = f"{new_work_dir(spark, 'importance')}/measured"
    (docs.select(F.col(f"`{doc_id}`").alias("doc_id"), measure_texts(F.col(f"`{text}`"), gains).alias("m"))
     .select("doc_id", "m.*").withColumn("score", F.col("weight") + _noise("doc_id", seed))
     .write.parquet(folder))
    measured = spark.read.parquet(folder)
    able = measured.where(F.col("n_words") >= MIN_WORDS)
    drawn = able.count() * share_pct // 100
    ranked = assign_sequential_keys(able.withColumn("falling", -F.col("score")), ["falling", "doc_id"], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.select(*measured.columns, rank.alias("rank"))
            .unionAll(measured.where(F.col("n_words") < MIN_WORDS).select("*", F.lit(None).cast("long"))))
