"""Each corpus operator applied to a whole table, with its production parameters.

Every function takes the session and the folder that holds the Parquet tables,
and returns one compact row per document, conversation, piece or hit.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import (
    byte_bpe,
    chat_format,
    divergence,
    importance,
    line_dedup,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
    topk_search,
    toxicity,
)
from workforce.sources.tables import read_parquet, table_path

SHARDS = 24
MAX_TOKENS = 2_048
KEEP_QUALITY = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; sizes are the text's UTF-8 bytes plus an 8-byte id."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"))
    return judged.select("row.doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")])


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start",
                         F.expr("octet_length(ids) div 4").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk_search.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(
        batch["conv_id"].astype("Int64"), batch["text"], batch["loss_start"], batch["loss_end"]))
    for conv_id, examples in groupby(rows, key=lambda row: None if row[0] is pd.NA else row[0]):
        trained, chars, loss_chars, whole = hashlib.sha256(), 0, 0, ""
        for _, whole, start, end in examples:  # the last example holds the whole conversation
            reply = chat_format.unescape(whole[start:end])
            trained.update(reply.encode())
            loss_chars, chars = loss_chars + len(reply), chars + len(whole)
        turns = chat_format.parse_turns(whole)
        said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        yield conv_id, len(turns), said.hexdigest(), loss_chars, trained.hexdigest(), chars


def _digest_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation, read back from its formatted examples."""
    return chat_format.in_frames(_digests(batches), [
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"], lambda row: 0)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Digest of every conversation's training examples."""
    return chat_format.format_conversations(turns).mapInPandas(
        _digest_conversations, "conv_id long, n_turns long, turns_sha256 string, "
                               "loss_chars long, loss_sha256 string, formatted_chars long")


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityGrammar:
    """The toxicity grammar learned from labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").where(~_held_out())
    return toxicity.learn_grammar(
        toxicity.labelled_sample(_table(spark, folder, "documents"), labels))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth is held out from learning."""
    scored = toxicity.score_documents(_table(spark, folder, "documents"), learn_toxicity(spark, folder))
    return scored.select("row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped per document, and the digest of what is left."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.find_classes(_table(spark, folder, "documents"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of words diverges from the others of its language, and in which terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document towards the benchmark texts, and the quarter drawn by it."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = quality_model.learn_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    return quality_model.score_documents(docs, model).select(
        "row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))
