"""Continuous staging and auditing of landed feed files.

Landed files arrive in a folder; each line is identified by
(``source_file``, ``line_no``), and a file landed twice repeats its lines
exactly.  The jobs here read that folder with Structured Streaming and keep
their progress in a checkpoint, so a stopped job resumes where it left off.

Exactly-once per line comes from streaming deduplication on the line key.
There is no watermark: files can land weeks after they were written, and
nothing may be dropped for lateness, so the deduplication state holds every
key seen.  The state store (RocksDB when the session selects it) keeps that
state on local disk of the executors and in the checkpoint, not on the heap.

Outputs are written per micro-batch with ``foreachBatch`` into a folder named
after the batch id, overwriting it.  A batch replayed after a failure uses
the same offsets and the same state version, so it rewrites identical files:
the sink is idempotent.  Aggregates are emitted in update mode as a
changelog (only groups that changed in the batch are written); readers take
each group's latest row.  Re-writing the whole result every batch would grow
with the number of files ever seen.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.functions.labels import is_flag_yes, trim_spaces
from workforce.functions.numbers import rate_pct
from workforce.schema import FEED_SCHEMA
from workforce.sources.feed import LINE_KEY, quarantined_lines, staged_lines, with_failures

BATCH_COLUMN = "batch_id"


def read_feed_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed feed lines from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once, however often it lands (first landing kept)."""
    return stream.dropDuplicates(LINE_KEY)


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/{BATCH_COLUMN}={batch_id}"


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, table, batch_id))


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_feed_staging(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Stage each distinct landed line once; quarantine lines that do not fit.

    Writes ``<target>/staging`` (source_file, line_no, landed_at and the typed
    staging columns) and ``<target>/quarantine`` (the failing column names).
    """
    checked = with_failures(distinct_lines(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs from one micro-batch: keep it so the deduplication runs once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(staged_lines(batch, keep=("landed_at",)), target, "staging", batch_id)
            _write_batch(quarantined_lines(batch, keep=("landed_at",)), target, "quarantine",
                         batch_id)
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def read_batches(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All rows a job wrote to ``table``, without the batch column."""
    return spark.read.parquet(f"{target.rstrip('/')}/{table}").drop(BATCH_COLUMN)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, "staging")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, "quarantine")


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that changed it.

    A per-key ``max`` of the batch id joined back keeps everything a shuffle
    of one row per key and batch; no group is gathered into one task.
    """
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    last = changelog.groupBy(*renamed).agg(F.max(BATCH_COLUMN).alias("_last"))
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(BATCH_COLUMN) == F.col("_last"))
    return changelog.join(last, cond, "inner").select(
        *[c for c in changelog.columns if c != BATCH_COLUMN])


def start_changelog(aggregated: DataFrame, target: str, table: str, checkpoint: str,
                    available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing changed groups per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, target, table, batch_id)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, processing_time)


def feed_audit_aggregate(stream: DataFrame) -> DataFrame:
    """Per file: distinct lines, leavers, lines with a misfit field, first landing."""
    checked = with_failures(distinct_lines(stream))
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_flag_yes("Attrition"), 1).otherwise(0)).cast("long").alias("leavers"),
        F.sum(F.when(F.size("failing_columns") > 0, 1).otherwise(0)).cast("long")
        .alias("bad_lines"),
        F.min("landed_at").alias("first_landed_at"))


def department_attrition_aggregate(stream: DataFrame) -> DataFrame:
    """Per trimmed department: fitting distinct lines and leavers among them."""
    checked = with_failures(distinct_lines(stream)).where(F.size("failing_columns") == 0)
    return checked.groupBy(trim_spaces("Department").alias("Department")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(F.when(is_flag_yes("Attrition"), 1).otherwise(0)).cast("long")
        .alias("attrition_yes"))


def start_feed_audit(stream: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    return start_changelog(feed_audit_aggregate(stream), target, "feed_audit", checkpoint,
                           available_now)


def read_feed_audit(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(f"{target.rstrip('/')}/feed_audit")
    return latest_per_key(log, ["source_file"]).select(
        "source_file", "lines", "leavers", "bad_lines", "first_landed_at")


def start_department_attrition(stream: DataFrame, target: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    return start_changelog(department_attrition_aggregate(stream), target,
                           "department_attrition", checkpoint, available_now)


def read_department_attrition(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(f"{target.rstrip('/')}/department_attrition")
    latest = latest_per_key(log, ["Department"])
    return latest.select("Department", "employees", "attrition_yes",
                         rate_pct("attrition_yes", "employees").alias("attrition_rate_pct"))


__all__ = [
    "department_attrition_aggregate",
    "distinct_lines",
    "feed_audit_aggregate",
    "latest_per_key",
    "read_department_attrition",
    "read_feed_audit",
    "read_feed_stream",
    "read_quarantine",
    "read_staged",
    "start_department_attrition",
    "start_feed_audit",
    "start_feed_staging",
]
