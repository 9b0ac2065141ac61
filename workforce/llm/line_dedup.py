"""Line deduplication that can be undone document by document.

The exact state is a reference table: one row per line key and document.  Adding
or removing documents adds or removes their rows, so after a deletion every
count, and the document that keeps a shared line, is what it would have been
without the deleted documents.

Most lines occur once.  Sharded cuckoo filters hold short fingerprints of the
shared keys and sort out nearly all other references before the exact join.
Filters have a fixed size whatever the corpus holds: a shard that runs full
answers "maybe" to everything, which costs time and never changes a result.
Cuckoo filters, unlike Bloom filters, also forget keys, so a filter can follow
deletions without being rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.batches import part_bounds
from workforce.session import new_work_dir

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10
SHARDS = 64
BUCKETS = 8_192  # per shard, a power of two; 64 shards of 64 KB are sent to every executor
SLOTS = 4
MAX_MOVES = 200

REFERENCE_SCHEMA = "key binary, doc_id long"


class CuckooFilter:
    """A set of 16-byte keys in fixed memory; may report a key it never got, never the reverse."""

    def __init__(self, table: bytes | None = None, full: bool = False):
        self.table = (np.zeros((BUCKETS, SLOTS), "u2") if table is None
                      else np.frombuffer(table, "u2").reshape(BUCKETS, SLOTS).copy())
        self.full = full

    @staticmethod
    def _home(key: bytes) -> tuple[int, int]:
        """The fingerprint (never 0) and the first of its two buckets."""
        return int.from_bytes(key[8:10], "little") or 1, int.from_bytes(key[4:8], "little") % BUCKETS

    @staticmethod
    def _other(bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1 % BUCKETS)

    def add(self, key: bytes) -> None:
        if self.full:
            return
        mark, bucket = self._home(key)
        for move in range(MAX_MOVES):
            for place in (bucket, self._other(bucket, mark)):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return
            slot = (mark + move) % SLOTS  # put one out and find it a new place
            self.table[bucket, slot], mark = mark, int(self.table[bucket, slot])
            bucket = self._other(bucket, mark)
        self.full = True

    def remove(self, key: bytes) -> None:
        """Forget a key that was added before."""
        mark, bucket = self._home(key)
        for place in (bucket, self._other(bucket, mark)):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return

    def __contains__(self, key: bytes) -> bool:
        mark, bucket = self._home(key)
        return self.full or mark in self.table[bucket] or mark in self.table[self._other(bucket, mark)]


def line_key(line: str) -> bytes | None:
    """Digest of a line without outer blanks and with A-Z in lower case; None for short lines."""
    line = line.strip(BLANKS)
    if len(line) < MIN_CHARS:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct line key and document; rows without an id have none."""
    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in part_bounds(batch["text"]):
                keys = [{k for line in text.split("\n") if (k := line_key(line))}
                        for text in batch["text"].slice(start, stop - start).to_pylist()]
                places = np.repeat(np.arange(start, stop), [len(found) for found in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(chain.from_iterable(keys)), pa.binary()), batch["doc_id"].take(pa.array(places))],
                    ["key", "doc_id"])

    # A user-defined function below explode() would run twice, once more to filter out empty arrays.
    return (docs.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{text_col}`").isNotNull())
            .select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(references, REFERENCE_SCHEMA))


def add_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """The reference table after ``docs`` came in; documents already in it change nothing."""
    return references.unionByName(line_references(docs)).distinct()


def remove_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The reference table as if the documents in ``doc_ids`` had never been added."""
    return references.join(doc_ids.select("doc_id"), "doc_id", "left_anti")


def shared_lines(references: DataFrame) -> DataFrame:
    """Keys that at least two documents hold: key, docs (exact count) and keeper (smallest id)."""
    return (references.groupBy("key")
            .agg(F.count("*").alias("docs"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
            .where("keeper < last").drop("last"))


def _shard(key: Column) -> Column:
    return F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int") % SHARDS


def build_filters(shared: DataFrame) -> dict[int, tuple[bytes, bool]]:
    """One filter per shard that has shared keys, as (table, full)."""
    def fill(keys: pa.Table) -> pa.Table:
        made = CuckooFilter(full=keys.num_rows > BUCKETS * SLOTS)
        for key in keys["key"].to_pylist():
            made.add(key)
        return pa.table({"shard": pa.array([keys["shard"][0].as_py()], pa.int32()),
                         "content": [made.table.tobytes()], "full": [made.full]})

    # One key more than a shard has slots already shows that it is full.
    order = Window.partitionBy("shard").orderBy("key")
    made = (shared.select("key", _shard(F.col("key")).alias("shard"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= BUCKETS * SLOTS + 1)
            .groupBy("shard").applyInArrow(fill, "shard int, content binary, full boolean"))
    return {row.shard: (bytes(row.content), row.full) for row in made.collect()}


def _suspects(references: DataFrame, filters: dict[int, tuple[bytes, bool]]) -> DataFrame:
    """The references whose key may be shared."""
    sent = references.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("boolean")
    def maybe_shared(keys: pa.Array) -> pa.Array:
        shards = {shard: CuckooFilter(*held) for shard, held in sent.value.items()}
        return pa.array([(f := shards.get(key[0] % SHARDS)) is not None and key in f
                         for key in keys.to_pylist()], pa.bool_())

    return references.where(maybe_shared("key"))


def drop_shared_lines(docs: DataFrame, references: DataFrame | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``row`` (all input columns), n_lines, n_dropped and kept_text.

    A line that several documents share stays only in the one with the smallest
    id, there as often as it occurs.  Lines under ten characters always stay.  A
    null text is one empty line; rows with a null id keep all lines; rows that
    repeat an id count as one document.

    ``references`` is the table of the corpus the documents belong to; without
    it, the documents are the corpus and their table is written to the shared
    work folder.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "line-references")
    if references is None:
        line_references(docs, id_col, text_col).write.parquet(f"{folder}/all")
        references = spark.read.schema(REFERENCE_SCHEMA).parquet(f"{folder}/all")
    # Written, because a join with a table that is already dealt by key cannot split a hot key.
    shared_lines(references).write.parquet(f"{folder}/shared")
    shared = spark.read.schema("key binary, docs long, keeper long").parquet(f"{folder}/shared")
    lost = (_suspects(references, build_filters(shared)).join(shared, "key")
            .where("doc_id != keeper").groupBy("doc_id").agg(F.collect_set("key").alias("lost")))

    def clean_part(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
        counts, dropped, kept_texts = [], [], []
        for text, keys in zip(texts.to_pylist(), lost_keys.to_pylist()):
            lines, keys = text.split("\n"), set(keys or ())
            kept = [line for line in lines if line_key(line) not in keys] if keys else lines
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
            kept_texts.append("\n".join(kept))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept_texts, pa.string())],
            ["n_lines", "n_dropped", "kept_text"])

    @F.arrow_udf("struct<n_lines: long, n_dropped: long, kept_text: string>")
    def clean(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
        parts = [clean_part(texts.slice(start, stop - start), lost_keys.slice(start, stop - start))
                 for start, stop in part_bounds(texts)]
        return pa.concat_arrays(parts or [clean_part(texts, lost_keys)])

    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return (rows.join(lost, "doc_id", "left").select("row", clean("text", "lost").alias("clean"))
            .select("row", "clean.*"))
