"""Near-duplicate classes from ProbMinHash sketches, banding and exact verification.

A text is a set of five-word shingles.  Each shingle sends points at exponential
intervals, faster the heavier it is, to random registers; a register keeps the
shingle that reached it first, and a shingle stops once every register was
reached earlier.  Two texts agree in a register with a chance equal to the
probability Jaccard similarity of their weighted shingles.  A shingle weighs more
the more letters it has, since long words say more about a text than function
words do.  Its weight is the same in every text and however often it occurs, so
that chance stays close to the Jaccard similarity of the sets, the measure that
decides about a pair.

Registers are hashed in bands.  Each document is first compared with one pivot in
each of its bands' buckets, so a large group of near copies becomes one class at
the cost of one comparison a member.  A pair counts when the exact Jaccard
similarity of its shingle sets reaches the threshold.

Buckets that still hold several classes, such as those of a long template or a
shared passage, need more than pivots: what their documents have in common says
little.  All their documents are searched by their rarest shingles instead.  Sets
that are similar enough must share one of these, so this search misses no pair,
and a shingle that many documents hold is hardly ever among the rarest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts
from workforce.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares a bucket with a chance of 0.9999, or 0.9993 if it differs in the longest words only.
BANDS, ROWS = 18, 4
LETTERS = 12  # of a word that count towards its weight
REGISTERS = BANDS * ROWS
FIRST_BANDS = 4  # compared with their pivots first, which leaves little to compare in the others
_MIX = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _MIX[1]
    x = (x ^ x >> np.uint64(27)) * _MIX[2]
    return x ^ x >> np.uint64(31)


def _windows(values: np.ndarray, factors: list) -> np.ndarray:
    """Weighted sums over every run of ``SHINGLE_WORDS`` values; a shorter text is one run, an empty one none."""
    size = min(SHINGLE_WORDS, len(values))
    count = len(values) - size + 1 if size else 0
    total = np.zeros(count, values.dtype)
    for i in range(size):
        total += values[i:i + count] * factors[i]
    return total


def _codes(words: list[str]) -> np.ndarray:
    """The hash of every shingle, in the order of the text."""
    return _scramble(_windows(np.fromiter(map(_HASHES.__getitem__, words), "u8", len(words)), _MIX))


def _weights(words: list[str]) -> np.ndarray:
    """The weight of every shingle, in the order of the text."""
    letters = np.minimum(np.fromiter(map(len, words), "i8", len(words)), LETTERS)
    return np.log1p(_windows(letters, [1] * SHINGLE_WORDS))


def shingles(text: str) -> np.ndarray:
    """Distinct shingle hashes in order."""
    return np.unique(_codes(text.split()))


def sketch(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The shingle that first reached each register; repeated shingles count once."""
    arrival, winner = np.full(REGISTERS, np.inf), np.zeros(REGISTERS, "u8")
    clock, points = np.zeros(len(items)), items
    while len(items):
        points = _scramble(points + _MIX[0])
        clock = clock - np.log((points >> np.uint64(11)).astype("f8") * 2.0**-53 + 2.0**-54) / weights
        register = (_scramble(points) % np.uint64(REGISTERS)).astype("i8")
        order = np.argsort(-clock, kind="stable")  # of several, the earliest is written last
        order = order[clock[order] < arrival[register[order]]]
        arrival[register[order]], winner[register[order]] = clock[order], items[order]
        going = clock < arrival.max()
        items, weights, clock, points = items[going], weights[going], clock[going], points[going]
    return winner


def _bands(text: str) -> list[int]:
    """Bucket keys of a text, one per band; none for a text without words."""
    words = text.split()
    if not words:
        return []
    rows = sketch(_codes(words), _weights(words)).reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), band) - 2**63 for band, row in enumerate(rows)]


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def similarity(left: str, right: str) -> float:
    """Jaccard similarity of the shingle sets."""
    return _overlap(shingles(left), shingles(right))


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (a, b): root is the smallest node a node is linked to.

    Nodes are hung onto their smallest neighbour until every tree is one level
    deep.  Each step is a minimum per node and a join, so a node with many links
    needs no task of its own, and edges never outnumber the links.
    """
    def hang(edges: DataFrame, onto_larger: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        own = least.select("a", F.col("m").alias("b"))
        return moved.where("a > b") if onto_larger else moved.unionAll(own).where("a > b")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        edges = edges.checkpoint()
        roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(
            edges.select("b", F.lit(0)))
        deep = roles.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        if deep.where("up > 1 OR (up = 1 AND least = 0)").isEmpty():
            return edges.toDF("node", "root")
        both = edges.unionAll(edges.select("b", "a"))
        edges = hang(hang(both, True).distinct(), False).distinct()


def similar_candidates(sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Pairs (a, b, a_class, b_class) of different classes, among them every pair that reaches ``threshold``.

    ``sets`` has doc_id, class and items, the shingles as bytes.  Each set is put
    into one common order, rarest shingles first.  Sets of sizes m and n are
    similar enough only with t / (1 + t) * (m + n) shingles in common, so as many
    must follow in both sets from the first common one on.  That leaves the
    start of each set to search, and less of the smaller set than of the larger.
    """
    spark = sets.sparkSession

    @F.arrow_udf("array<long>")
    def numbers(items: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(i.as_buffer(), "i8") for i in items], pa.list_(pa.int64()))

    held = sets.select("doc_id", "class", (F.octet_length("items") / 8).cast("int").alias("size"),
                       F.explode(numbers("items")).alias("item"))
    # Shingles of one class only link nothing new and come first in the order.
    # Written, because a join with a table that is already dealt by item cannot split a frequent one.
    (held.groupBy("item", "class").agg(F.count("*").alias("n"))
     .groupBy("item").agg(F.sum("n").alias("docs"), F.max_by("class", F.struct("n", "class")).alias("main"),
                          F.min("class").alias("low"), F.max("class").alias("high"))
     .where("low < high").select("item", "docs", "main").write.parquet(f"{folder}/items"))
    items = spark.read.schema("item long, docs long, main long").parquet(f"{folder}/items")
    (held.join(items, "item").groupBy("doc_id", "class", "size")
     .agg(F.sort_array(F.collect_list(F.struct("docs", "item", "main"))).alias("order"))
     .select("doc_id", "class", "size", F.size("order").alias("length"), F.posexplode("order").alias("place", "at"))
     .select("doc_id", "class", "size", (F.col("length") - F.col("place")).alias("rest"), "at.item",
             (F.col("class") == F.col("at.main")).alias("main"))
     .where(F.col("rest") >= threshold * F.col("size") - 1e-6).write.parquet(f"{folder}/starts"))
    starts = spark.read.schema("doc_id long, class long, size int, rest int, item long, main boolean").parquet(
        f"{folder}/starts")
    # A shingle's most frequent class meets the other classes and never itself.
    share = threshold / (1 + threshold)
    small = (starts.where(F.col("rest") >= 2 * share * F.col("size") - 1e-6)
             .select("item", "main", F.struct("size", "doc_id").alias("a"), F.col("class").alias("a_class"),
                     F.col("rest").alias("a_rest")))
    large = (starts.select("item", F.explode(F.expr("IF(main, array(false), array(false, true))")).alias("main"),
                           F.struct("size", "doc_id").alias("b"), F.col("class").alias("b_class"),
                           F.col("rest").alias("b_rest")))
    return (small.join(large, ["item", "main"])
            .where((F.col("a") < F.col("b")) & (F.col("a_class") != F.col("b_class"))
                   & (F.least("a_rest", "b_rest") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), "a_class", "b_class").distinct())


def find_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) per document; class_id is the smallest id in its class.

    Equal texts are one class from the start and are compared once.  A null
    text counts as empty, and empty texts are equal.  Rows that repeat an id
    count once; rows without an id are left out, since they cannot be named.
    """
    spark = docs.sparkSession
    source = (docs.where(F.col(f"`{id_col}`").isNotNull())
              .select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                      F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")))

    @F.arrow_udf("struct<digest: binary, bands: array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        return pa.array([{"digest": hashlib.blake2b(t.encode(), digest_size=16).digest(), "bands": _bands(t)}
                         for part in text_parts(texts) for t in part],
                        pa.struct({"digest": pa.binary(), "bands": pa.list_(pa.int64())}))

    folder = new_work_dir(spark, "near-duplicates")
    (source.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")

    def written(table: DataFrame, name: str) -> DataFrame:
        """``table`` from the work folder: a join with a table still dealt by its key cannot split a frequent key."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    first = written(sketches.groupBy("digest").agg(F.min("doc_id").alias("keeper")), "texts")
    # One document per text stands for its copies; buckets of one document can link nothing.
    members = (sketches.join(first, (sketches.digest == first.digest) & (F.col("doc_id") == F.col("keeper")))
               .select("doc_id", F.posexplode("bands").alias("band", "bucket")).distinct())
    crowded = written(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = members.join(crowded, "bucket").checkpoint()
    # The texts that a family of near copies was made from lie in more and larger buckets than its copies.
    company = members.groupBy("doc_id").agg(F.sum("n").alias("company"))
    members = members.drop("n").join(company, "doc_id").checkpoint()

    @F.arrow_udf("binary")
    def shingled(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t).tobytes() for part in text_parts(texts) for t in part], pa.binary())

    (source.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
     .select("doc_id", shingled("text").alias("items")).write.parquet(f"{folder}/shingles"))
    shingle_sets = spark.read.parquet(f"{folder}/shingles")

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_overlap(np.frombuffer(a.as_buffer(), "u8"), np.frombuffer(b.as_buffer(), "u8"))
                         for a, b in zip(left, right)], pa.float64())

    def classed(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
        if roots is None:
            return rows.select("bucket", "doc_id", F.col("doc_id").alias("class"), "company")
        return (rows.join(roots, rows.doc_id == roots.node, "left")
                .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("class"), "company"))

    def link(pairs: DataFrame, roots: DataFrame | None) -> DataFrame | None:
        links = (pairs.join(shingle_sets.toDF("a", "a_items"), "a").join(shingle_sets.toDF("b", "b_items"), "b")
                 # Sets whose sizes differ too much cannot be that similar.
                 .where(F.least(F.octet_length("a_items"), F.octet_length("b_items"))
                        >= threshold * F.greatest(F.octet_length("a_items"), F.octet_length("b_items")))
                 .where(compared("a_items", "b_items") >= threshold)
                 .select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct().checkpoint())
        if links.isEmpty():
            return roots
        return connect(links if roots is None else links.unionAll(roots.toDF("a", "b")))

    # The pivot depends on the documents alone, so the buckets of a group mostly agree on it.
    pivot = F.min_by(F.struct("doc_id", "class"), F.struct(-F.col("company"), F.xxhash64("doc_id"), "doc_id")).alias("pivot")
    roots = None
    for number, searched in enumerate((members.where(F.col("band") < FIRST_BANDS), members)):
        rows = classed(searched, roots)
        pivots = written(rows.groupBy("bucket").agg(pivot), f"pivots-{number}")
        roots = link(rows.join(pivots, "bucket").where("class != pivot.class")
                     .select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"),
                             F.col("class").alias("a_class"), F.col("pivot.class").alias("b_class")).distinct(), roots)
    rows = classed(members, roots)
    # The pivot was compared with all others, which is every pair in a bucket of two.
    mixed = written(rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                        F.count("*").alias("n")).where("low < high AND n > 2").select("bucket"),
                    "mixed")
    apart = rows.join(mixed, "bucket").select("doc_id", "class").distinct().checkpoint()
    if not apart.isEmpty():
        roots = link(similar_candidates(apart.join(shingle_sets, "doc_id"), threshold, folder), roots)
    found = sketches.join(first, "digest").select("doc_id", "keeper")
    if roots is not None:
        found = found.join(roots, found.keeper == roots.node, "left").select(
            "doc_id", F.coalesce("root", "keeper").alias("keeper"))
    return found.groupBy("doc_id").agg(F.min("keeper").alias("class_id"))
