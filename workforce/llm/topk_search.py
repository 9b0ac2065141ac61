"""Exact top-k search by integer inner product, as a grid of matrix products.

Queries and candidates are dealt into blocks; each grid cell (one query block
against one candidate block) is a task of bounded size that multiplies tile by
tile and keeps only the k best candidates per query.  The short lists are then
merged in a tree, 16 at a time.  No pair outside a cell's best k is ever emitted.

Components become ``floor(scale * x)``.  Products are computed in doubles while
every partial sum is exact there, else in Python integers held to the 64-bit range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_CELL = 32_768
QUERIES_PER_CELL = 16_384
MIN_BLOCKS = 16  # small tables still spread over this many tasks
CANDIDATE_TILE, QUERY_TILE = 8_192, 256
FAN_IN = 16
_LONG = 2**63 - 1


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best other vectors of every query: query_id, rank, vec_id, score.

    Ties go to the smaller id; a query with fewer candidates gets them all.
    Rows with a null id, a null vector or a null or non-finite component take
    no part.  An id that repeats counts once, with its largest vector.  Shorter
    vectors are read as if padded with zeros.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .groupBy(F.col(id_col).alias("vec_id"))
            .agg(F.max(F.col(vector_col).cast("array<double>")).alias("vector"),
                 F.max(is_query).alias("is_query")))
    size = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(MIN_BLOCKS, -(-size[0] // CANDIDATES_PER_CELL))
    query_blocks = max(1, -(-size[1] // QUERIES_PER_CELL))
    dealt = F.xxhash64("vec_id")
    candidates = rows.select(
        "vec_id", "vector", F.pmod(dealt, F.lit(blocks)).alias("block"),
        F.explode(_numbers(query_blocks)).alias("query_block"))
    queries = rows.where("is_query").select(
        "vec_id", "vector", F.explode(_numbers(blocks)).alias("block"),
        F.pmod(F.shiftright(dealt, 20), F.lit(query_blocks)).alias("query_block"))

    def best_of_cell(cell: pa.Table) -> pa.Table:
        asks = cell["asks"]
        found = list(_best(cell.filter(asks), cell.filter(pc.invert(asks)), k, scale))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8")] * 3
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2],
                         "node": np.full(len(columns[0]), cell["block"][0].as_py(), "i8")})

    lists = (queries.withColumn("asks", F.lit(True))
             .unionByName(candidates.withColumn("asks", F.lit(False)))
             .groupBy("query_block", "block").applyInArrow(best_of_cell, "query_id long, vec_id long, score long, node long"))
    while True:  # one level of the tree: up to FAN_IN lists of a query become one
        blocks = -(-blocks // FAN_IN)
        lists = lists.withColumn("node", F.expr(f"node div {FAN_IN}"))
        order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if blocks == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _matrix(table: pa.Table, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their scaled vectors, padded to ``width``."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy())
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def _best(left: pa.Table, right: pa.Table, k: int, scale: float) -> Iterator[tuple]:
    """(query ids, candidate ids, scores) of the k best candidates per query and tile."""
    if not left.num_rows or not right.num_rows:
        return
    width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()
                for t in (left, right))
    query_ids, queries = _matrix(left, scale, int(width))
    ids, candidates = _matrix(right, scale, int(width))
    most = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(candidates).max(initial=0)) * max(1, width)
    for q in range(0, len(query_ids), QUERY_TILE):
        kept_scores, kept_ids = [], []
        for c in range(0, len(ids), CANDIDATE_TILE):
            tile_ids = ids[c:c + CANDIDATE_TILE]
            scores = _products(queries[q:q + QUERY_TILE], candidates[c:c + CANDIDATE_TILE], most)
            own = query_ids[q:q + QUERY_TILE, None] == tile_ids
            top = _top(scores, own, k)
            kept_scores.append(np.take_along_axis(scores, top, 1))
            kept_ids.append(np.where(np.take_along_axis(own, top, 1), -1, top + c))
        scores, places = np.hstack(kept_scores), np.hstack(kept_ids)
        order = np.lexsort((places, -scores.astype(object) if most >= 2**62 else -scores, places < 0))[:, :k]
        scores, places = np.take_along_axis(scores, order, 1), np.take_along_axis(places, order, 1)
        row, col = np.nonzero(places >= 0)
        yield query_ids[q + row], ids[places[row, col]], scores[row, col].astype("i8")


def _products(queries: np.ndarray, candidates: np.ndarray, most: float) -> np.ndarray:
    if most < 2**53:
        return (queries @ candidates.T).astype("i8")
    exact = np.array([[int(x) for x in row] for row in queries], dtype=object)
    other = np.array([[int(x) for x in row] for row in candidates], dtype=object)
    return np.clip(exact @ other.T, -_LONG, _LONG).astype("i8")


def _top(scores: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best scores per row, smaller columns first among equals, own column last."""
    n = scores.shape[1]
    if np.abs(scores).max(initial=0) < 2**62 // n:
        ranked = np.where(own, -2**63 + 1, scores * n - np.arange(n))  # one number orders score, then column
        return np.argpartition(-ranked, min(k, n) - 1, axis=1)[:, :k]
    return np.lexsort((np.broadcast_to(np.arange(n), scores.shape), -scores, own))[:, :k]
