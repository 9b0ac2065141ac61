"""A quality classifier: histogram gradient-boosted trees over document statistics.

Each text is reduced to a few statistics of its bytes, words and lines.  Trees are
grown on a bounded sample of labelled documents: every statistic is cut into bins
at its quantiles, and the best split of a node is read from histograms of
gradients, so growing doesn't depend on the number of distinct values.  All trees
are complete and flattened into three arrays, which many documents walk through
together, one level a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts

SAMPLE_ROWS = 20_000  # labelled documents that the trees are grown on
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
PENALTY, MIN_WEIGHT = 1.0, 2.0

_KINDS = np.zeros(256, "i8")  # 0 other ASCII signs, then lower case, upper case, digits, blanks, beyond ASCII
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32), range(128, 256)), 1):
    _KINDS[list(_bytes)] = _kind
_SIGNS = {name: np.frombuffer(signs, "u1") for name, signs in (
    ("stops", b".,;:?'"), ("shouts", b"!"), ("symbols", b"#*$%&|<>{}[]=+_~^\\/@"))}
STATISTICS = ("log_bytes", "lower", "upper", "digits", "blanks", "beyond_ascii", "stops", "shouts", "symbols",
              "word_length", "distinct_words", "repeated_neighbours", "top_word", "odd_word_ends", "capital_words",
              "log_lines", "line_words", "short_lines", "repeated_lines", "closed_lines", "worst_line")


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a text; all of them are 0 for an empty one."""
    raw = text.encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, "u1"), minlength=256)
    kinds = np.bincount(_KINDS, counts, 6)[1:] / len(raw)
    signs = [counts[s].sum() / len(raw) for s in _SIGNS.values()]
    words = raw.split()
    total = max(1, len(words))
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    ends = [word[-1] for word in words]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    sizes = [line.count(b" ") + 1 for line in lines]
    count = max(1, len(lines))
    return [
        np.log1p(len(raw)), *kinds, *signs,
        sum(map(len, words)) / total, len(seen) / total,
        sum(a == b for a, b in zip(words, words[1:])) / total, max(seen.values(), default=0) / total,
        sum(e < 128 and _KINDS[e] == 0 and e not in b".,;:?" for e in ends) / total,
        sum(word.isupper() and len(word) > 1 for word in words) / total,
        np.log1p(len(lines)), len(words) / count, sum(size < 5 for size in sizes) / count,
        1 - len(set(lines)) / count, sum(line.rstrip().endswith((b".", b"?", b"!", b":")) for line in lines) / count,
        max((sum(map(line.count, (b"|", b"#", b"$", b"%", b"&", b"*"))) / len(line) for line in lines), default=0)]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as arrays: per tree the inner nodes level by level, then the leaves from left to right."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        place = np.zeros((len(rows), trees), "i8")
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        while trees and inner and len(rows) and place[0, 0] < inner:
            right = rows[row, self.feature[tree, place]] > self.threshold[tree, place]
            place = 2 * place + 1 + right
        total = self.base + self.leaf[tree, place - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Boost trees on the log loss; without both labels, no tree is grown.

    No rows at all give every text an even chance.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, features = 2**depth - 1, rows.shape[1]
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), "i8"),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not 0 < labels.sum() < len(labels):
        return model
    cuts = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
    codes = bins + BINS * np.arange(features)
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        place = np.zeros(len(rows), "i8")
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cells = (codes + (place - first)[:, None] * BINS * features).ravel()
            sums = [np.bincount(cells, np.repeat(w, features), nodes * features * BINS)
                    .reshape(nodes, features, BINS) for w in (slope, bend)]
            left = [s.cumsum(2)[:, :, :-1] for s in sums]
            whole = [s.sum(2, keepdims=True) for s in sums]
            gain = sum(g * g / (h + PENALTY) for g, h in (left, (whole[0] - left[0], whole[1] - left[1])))
            gain = gain - whole[0] ** 2 / (whole[1] + PENALTY)
            gain[(left[1] < MIN_WEIGHT) | (whole[1] - left[1] < MIN_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for node in np.flatnonzero(gain.reshape(nodes, -1).max(1) > 1e-9):
                feature, cut = divmod(best[node], BINS - 1)
                if cut < len(cuts[feature]):
                    model.feature[tree, first + node], model.threshold[tree, first + node] = feature, cuts[feature][cut]
            right = rows[np.arange(len(rows)), model.feature[tree, place]] > model.threshold[tree, place]
            place = 2 * place + 1 + right
        leaf = place - inner
        model.leaf[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + PENALTY)
        total += model.leaf[tree, leaf]
    return model


def measure_texts(text: Column) -> Column:
    """The statistics of a text column as an array of doubles; a null text is empty."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for part in text_parts(texts) for t in part], pa.list_(pa.float64()))

    return measured(text)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                  text: str = "text", rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Grow trees on at most ``rows`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1 are left out.  Only statistics and labels of the
    sample come to Spark's driver.
    """
    picked = (labels.where(F.col(f"`{label}`").isin(0, 1)).select(doc_id, F.col(f"`{label}`").alias("label"))
              .orderBy(F.xxhash64(doc_id), doc_id).limit(rows))
    sample = (docs.select(doc_id, F.col(f"`{text}`").alias("text")).join(F.broadcast(picked), doc_id)
              .select(measure_texts(F.col("text")).alias("x"), "label").toArrow())
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T)  # the same trees, however Spark deals the rows
    return grow_trees(x[order], sample["label"].to_numpy()[order].astype("f8"))


def score_documents(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """Rows of ``row`` (all input columns) and ``score``, the chance of good quality.

    A null text counts as empty and gets a score like any other; repeated rows
    and rows without an id keep their place, and no rows give no result.
    """
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.probability(np.array([text_statistics(t) for t in part])) for part in text_parts(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.select(F.struct("*").alias("row"), scored(F.col(f"`{text}`")).alias("score"))
