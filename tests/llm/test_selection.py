"""Source divergence, importance resampling and the quality classifier against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.ml.feature import CountVectorizerModel

from workforce.llm import batches, divergence, importance, quality_model

# Made-up words: several scripts, digits and signs inside, and pairs that differ in case only.
WORDS = ["alpha", "Alpha", "béta", "BÉTA", "γ", "中文", "x1y", "don't", "a-b", "\x00nul", "😀", "zz", " wide", "q"]


def small_corpus(count: int = 150) -> list[tuple]:
    rnd = random.Random(11)
    rows = [(i, rnd.choice(["en", "de", None, "é"]), rnd.choice(["s1", "s2", "ß", None]),
             rnd.choice([" ", "\n", "  "]).join(rnd.choices(WORDS, range(1, len(WORDS) + 1), k=rnd.randrange(60))))
            for i in range(count)]
    return rows + [(900, "lonely", "s1", "too rare"), (901, "lonely", "s2", None), (901, "en", "silent", "")]


def audited(rows: list[tuple], min_docs: int = 3) -> set[tuple]:
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
            for _, lang, source, text in rows]
    frequency, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, terms in docs:
        frequency[lang].update(set(terms))
        used[lang, source].update(terms)
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in frequency[lang].items() if n >= min_docs)

        def shares(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        share = {s: shares(used[lang, s]) for s in sources}
        for source in sources:
            p = share[source]
            pairs = [(other, sum((p[t] - q[t])**2 // q[t] for t in kept))
                     for other, q in share.items() if other != source]
            terms = [(t, (p[t] - whole[t])**2 // whole[t]) for t in kept if used[lang, source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, 200)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found |= {(lang, source, part, *item, rank) for rank, item in enumerate(items[:limit], 1)}
    return found


@pytest.mark.parametrize("slice_terms", [divergence.SLICE_TERMS, 4])
def test_source_divergence_equals_brute_force(spark, monkeypatch, slice_terms):
    monkeypatch.setattr(divergence, "SLICE_TERMS", slice_terms)
    rows = small_corpus()
    docs = spark.createDataFrame([(*row, 1) for row in rows],
                                 "doc_id long, lang string, source string, text string, terms int")
    assert {tuple(r) for r in divergence.audit_sources(docs).collect()} == audited(rows)


def test_vocabulary_stays_out_of_python(spark, monkeypatch):
    monkeypatch.setattr(CountVectorizerModel, "vocabulary", property(lambda model: pytest.fail("read as a list")))
    docs = spark.createDataFrame([("a\0b", "s", "one two one")] * 3 + [("", "s", "two")], "lang string, source string, text string")
    counts = divergence.source_term_counts(docs)
    assert {tuple(r) for r in counts.collect()} == {("a\0b", "s", "one", 6), ("a\0b", "s", "two", 3)}


def test_a_kept_term_is_one_row_with_all_its_sources(spark):
    docs = spark.createDataFrame([("a", "s", " one two one")] * 3 + [("a", "t", "One")], "lang string, source string, text string")
    sources = divergence.number_sources(docs)
    number = {row.source: row.number for row in sources.collect()}
    found = {(r.lang, r.term, r.total): {tuple(use) for use in r.uses} for r in divergence.term_uses(docs, sources).collect()}
    assert found == {("a", "one", 7): {(number["s"], 6), (number["t"], 1)}, ("a", "two", 3): {(number["s"], 3)}}


def test_shares_are_exact_for_large_counts(spark):
    cases = [(0, 1), (6, 9), (10**12, 3 * 10**13 + 1), (9 * 10**12, 9 * 10**12 + 5)]
    exact = [1 + 10**9 * (n + 1) // size for n, size in cases]
    assert divergence._shares(*np.array(cases).T).tolist() == exact
    table = spark.createDataFrame(cases, "n long, size long").coalesce(1)
    assert [row.p for row in table.selectExpr(f"{divergence._share('n', 'size')} AS p").collect()] == exact


def test_pairs_of_sources_are_compared_in_blocks(spark, monkeypatch):
    rows = small_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    monkeypatch.setattr(divergence, "PAIR_BLOCK", 5)
    assert {tuple(r) for r in divergence.audit_sources(docs).collect()} == audited(rows)


def test_no_documents_have_no_sources(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(empty).isEmpty()


def resampled(docs: list[tuple], target: list[str | None], buckets: int) -> dict[int, tuple]:
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def bucket(feature):
        return crc32(feature.encode()) % buckets

    raw, aim = (Counter(bucket(f) for text in texts for f in features(text)[1])
                for texts in ([text for _, text in docs], target))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = math.floor(sum(gain[bucket(f)] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-row[4], row[0]) for row in rows if row[1] >= 20)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(able[:25 * len(able) // 100], 1)}
    return {row[0]: (*row[1:], ranks.get(row[0])) for row in rows}


def test_resampling_equals_brute_force(spark):
    docs = [(i, text) for i, _, _, text in small_corpus()][:-1] + [(950, "word " * 20), (951, "WORD " * 19)]
    target = ["alpha béta zz", None, "don't a-b alpha"]
    drawn = importance.resample(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
                                spark.createDataFrame([(t,) for t in target], "text string"))
    found = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert found == resampled(docs, target, importance.BUCKETS)


def test_resampling_of_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).isEmpty()
    repeated = spark.createDataFrame([(1, "w " * 30)] * 6 + [(None, "w " * 30), (None, None)], none.schema)
    ranks = [r["rank"] for r in importance.resample(repeated, none).collect()]
    assert len(ranks) == 8 and [r for r in ranks if r] == [1]


def test_trees_learn_a_rule_and_walk_like_single_trees():
    rnd = np.random.default_rng(3)
    rows = rnd.normal(size=(4_000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 4] > 0)).astype("f8")
    model = quality_model.grow_trees(rows[:3_000], labels[:3_000])
    scores = model.probability(rows[3_000:])
    assert np.mean((scores > 0.5) == labels[3_000:]) > 0.97
    for row, score in zip(rows[3_000:3_050], scores):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            place = 0
            while place < len(feature):
                place = 2 * place + (2 if row[feature[place]] > threshold[place] else 1)
            total += leaf[place - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_quality_is_learned_from_held_in_documents(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choice(WORDS[:8]) for _ in range(40)) + "." for _ in range(300)]
    junk = ["home | " * rnd.randint(5, 20) + "### $$$" for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(good + junk)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i < 300) if i % 7 else None) for i in range(600)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels.where("doc_id % 2 = 0"))
    scored = quality_model.score_documents(docs.where("doc_id % 2 = 1"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.row.doc_id < 300) for r in scored]) > 0.97


def test_quality_of_odd_rows(spark, odd_docs):
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learn_quality(odd_docs, unlabelled)
    scored = quality_model.score_documents(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and {r.score for r in scored} == {0.5}
    assert quality_model.score_documents(odd_docs.limit(0), model).isEmpty()


def test_parts_hold_every_text_once():
    import pyarrow as pa

    texts = ["a" * n for n in (3, 9, 0, 50, 1, 1)] + [None, "b"]
    parts = list(batches.text_parts(pa.array(texts), 10))
    assert [t for part in parts for t in part] == [t or "" for t in texts]
    assert all(sum(map(len, part[1:])) < 10 for part in parts)
    assert list(batches.text_parts(pa.array([], pa.string()))) == []
