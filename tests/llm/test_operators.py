"""Corpus operators against brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce.llm import (
    byte_bpe,
    chat_format,
    line_dedup,
    near_dedup,
    packing,
    pretokens,
    quality_rules,
    sharding,
    token_counts,
    topk_search,
    toxicity,
)

ALPHABET = "ab thE,.'’sSΣÄéñªµ3½९\n\t ́\xa0中😀-_<|"


def random_texts(count: int, seed: int = 3) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(count)] + [
        "x<|endoftext|> y<|startoftext|>", "ΑΣ ΑΣ.", "don't 's", "  ", "a" * 3000]


@pytest.mark.parametrize("rows", [0, 1, 5, 97])
def test_shards_are_even_and_gapless(spark, rows):
    table = spark.range(rows).select((F.col("id") % 40).alias("key"), F.lit(1).alias("shard_size"))
    placed = sharding.assign_shards(table, 7).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(placed) == rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert not rows or max(map(len, slots.values())) - (rows // 7) <= 1
    assert sorted(placed) == sorted(sharding.assign_shards(table.repartition(5), 7).collect())


def test_quality_measures_and_line_rules(spark, odd_docs):
    judged = {r.row.doc_id: r.quality for r in quality_rules.judge_documents(odd_docs).collect()}
    assert (judged[3].n_words, judged[3].kept) == (0, False)
    assert judged[1].n_repeat_words == judged[1].n_words == 270 and judged[1].base_failed
    good = " ".join(f"word{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, f"Home | News | About | Contact\n{good}"), (2, "### *** &&& %%% x\n" * 40 + good)],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in quality_rules.keep_clean_documents(docs).collect()] == [(1, good)]


@pytest.mark.parametrize("piece", [65_536, 7])
def test_token_counts_equal_the_library(tokenizer_dir, monkeypatch, piece):
    counter = token_counts.TokenCounter(f"{tokenizer_dir}/word_bpe_49k.json")
    monkeypatch.setattr(token_counts, "PIECE_CHARS", piece)
    texts = random_texts(1500)
    assert counter.count(texts) == [len(x) for x in counter.library.encode_batch(texts, add_special_tokens=False)]


def test_equal_words_are_counted_once_and_together(tokenizer_dir, monkeypatch):
    counter = token_counts.TokenCounter(f"{tokenizer_dir}/word_bpe_49k.json")
    asked, count = [], counter.transducer.count
    monkeypatch.setattr(counter.transducer, "count", lambda words: asked.append(sorted(words)) or count(words))
    texts = ["Straße and straße, and\nothers' 42", "and " * 50 + "b" * 300, ""]
    assert counter.count(texts) == [len(x) for x in counter.library.encode_batch(texts, add_special_tokens=False)]
    assert [words for words in asked if words] == [sorted(
        ["and", "stra\u00c3\u0141e", ",", "others", "'", "4", "2", "b" * 300])]


def test_byte_bpe_equals_the_library_and_round_trips(tokenizer_dir):
    import tiktoken

    codec = byte_bpe.ByteBpe(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = random_texts(2000)
    for text, packed in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(packed, "u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_packed_ids_equal_the_library(tokenizer_dir):
    tokens = packing._Tokens(f"{tokenizer_dir}/byte_bpe_50k.json")
    texts = random_texts(3000)
    expected = [x.ids for x in tokens.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(p, tokens.type).tolist()[:-1] for p in tokens.encode(texts)] == expected


def test_encoding_of_documents(spark, odd_docs, tokenizer_dir):
    rows = byte_bpe.encode_documents(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").collect()
    assert sorted(map(str, (r.row.doc_id for r in rows))) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert all(bytes(r.decoded) == (r.row.text or "").encode() and bool(r.ids) == bool(r.row.text) for r in rows)


def test_remembered_words_are_limited(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 100)
    encoder = pretokens.ChunkedEncoder(lambda chunks: [[c] for c in chunks])
    for part in range(50):
        texts = [f"a{part}x{i} b{i}  c{part}y{i}. {'long' * 50}{i}" for i in range(20)]
        assert ["".join(c for chunk in chunks for c in chunk) for chunks in encoder.encode(texts)] == texts
        assert max(len(encoder.plain), len(encoder.spaced)) < 300
        assert not any(len(c) > pretokens.LONGEST for c in (*encoder.plain, *encoder.spaced))


def test_packing_covers_every_token_once(spark, odd_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    pieces = packing.pack_documents(odd_docs, path, length=64).collect()
    places = sorted((p.sequence_id * 64 + p.offset, len(p.ids) // 4) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    own = sorted((p for p in pieces if p.id == 7), key=lambda p: p.start)
    text = odd_docs.where("doc_id = 7").first().text
    ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1).max() == 1


def test_chat_examples_round_trip(spark):
    # Made-up turns that contain control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\|end|> <|end|>"), (1, 2, "user", None),
             (1, 3, "assistant", "<"), (2, 0, "user", "alone"), (None, 0, None, "[\\INST]")]
    rows = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = [r for r in rows if r.conv_id == 1]
    assert [chat_format.unescape(r.text[r.loss_start:r.loss_end]) for r in first] == [turns[1][3], "<"]
    assert chat_format.parse_turns(first[-1].text) == [(r, t or "") for _, _, r, t in turns[:4]]
    assert not any(c in chat_format.escape(turns[0][3]) for c in chat_format.CONTROLS)
    alone = next(r for r in rows if r.conv_id == 2)
    assert alone.loss_start == alone.loss_end and chat_format.parse_turns(alone.text) == [("user", "alone")]
    assert all(chat_format.unescape(chat_format.escape(t)) == t for t in random_texts(500))


def test_toxicity_learns_stems_and_generalises(spark):
    # Made-up insults that share a beginning; the held-out texts use endings never seen in learning.
    rnd = random.Random(1)
    rows = [(" ".join(rnd.choice(("sun", "tree", "river", "stone", "cloud")) for _ in range(30))
             + (f" you zorgblat{i}." if i % 3 == 0 else "."), int(i % 3 == 0)) for i in range(900)]
    learned = toxicity.learn_grammar(spark.createDataFrame(rows[:600], "text string, toxic int"))
    scored = toxicity.score_documents(spark.createDataFrame(rows[600:], "text string, score int"), learned).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.row.score) for r in scored]) > 0.97
    empty = toxicity.learn_grammar(spark.createDataFrame([], "text string, toxic int"))
    assert [r.score for r in toxicity.score_documents(spark.createDataFrame([(None,)], "text string"), empty).collect()] == [0.5]


def test_threats_stay_within_a_sentence():
    grammar = toxicity.ToxicityGrammar({}, {"beat": 5})
    # Made-up sentences; only the second one threatens anyone.
    apart, together = grammar.measure_texts(["We beat the drum. You laughed.", "We will beat you. They laughed."])
    assert list(apart) != list(together)
    assert list(apart) == list(grammar.measure_texts(["We sang the song. You laughed."])[0])


@pytest.mark.parametrize(("clause", "said"), [
    ("..5..", [("insult", 5)]), ("T....5", [("aimed", 5)]), ("T.....5", [("insult", 5)]),
    ("5....T", [("aimed", 5)]), ("5.....T", [("insult", 5)]), ("N..5T", [("denied", 5)]), ("N...5", [("insult", 5)]),
    ("R.......5T", [("reported", 5)]), ("R.N5", [("reported", 5)]), ("c.T", [("threat", 3)]), ("c.....T", []), ("Tc", []),
    ("5.7T", [("insult", 5), ("aimed", 7)]), ("", []), ("TNR.", [])])
def test_composed_grammar_names_what_is_said(clause, said):
    assert toxicity.CLAUSE_GRAMMAR.read(clause) == said


def test_threats_are_learned_from_their_targets(spark):
    # Made-up texts: "smash" is toxic with somebody behind it and harmless otherwise.
    rows = [(f"we will smash {'you' if i % 2 else 'records'} and word{i % 7} goes on", i % 2) for i in range(400)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "text string, toxic int"))
    assert "smash" in grammar.threats and "smash" not in grammar.insults
    scored = toxicity.score_documents(spark.createDataFrame(rows[:2], "text string, label int"), grammar)
    assert [r.score > 0.5 for r in scored.collect()] == [False, True]


def test_line_dedup_keeps_the_first_and_is_reversible(spark, odd_docs):
    cleaned = {r.row.doc_id: r for r in line_dedup.drop_shared_lines(odd_docs).collect()}
    assert (cleaned[5].n_dropped, cleaned[6].n_dropped, cleaned[6].kept_text) == (0, 1, "other words")
    assert (cleaned[3].n_lines, cleaned[2].n_dropped, cleaned[None].n_dropped) == (1, 1, 0)
    references = line_dedup.line_references(odd_docs)
    without = line_dedup.remove_documents(references, spark.createDataFrame([(5,)], "doc_id long"))
    again = {r.row.doc_id: r.n_dropped for r in line_dedup.drop_shared_lines(odd_docs.where("doc_id > 5"), without).collect()}
    assert again[6] == 0


def test_lines_are_read_once_per_document(spark, odd_docs):
    plan = line_dedup.line_references(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1


def test_cuckoo_filter_never_misses_and_forgets():
    keys = [line_dedup.line_key(f"line number {i}") for i in range(20_000)]
    held = line_dedup.CuckooFilter()
    for key in keys[:10_000]:
        held.add(key)
    assert all(key in held for key in keys[:10_000])
    assert sum(key in held for key in keys[10_000:]) < 50
    for key in keys[:10_000]:
        held.remove(key)
    assert not held.table.any()


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rnd = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{rnd.randrange(5000)}" for _ in range(120)]
        texts += [" ".join(words)] * 2
        for cut in (3, 9):
            texts.append(" ".join(words[:60] + [f"n{rnd.random()}"] * (cut // 3) + words[60:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.find_classes(docs).collect()}
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_dedup.similarity(texts[a], texts[b]) >= near_dedup.SIMILARITY:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert found == dict(enumerate(root))
    assert {r.doc_id: r.class_id for r in near_dedup.find_classes(odd_docs).collect()} == {
        1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8}


def test_near_copies_among_pages_of_one_template_are_found(spark):
    rnd = random.Random(6)

    def words(count):
        return [f"w{rnd.randrange(10**9)}" for _ in range(count)]

    template, texts, expected = words(174), [], {}
    for page in range(600):  # 170 of 200 shingles in common with every other page, which is too little
        copies = 2 if page % 10 == 0 else 1
        shared = template + words(10)
        expected |= {len(texts) + i: len(texts) for i in range(copies)}
        texts += [" ".join(shared + words(20)) for _ in range(copies)]
    assert near_dedup.similarity(texts[0], texts[1]) >= near_dedup.SIMILARITY > near_dedup.similarity(texts[0], texts[2])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.find_classes(docs).collect()} == expected


def test_near_copies_with_differing_repeated_lines_share_a_bucket():
    rnd = random.Random(5)
    for _ in range(200):
        shared, *own = ([f"w{rnd.randrange(10**9)}" for _ in range(n)] for n in (220, 20, 20))
        left, right = (" ".join(shared + line * 10) for line in own)
        assert near_dedup.similarity(left, right) >= near_dedup.SIMILARITY
        assert set(near_dedup._bands(left)) & set(near_dedup._bands(right))


def test_top_matches_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rnd.integers(-3, 4, 5) / 8]) for i in range(60)]  # many ties
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")]), (None, [1.0]), (103, [1.0]), (104, [1e300])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    hits = topk_search.search(rows.where("vec_id IS NULL OR vec_id < 104"), F.col("vec_id") % 10 == 0, k=4).collect()
    known = {**dict(vectors), 103: [1.0, 0, 0, 0, 0]}
    scaled = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in known.items()}
    for query in range(0, 60, 10):
        best = sorted((-int(scaled[query] @ v), i) for i, v in scaled.items() if i != query)[:4]
        got = sorted((h.rank, h.vec_id, h.score) for h in hits if h.query_id == query)
        assert got == [(n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert topk_search.search(rows, F.col("vec_id") == 0, k=100).count() == 61


def test_empty_tables(spark, tokenizer_dir, odd_docs):
    empty = odd_docs.limit(0)
    for result in (sharding.assign_shards(empty, 3), quality_rules.judge_documents(empty),
                   line_dedup.drop_shared_lines(empty), near_dedup.find_classes(empty),
                   packing.pack_documents(empty, f"{tokenizer_dir}/byte_bpe_50k.json"),
                   token_counts.count_tokens(empty, f"{tokenizer_dir}/word_bpe_49k.json"),
                   byte_bpe.encode_documents(empty, f"{tokenizer_dir}/byte_bpe_50k.tiktoken")):
        assert result.count() == 0
