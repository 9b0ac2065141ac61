"""Ids put together from remembered words equal the ids of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from workforce.llm import packing, pretokens
from workforce.session import batch_bytes


@pytest.fixture
def tokens():
    return packing._Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_whole_text(tokens, monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 40)  # words are forgotten and return all the time
    # Made-up words: plain, accented, other scripts, marks, contractions, a special token, odd blanks.
    parts = ["the", "Größe", "naïve", "мир", "漢字", "end.", "a.,", "it's", "<|endoftext|>", "x" * 200, "42nd", "!!",
             "", "\n", "\r\n", "\t", " ", "one\ntwo", "one.\nTwo\nthree", "\n\nthen", "Ġ", "Ċ", "ª"]
    rng = random.Random(3)
    for _ in range(40):
        texts = [rng.choice(["", " ", "\n"]).join(rng.choices(parts, k=rng.randrange(30))) if rng.random() < 0.3
                 else " ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(10)]
        for text, packed in zip(texts, tokens.encode(texts)):
            want = tokens.library.encode(text, add_special_tokens=False).ids + [packing.END_ID]
            assert np.frombuffer(packed, tokens.type).tolist() == want


def test_words_of_many_texts_are_encoded_together_and_once(monkeypatch):
    asked, encode = [], packing._Tokens._encode_many
    monkeypatch.setattr(packing._Tokens, "_encode_many",
                        lambda self, chunks: asked.append(list(chunks)) or encode(self, chunks))
    tokens = packing._Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens.encode([f"start{i} again and again.\nThen {'on ' * i}end" for i in range(50)])
    assert len(asked) == 1 and asked[0].count(" again") == 1


def test_older_words_keep_their_values(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 6)
    asked = []
    encoder = pretokens.ChunkedEncoder(lambda chunks: asked.extend(chunks) or [[c] for c in chunks])
    for word in "abcdefghijkl":
        assert list(encoder.encode([f"x often {word}"])) == [[["x"], [" often"], [f" {word}"]]]
        assert len(encoder.spaced) + len(encoder.spaced.older) <= 12
    assert asked.count(" often") == 1


def test_python_gets_batches_of_bounded_size(spark):
    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with batch_bytes(spark, 100_000):
        sizes = [row.n for row in texts.mapInArrow(count, "n long").collect()]
    assert sum(sizes) == 200 and max(sizes) <= 11
    assert spark.conf.get(key) == before
