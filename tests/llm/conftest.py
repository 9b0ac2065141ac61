from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeats, clashing column names."""
    text = "The quick brown fox jumps over the lazy dog. " * 30
    rows = [(1, text), (2, text), (2, text), (3, None), (4, ""), (None, "no id but a text of some length"),
            (5, "Shared line of text\nown words here"), (6, " SHARED line of text \nother words"),
            (7, "x  y \n\n z<|endoftext|>é中😀" * 3), (8, "a" * 200_000)]
    return spark.createDataFrame([(i, t, "row", 1, "quality", 2) for i, t in rows],
                                 "doc_id long, text string, row string, score int, quality string, n_tokens int")
