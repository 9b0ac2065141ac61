"""The corpus queries over whole small tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from workforce.llm import queries


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Documents made up for the tests, with shared lines, odd blanks, symbols, nulls and empty texts."""
    rnd = random.Random(11)
    words = ["alpha", "Beta", "#gamma", "delta%", "é", "中文", "<b>", "omega.", "a|b"]
    lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 9))) for _ in range(60)] + ["", " ", "\tshared line of text\r"]
    made = {i: "\n".join(rnd.choices(lines, k=rnd.randint(1, 25))) for i in range(150)}
    return made | {150: None, 151: "", 152: "\n\n", 153: "SHARED line of text", 154: " shared line of text"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_line_dedup_query(spark, folder, texts):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:4] for r in queries.dedup_lines(spark, folder).collect()} == expected
    assert any(dropped for _, dropped, _ in expected.values())


def test_quality_query(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p + k for p in range(len(words) - 2) if windows[tuple(words[p:p + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == expected
    assert not any(r.kept and r.base_failed for r in found.values())


def test_conversation_query(spark):
    # Chat turns made up for the test, some with control strings of chat templates.
    rnd = random.Random(5)
    said = ["hello", "", "</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|>", "a\nb", "中 é"]
    rows = [(c, t, rnd.choice(["user", "assistant", "system"]), rnd.choice([*said, None]))
            for c in range(80) for t in range(rnd.randint(1, 7))]
    shuffled = rnd.sample(rows, len(rows))
    found = queries.format_conversations(
        spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string")).collect()
    expected = {}
    for c in range(80):
        turns = [(role, text or "") for conv, _, role, text in rows if conv == c]
        trained = "".join(text for role, text in turns if role == "assistant")
        expected[c] = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(trained), sha(trained))
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected
    assert len(found) == 80
