"""Chat conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its own text is trainable.  Turns after the last assistant
turn (or a conversation without one) follow as one example with nothing to
train on, so the output still holds the whole conversation.

Layout of a turn: ``<|turn|>role<|text|>text<|end|>``.  Control strings of this
and other common templates inside a role or text get a backslash after their
first character, on top of any that stand there already; removing one backslash
restores the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

CONTROLS = ("<|", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
TRAINED_ROLE = "assistant"
FRAME_CHARS = 2_000_000
ROW_CHARS = 200  # what a row takes besides its text

EXAMPLE_SCHEMA = "conv_id long, example int, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 0), text, loss_start, loss_end.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn,
    then role, then text, nulls first; repeated rows are repeated turns.  A null
    role or text is empty, and rows without a conv_id form one conversation.
    A task streams its sorted turns and holds few examples at a time; the
    examples of a conversation come out together and in order.
    """
    columns = ["conv_id", "turn", "role", "text"]
    return (turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
            .mapInPandas(_expand, EXAMPLE_SCHEMA))


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        ids = batch["conv_id"].astype("Int64")
        for conv_id, role, text in zip(ids, batch["role"], batch["text"]):
            yield None if conv_id is pd.NA else int(conv_id), role or "", text or ""


def in_frames(rows: Iterable[tuple], columns: list[str], size: Callable[[tuple], int]) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of about ``FRAME_CHARS`` by ``size``; the first column holds ids that may be null."""
    def frame(held: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(held, columns=columns)
        made[columns[0]] = pd.array([row[0] for row in held], "Int64")
        return made

    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += ROW_CHARS + size(row)
        if chars >= FRAME_CHARS:
            yield frame(held)
            held, chars = [], 0
    if held:
        yield frame(held)


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return in_frames(_examples(batches), ["conv_id", "example", "text", "loss_start", "loss_end"],
                     lambda row: len(row[2]))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
        context, number, open_turns = "", 0, False
        for _, role, text in turns:
            head = f"{context}<|turn|>{escape(role)}<|text|>"
            body = escape(text)
            context = f"{head}{body}<|end|>"
            open_turns = role != TRAINED_ROLE
            if not open_turns:
                yield conv_id, number, context, len(head), len(head) + len(body)
                number += 1
        if open_turns:
            yield conv_id, number, context, len(context), len(context)
