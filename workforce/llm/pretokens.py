"""Looking words up instead of tokenizing whole texts.

Tokenizers that split on blanks start a new piece at a single space between two
non-blank characters, and again between a letter or digit and a full stop or
comma.  A text can be cut there and every chunk encoded on its own.  Texts
repeat their words, so a worker remembers what it has encoded.  Both the number
and the length of remembered chunks are limited, and callers hand over texts in
parts of bounded size, so a worker's memory doesn't grow with its input.  When
room runs out, chunks that haven't come up lately are forgotten.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

REMEMBERED = 250_000  # chunks, recent and older ones together
LONGEST = 64  # characters of a chunk worth remembering

_ODD_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")


def _core(chunk: str) -> str:
    """``chunk`` without the full stops and commas after its last letter or digit."""
    core = chunk.rstrip(".,")
    return core if core and core[-1].isalnum() else chunk


class _Memo(dict):
    """Values of recent chunks; those of older ones wait in ``older`` and return when they are asked for."""

    def __init__(self, encode_many: Callable, prefix: str, marks: _Memo | None):
        super().__init__()
        self.encode_many, self.prefix, self.marks = encode_many, prefix, self if marks is None else marks
        self.older: dict = {}

    def make_room(self) -> None:
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()

    def learn(self, chunks: Iterable[str]) -> None:
        new = [c for c in {_core(c) for c in chunks if c not in self and c not in self.older}
               if c not in self and c not in self.older and len(c) <= LONGEST]
        self.update(zip(new, self.encode_many([self.prefix + c for c in new])))

    def __missing__(self, chunk: str):
        if chunk in self.older:
            value = self[chunk] = self.older[chunk]
            return value
        core = _core(chunk)
        if len(core) < len(chunk):
            value = self[core] + self.marks[chunk[len(core):]]
        else:
            value = self.encode_many([self.prefix + chunk])[0]
        if len(chunk) <= LONGEST:
            self[chunk] = value
        return value


class ChunkedEncoder:
    """Encodes texts chunk by chunk.

    ``encode_many`` maps a list of chunks to their values, which must add up
    with ``+`` (counts, or ids packed as bytes).
    """

    def __init__(self, encode_many: Callable[[list[str]], list]):
        self.plain = _Memo(encode_many, "", None)
        self.spaced = _Memo(encode_many, " ", self.plain)

    def encode(self, texts: list[str]) -> Iterable[list]:
        """For every text the values of its chunks, in order."""
        for memo in (self.plain, self.spaced):
            memo.make_room()
        self.spaced.learn({word for text in texts for word in text.split(" ")})
        for text in texts:
            if _ODD_SPACE.search(text):  # blanks in a row belong together
                yield [self.plain[chunk] for chunk in _CUT.split(text)]
            else:
                head, *rest = text.split(" ")
                yield [self.plain[head], *map(self.spaced.__getitem__, rest)]
