"""Byte-level BPE encoding and decoding from a rank file, with two tiers of look-up.

A pre-token that is a vocabulary entry is resolved by a minimal perfect hash:
one probe, one comparison.  Any other pre-token is merged from its bytes: the
pieces form a linked list and a heap holds the mergeable neighbours, lowest
rank first, so a word of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts
from workforce.llm.pretokens import ChunkedEncoder

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


class PerfectHash:
    """Maps each of n known keys to its own slot in 0..n-1.

    Keys fall into buckets.  Large buckets first, a step width is tried until
    all keys of a bucket land in free slots; single keys take what is left.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(self.size // 2 + 1)]
        for key in keys:
            code = xxhash.xxh3_64_intdigest(key)
            buckets[code % len(buckets)].append((code, key))
        self.steps = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            step, places = 0, []
            while len(set(places)) < len(buckets[b]) or any(self.keys[p] is not None for p in places):
                step += 1
                places = [self._place(code, step) for code, _ in buckets[b]]
            self.steps[b] = step
            for place, (_, key) in zip(places, buckets[b]):
                self.keys[place] = key
        free = (p for p, key in enumerate(self.keys) if key is None)
        for b in order:
            if len(buckets[b]) == 1:
                place = next(free)
                self.steps[b], self.keys[place] = -place - 1, buckets[b][0][1]

    def _place(self, code: int, step: int) -> int:
        return ((code >> 20) + step * (code >> 40 | 1)) % self.size

    def slot(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not one of the known keys."""
        code = xxhash.xxh3_64_intdigest(key)
        step = self.steps[code % len(self.steps)]
        place = self._place(code, step) if step >= 0 else -step - 1
        return place if self.keys[place] == key else -1


class ByteBpe:
    """Encoder and decoder for one rank file (a base64 token and its rank per line)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.whole = PerfectHash(list(self.ranks))
        self.ids = [self.ranks.get(key, -1) for key in self.whole.keys]
        self.split = regex.compile(pattern).findall
        self.encoder = ChunkedEncoder(lambda chunks: [self._encode_chunk(c) for c in chunks])

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("I")
        for word in self.split(chunk):
            key = word.encode()
            slot = self.whole.slot(key)
            if slot >= 0:
                ids.append(self.ids[slot])
            else:
                ids.extend(self._merge(key))
        return ids.tobytes()

    def _merge(self, word: bytes) -> list[int]:
        """Token ids of a pre-token by merging neighbours, lowest rank first."""
        ranks, end = self.ranks, len(word)
        following = list(range(1, end + 1))  # start of the next piece, by start of a piece
        previous = list(range(-1, end - 1))
        heap = [(rank, i, i + 2) for i in range(end - 1)
                if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = following[start]
            # Stale entries: a piece was merged away or has grown since.
            if middle < 0 or middle >= end or following[middle] != stop:
                continue
            following[start], following[middle] = stop, -1
            if stop < end:
                previous[stop] = start
                after = following[stop]
                if (rank := ranks.get(word[start:after])) is not None:
                    heapq.heappush(heap, (rank, start, after))
            if (before := previous[start]) >= 0:
                if (rank := ranks.get(word[before:stop])) is not None:
                    heapq.heappush(heap, (rank, before, stop))
        ids, start = [], 0
        while start < end:
            ids.append(ranks[word[start:following[start]]])
            start = following[start]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as packed 32-bit integers."""
        return [b"".join(chunks) for chunks in self.encoder.encode(texts)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def _codec(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(text: Column, ranks: str) -> Column:
    """Struct of ``ids`` (array of int) and ``decoded``, the bytes that these ids stand for, of a text column.

    ``ranks`` is the rank file's path, readable on every worker.  A null text is
    empty and has no ids.  Strings of special tokens are ordinary text.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        codec, packed, decoded = _codec(ranks), [], []
        for part in text_parts(texts):
            found = codec.encode(part)
            packed += found
            decoded += [codec.decode(np.frombuffer(ids, "u4").tolist()) for ids in found]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype="i4")
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), "i4")))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return encoded(text)


def encode_documents(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Rows of ``row`` (all input columns), ``ids`` and ``decoded``; no rows give no result."""
    return (docs.select(F.struct("*").alias("row"), encode_texts(F.col(f"`{text}`"), ranks).alias("encoded"))
            .select("row", "encoded.*"))
