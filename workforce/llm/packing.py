"""Packing documents into fixed-length training sequences along a space-filling curve.

A document's hashed tokens are projected to three dimensions, and its place on
a Hilbert curve through that space becomes its sort key, so documents with
similar vocabulary lie next to each other.  Along that order the documents form
one long run of tokens that is cut every ``length`` tokens: neighbours share a
sequence, and only the last sequence needs padding.

The curve is cut into ranges at quantiles of the key.  Range totals give each
range its first position, so ranges are packed independently, in any order and
on any machine.  Hashed contents break ties, which spreads documents of one
place on the curve over many ranges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.batches import part_bounds
from workforce.session import batch_bytes, new_work_dir

SEQUENCE_TOKENS = 2_048
END_ID = 1
DIMENSIONS, BITS = 3, 10
TIE_BITS = 30
RANGES_PER_PARTITION = 4
PART_BYTES = 8_000_000  # text in which equal words are encoded once
WORDS_AT_ONCE = 50_000
_CUT = re.compile(r"(?<=\S)(?= )")
_WORD_PER_LINE = re.compile(r" ?\S+(?:\n\S+)*").fullmatch
# Latin letters, marks and single line ends are never merged with one another, and no special token consists of them.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", "[!#$%&*,.?]"
_WORD = f"^ ?{_LETTERS}$"
_PHRASE = re.compile(f" ?{_LETTERS}{_MARKS}*(?:\n{_LETTERS}{_MARKS}*)*").fullmatch
_PIECES = re.compile(f"{_MARKS}+|Ċ|[^!#$%&*,.?Ċ]+").findall  # Ċ spells a line end
# Byte-level vocabularies write a printable byte as itself and the n-th other one as character 256 + n.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_CHARACTERS = "".join(chr(256 + _OTHERS.index(b) if b in _OTHERS else b) for b in range(256))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows) with ``bits`` bits per coordinate."""
    x = points.astype("i8").T.copy()
    for level in range(bits - 1, 0, -1):  # undo the curve's turns, coarsest cells first
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & bit) != 0
            exchange = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, exchange)
            x[i] ^= exchange
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(parity)
    for level in range(bits - 1, -1, -1):
        for row in x ^ parity:
            keys = keys << 1 | (row >> level & 1)
    return keys


class _Tokens:
    """Packed token ids of whole texts, and their coordinates for the curve."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        size = self.library.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 2**16 else "<u4")
        self.end = np.array([END_ID], self.type).tobytes()
        self.line_end = self.library.encode("\n", add_special_tokens=False).ids[0]
        self.directions = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype("f4")

    def _merge(self, words: list[list[str]]) -> list[bytes]:
        """Packed ids of words given by the pieces that are merged apart, in the vocabulary's spelling."""
        merge, ids, stops = self.library.model.tokenize, array(self.type.char), [0]
        for pieces in words:
            for piece in pieces:
                ids.extend([token.id for token in merge(piece)])
            stops.append(len(ids) * ids.itemsize)
        merged = ids.tobytes()
        return [merged[start:stop] for start, stop in zip(stops, stops[1:])]

    def _encode_many(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of every chunk.

        Words of Latin letters, with the marks and line ends between them, go
        straight to the merging step, without the library's bookkeeping for whole
        texts.  Other chunks with one word a line go through the library together,
        a line end after each; its token is one that no word merges with, and
        marks the cuts.
        """
        packed = [b""] * len(chunks)
        simple = pc.match_substring_regex(pa.array(chunks, pa.string()), _WORD).to_numpy(zero_copy_only=False)
        words, others = np.flatnonzero(simple).tolist(), np.flatnonzero(~simple).tolist()
        phrases = [i for i in others if _PHRASE(chunks[i])]
        for places, cut in ((words, lambda word: (word,)), (phrases, _PIECES)):
            spelled = "\0".join([chunks[i] for i in places]).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            for i, ids in zip(places, self._merge(map(cut, spelled.split(_BYTE_CHARACTERS[0])))):
                packed[i] = ids
        others = set(others).difference(phrases)
        single = [i for i in others if _WORD_PER_LINE(chunks[i])]
        for start in range(0, len(single), 1_000):
            places = single[start:start + 1_000]
            found = self.library.encode("".join([f"{chunks[i]}\n" for i in places]), add_special_tokens=False)
            ids = np.array(found.ids, self.type)
            lines = np.cumsum([1 + chunks[i].count("\n") for i in places])
            first = 0
            for i, stop in zip(places, np.flatnonzero(ids == self.line_end)[lines - 1].tolist()):
                packed[i] = ids[first:stop].tobytes()
                first = stop + 1
        for i in others.difference(single):
            packed[i] = np.array(self.library.encode(chunks[i], add_special_tokens=False).ids, self.type).tobytes()
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text, with the end token.

        The tokenizer starts a new piece at a single space between two other
        characters, so texts are cut there.  Each distinct chunk is encoded once,
        and Arrow deals its ids out to the places where it stands.
        """
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        places = words.flatten().dictionary_encode()
        known = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts, codes = words.offsets.to_numpy()[:-1], places.indices.to_numpy().copy()
        heads = [known[code] for code in codes[firsts].tolist()]  # no space stands before these
        chunks = [*(f" {word}" for word in known), *heads]
        values = [ids for start in range(0, len(chunks), WORDS_AT_ONCE)
                  for ids in self._encode_many(chunks[start:start + WORDS_AT_ONCE])]
        # Blanks in a row belong together; between them words are empty or end with a blank.
        blank = np.array([not word or word[-1].isspace() for word in known], bool)
        odd = np.unique(np.searchsorted(firsts, np.flatnonzero(blank[codes]), "right") - 1).tolist()
        codes[firsts] = np.arange(len(known), len(chunks))
        dealt = pa.array(values, pa.binary()).take(pa.array(codes))
        packed = pc.binary_join(pa.ListArray.from_arrays(words.offsets, dealt), b"").to_pylist()
        if odd:
            ids_of = dict(zip(chunks, values))
            cut = {i: _CUT.split(texts[i]) for i in odd}
            rare = list({chunk for parts in cut.values() for chunk in parts if chunk not in ids_of})
            ids_of.update(zip(rare, self._encode_many(rare)))
            for i, parts in cut.items():
                packed[i] = b"".join(map(ids_of.__getitem__, parts))
        return [ids + self.end for ids in packed]

    def point(self, packed: bytes) -> np.ndarray:
        """Integer coordinates of a document: the mean of its tokens' random directions."""
        ids, total = np.frombuffer(packed, self.type), np.zeros(DIMENSIONS)
        for i in range(0, len(ids), 65_536):
            total += self.directions[ids[i:i + 65_536]].sum(0)
        unit = np.tanh(4 * total / len(ids)) / 2 + 0.5
        return np.minimum(unit * 2**BITS, 2**BITS - 1).astype("i8")


@cache
def _tokens(path: str) -> _Tokens:
    return _Tokens(path)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: id, start (the document's tokens before the piece), ids (packed
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place in
    the sequence).  Each document ends with token 1; a null text is empty and
    consists of that token alone.  Every row is packed once, also when ids are
    null or repeat.

    Tokenized documents are written once to the shared work folder, since both
    the range totals and the packing read them; a lost executor's tasks reread
    them from there.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer)
        for batch in batches:
            for start, stop in part_bounds(batch["text"], PART_BYTES):
                part = batch.slice(start, stop - start)
                packed = tokens.encode([text or "" for text in part["text"].to_pylist()])
                points = np.array([tokens.point(p) for p in packed]).reshape(-1, DIMENSIONS)
                sizes = np.array([len(p) for p in packed], "i8") // tokens.type.itemsize
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(hilbert_keys(points)), pa.array(sizes), pa.array(packed, pa.binary())],
                    ["id", "curve", "tokens", "packed"])

    folder = new_work_dir(spark, "tokenized")
    encoded = (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
        .mapInArrow(tokenize, f"id {id_type}, curve long, tokens long, packed binary")
        .select("id", "tokens", "packed", (F.shiftleft("curve", TIE_BITS) + F.shiftrightunsigned(
            F.xxhash64("id", "packed"), 64 - TIE_BITS)).alias("key")))
    with batch_bytes(spark, PART_BYTES):
        encoded.write.option("compression", "zstd").parquet(folder)
    tokenized = spark.read.parquet(folder)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PARTITION * partitions
    cuts = tokenized.agg(F.percentile_approx(
        "key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], "i8"))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), "right").astype("i4"))

    ranged = tokenized.withColumn("range", range_of("key"))
    order = Window.partitionBy().orderBy("range")
    firsts = (ranged.groupBy("range").agg(F.sum("tokens").alias("total"))
              .select("range", (F.sum("total").over(order) - F.col("total")).alias("first")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = None, 0
        for batch in batches:
            for begin, end in part_bounds(batch["packed"]):
                part, picked, columns = batch.slice(begin, end - begin), [], [[], [], [], [], []]
                for row, (name, first, tokens, packed) in enumerate(zip(*(
                        part[c].to_pylist() for c in ("range", "first", "tokens", "packed")))):
                    if name != current:
                        current, position = name, first
                    ids = np.frombuffer(packed, f"<u{len(packed) // tokens}").astype("<u4")
                    start = 0
                    while start < len(ids):
                        piece = ids[start:start + length - position % length]
                        picked.append(row)
                        for column, value in zip(columns, (start, piece.tobytes(), len(ids),
                                                           position // length, position % length)):
                            column.append(value)
                        start, position = start + len(piece), position + len(piece)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(picked, "i8")),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), *[pa.int64()] * 3)))],
                    ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return (ranged.join(F.broadcast(firsts), "range").repartition(partitions, "range")
            .sortWithinPartitions("range", "key", "id", "packed")
            .select("range", "first", "id", "tokens", "packed")
            .mapInArrow(cut, f"id {id_type}, start long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
