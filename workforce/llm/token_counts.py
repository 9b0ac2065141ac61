"""Token counts from a tokenizer compiled to a deterministic transducer.

The merge rules of a byte-pair tokenizer are compiled, state by state as texts
need them, into a transducer over bytes.  Each transition carries the change in
the number of emitted tokens, so counting a word is a walk that adds numbers,
and no token is ever built.  Transitions lie in sorted arrays, and all distinct
words of a batch take each step of their walks together.

Why that is exact: the last token of every prefix's encoding is the only token
that ends there and stands unmerged next to the token before it.  A state keeps
those last tokens for the part of the word that a longer token could still
cover, so two prefixes with the same open part and tokens share a state.

Blanks bring the transducer back to its start.  A long text is therefore cut
into pieces whose state maps are constant after their first blank: each piece
is summarised by its open head, the tokens between, and its open tail, and the
summaries are combined in pairs (a prefix scan), in any grouping.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts

PIECE_CHARS = 65_536
PART_BYTES = 4_000_000  # text in which equal words are counted once
KNOWN_STATES = 400_000  # compiled states that a worker holds; beyond, it starts afresh
LONG_WORD = 64  # symbols; longer words walk alone
SYMBOL_BITS = 22  # a code point, and whether the word ends with it
WORD_END = 1 << 21

# Chunks of these characters need no normalizing but lower case, and the second pattern finds their pre-tokens.
_PLAIN = "^[!-~\nÀ-ÖØ-öø-ÿ]*$"
_PRE_TOKENS = re.compile("\0|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\0\na-zß-öø-ÿ0-9]+").findall


class CountingTransducer:
    """Counts the tokens of pre-tokens, given as the tokenizer's byte symbols."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        from tokenizers.models import BPE

        self.vocab, self.word_end = vocab, word_end
        self.open = {token[:n] for token in vocab for n in range(1, len(token))}
        self.inside = BPE(vocab, merges)
        self.ending = BPE(vocab, merges, end_of_word_suffix=word_end) if word_end else self.inside
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the start."""
        self.states: dict[tuple, int] = {}
        self.meanings: list[tuple] = []
        self._state(("", (None,), (0,)))
        self._stand_apart: dict[tuple[str, str], bool] = {}
        # Transitions by state and symbol: sorted, and those that came up since.
        self.arcs, self.targets, self.changes = np.array([-1]), np.array([0]), np.array([0])
        self.fresh: dict[int, tuple[int, int]] = {}

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of every word; its last symbol is read together with the end-of-word mark."""
        lengths = np.fromiter(map(len, words), "i8", len(words))
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("i8")
        stops = np.cumsum(lengths)
        symbols[stops - 1] |= WORD_END
        totals = np.zeros(len(words), "i8")
        for i in np.flatnonzero(lengths > LONG_WORD).tolist():
            totals[i] = self._count_alone(symbols[stops[i] - lengths[i]:stops[i]].tolist())
        order = np.argsort(np.where(lengths > LONG_WORD, 0, -lengths), kind="stable")
        firsts, ascending = (stops - lengths)[order], np.sort(lengths[lengths <= LONG_WORD])
        state, found = np.zeros(len(words), "i8"), np.zeros(len(words), "i8")
        for step in range(ascending[-1] if len(ascending) else 0):
            walking = len(ascending) - np.searchsorted(ascending, step, "right")
            target, change = self._follow(state[:walking] << SYMBOL_BITS | symbols[firsts[:walking] + step])
            state[:walking] = target
            found[:walking] += change
        totals[order] += found
        self._sort_in()
        return totals

    def _follow(self, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Target states and changes in tokens of the transitions ``arcs``."""
        places = np.minimum(np.searchsorted(self.arcs, arcs), len(self.arcs) - 1)
        target, change = self.targets[places], self.changes[places]
        new = np.flatnonzero(self.arcs[places] != arcs)
        if len(new):
            distinct, of = np.unique(arcs[new], return_inverse=True)
            compiled = np.array([self.fresh.get(arc) or self._learn(arc) for arc in distinct.tolist()])
            target[new], change[new] = compiled[of].T
        return target, change

    def _count_alone(self, symbols: list[int]) -> int:
        known: dict[int, tuple[int, int]] = {}
        state = total = 0
        for symbol in symbols:
            arc = state << SYMBOL_BITS | symbol
            if arc not in known:
                target, more = self._follow(np.array([arc]))
                known[arc] = int(target[0]), int(more[0])
            state, change = known[arc]
            total += change
        return total

    def _learn(self, arc: int) -> tuple[int, int]:
        """Compile a transition that comes up first."""
        symbol = chr(arc & WORD_END - 1) + self.word_end * bool(arc & WORD_END)
        value = self.fresh[arc] = self._compile(self.meanings[arc >> SYMBOL_BITS], symbol)
        return value

    def _sort_in(self) -> None:
        """Move transitions that came up lately to the sorted ones."""
        if self.fresh:
            arcs = np.concatenate([self.arcs, np.fromiter(self.fresh, "i8", len(self.fresh))])
            values = np.array(list(self.fresh.values()))
            order = np.argsort(arcs, kind="stable")
            self.arcs = arcs[order]
            self.targets = np.concatenate([self.targets, values[:, 0]])[order]
            self.changes = np.concatenate([self.changes, values[:, 1]])[order]
            self.fresh = {}

    def _state(self, meaning: tuple) -> int:
        number = self.states.setdefault(meaning, len(self.states))
        if number == len(self.meanings):
            self.meanings.append(meaning)
        return number

    def _compile(self, meaning: tuple, symbol: str) -> tuple[int, int]:
        """Target state and change in tokens when ``symbol`` follows the state that stands for ``meaning``."""
        tail, last, counts = meaning
        for start in range(len(tail) + 1):
            token = tail[start:] + symbol
            if token in self.vocab and self._apart(last[start], token):
                break
        else:
            raise ValueError(f"no token for {symbol!r}")
        tail, last = tail + symbol, (*last, token)
        counts = (*counts, counts[start] + 1)
        change = counts[-1] - counts[-2]
        cut = next((n for n in range(len(tail)) if tail[n:] in self.open), len(tail))
        return self._state((tail[cut:], last[cut:], tuple(n - counts[-1] for n in counts[cut:]))), change

    def _apart(self, left: str | None, right: str) -> bool:
        """Whether encoding ``left + right`` gives exactly these two tokens."""
        known = self._stand_apart.get((left, right))
        if known is None:
            parts = [token for token in (left, right) if token]
            text = "".join(parts)
            ends = self.word_end and text.endswith(self.word_end)
            merged = self.ending.tokenize(text.removesuffix(self.word_end)) if ends else self.inside.tokenize(text)
            known = self._stand_apart[left, right] = [token.value for token in merged] == parts
        return known


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file's own library would."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.transducer = CountingTransducer(
            model["model"]["vocab"], [tuple(m) for m in model["model"]["merges"]],
            model["model"].get("end_of_word_suffix") or "")
        self.specials = [t["content"] for t in model["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        # The byte symbols of single letters beyond ASCII, as the library spells them.
        self.letters = {ord(c): self.library.pre_tokenizer.pre_tokenize_str(c)[0][0]
                        for c in map(chr, range(128, 256)) if c.isalpha() and c == c.lower()}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        if len(self.transducer.states) > KNOWN_STATES:
            self.transducer.forget()
        pieces = [self._pieces(text) for text in texts]
        inner = iter(self._count_closed([inside for parts in pieces for _, inside, _ in parts]).tolist())
        totals, owners, met = np.zeros(len(texts), "i8"), [], []
        for number, parts in enumerate(pieces):
            parts = [(head, next(inner), tail) for head, _, tail in parts]
            while len(parts) > 1:
                parts = [self._join(met, *parts[i:i + 2]) for i in range(0, len(parts), 2)]
            head, totals[number], tail = parts[0]
            met += [words for words in (head, tail) if words]
            owners += [number] * (len(met) - len(owners))
        np.add.at(totals, np.array(owners, "i8"), self._count_closed(met))
        return totals.tolist()

    @staticmethod
    def _pieces(text: str) -> list[tuple[str, str, str | None]]:
        """(text before the first space, text between, text after the last space or None) of every piece."""
        if len(text) <= PIECE_CHARS:
            return [("", text, "")]
        found = []
        for start in range(0, len(text), PIECE_CHARS):
            piece = text[start:start + PIECE_CHARS]
            first, final = piece.find(" "), piece.rfind(" ")
            found.append((piece, "", None) if first < 0 else (piece[:first], piece[first:final], piece[final:]))
        return found

    @staticmethod
    def _join(met: list[str], left: tuple, right: tuple | None = None) -> tuple:
        """The summary of two neighbours; a word that their meeting completes goes to ``met``."""
        if right is None:
            return left
        if left[2] is None:
            return left[0] + right[0], right[1], right[2]
        if right[2] is None:
            return left[0], left[1], left[2] + right[0]
        met.append(left[2] + right[0])
        return left[0], left[1] + right[1], right[2]

    def _count_closed(self, texts: list[str]) -> np.ndarray:
        """Tokens of texts that no word crosses; each distinct word is counted once."""
        if not texts:
            return np.zeros(0, "i8")
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        places = words.flatten().dictionary_encode()
        counts = self._count_chunks(places.dictionary)[places.indices.to_numpy()]
        return np.add.reduceat(counts, words.offsets.to_numpy()[:-1])

    def _count_chunks(self, chunks: pa.Array) -> np.ndarray:
        """Tokens of texts without spaces."""
        plain = pc.match_substring_regex(chunks, _PLAIN)
        for special in self.specials:
            plain = pc.and_not(plain, pc.match_substring(chunks, special))
        plain = plain.to_numpy(zero_copy_only=False)
        totals = np.zeros(len(chunks), "i8")
        if plain.any():
            found = _PRE_TOKENS("\0".join(chunks.filter(pa.array(plain)).to_pylist()).lower() + "\0")
            pieces = pa.array(found, pa.string()).dictionary_encode()
            words = [word if word.isascii() else word.translate(self.letters) for word in pieces.dictionary.to_pylist()]
            mark = words.index("\0")  # ends every chunk and is no token
            counts = np.insert(self.transducer.count(words[:mark] + words[mark + 1:]), mark, 0)
            codes = pieces.indices.to_numpy()
            ends = np.flatnonzero(codes == mark)
            totals[plain] = np.add.reduceat(counts[codes], np.append(0, ends[:-1] + 1))
        words, owners = [], []
        for i in np.flatnonzero(~plain).tolist():
            chunk = chunks[i].as_py()
            totals[i] = len(self.special.findall(chunk))
            for part in self.special.split(chunk):
                text = self.library.normalizer.normalize_str(part)
                words += [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
            owners += [i] * (len(words) - len(owners))
        np.add.at(totals, np.array(owners, "i8"), self.transducer.count(words))
        return totals


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` in rows of ``row`` (all input columns), ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a byte-pair tokenizer's JSON file, readable on
    every worker.  A null text is empty and has no tokens.  Special tokens count
    as one where their text occurs; none are added.  No rows give no result.
    """
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([n for part in text_parts(texts, PART_BYTES) for n in _counter(tokenizer).count(part)], pa.int64())

    full = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.octet_length(full).cast("long").alias("n_bytes"),
                       counted(full).alias("n_tokens"))
