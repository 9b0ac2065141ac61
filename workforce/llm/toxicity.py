"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols: insults and threats with their
strength, targets, negations, words of reported speech and clause ends.  Four
small transducers rewrite these symbols, each for one construction: a negation
in front, reported speech, a target in front and a target behind.  They are
composed into one machine that reads a clause once and writes what is said in
it: a plain insult, one aimed at somebody, a denied one, a reported one, or a
threat against somebody.  A document's score is a logistic function of the
strengths found per kind of clause, so a denied or quoted insult weighs what the
labels say it should, not what the word alone would.

The lexicon (words and word beginnings) and the weights are learned from
labelled texts; half of them teach the lexicon, the other half the weights.  An
insult is a word typical of toxic texts.  A threat is a word that is typical of
them only where a target follows it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.batches import text_parts

LABELLED_PER_CLASS = 6_000  # labelled texts used per class, those with the smallest hashes
LEXICON_SIZE = 4_000
MIN_TOXIC_TEXTS = 4
REMEMBERED = 150_000  # words whose symbols a worker keeps at hand
STEM_CHARS = (4, 5, 6)

# Function words of English, German, French and Spanish, by their part in a clause.
CUES = {
    "T": "you your yours he she they them him her du dich dir ihr euch sie er tu toi vous te il elle "
         "ils tú ti usted ustedes él ella ellos",
    "N": "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca ni",
    "R": "said says wrote claimed called quoted sagte sagt schrieb nannte dit disait écrit appelé dijo "
         "dice escribió llamó",
}
CLAUSE_END = re.compile(r"[.!?;:|]$")
THREATS = "abcdefghi"  # the symbols of threats, by strength; insults are the digits 1 to 9
DENIED_WORDS, AIMED_WORDS = 3, 5  # how far a negation and a target reach
_CHARGED_CLAUSE = re.compile(r"[^E]*[1-9a-i][^E]*")
# What a clause can say.
FINDINGS = ("reported", "denied", "aimed", "insult", "threat")


class Symbol(NamedTuple):
    kind: str
    strength: int = 0


@dataclass(frozen=True)
class Transducer:
    """``step`` maps a state and a symbol to the next state and the symbols written."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, tuple[Symbol, ...]]]

    def then(self, second: Transducer) -> Transducer:
        """The composition: ``second`` reads what this one writes."""
        def step(states: tuple, symbol: Symbol) -> tuple[tuple, tuple[Symbol, ...]]:
            mine, between = self.step(states[0], symbol)
            its, written = states[1], ()
            for part in between:
                its, more = second.step(its, part)
                written += more
            return (mine, its), written

        return Transducer((self.start, second.start), step)


def _deny(reach: int, symbol: Symbol) -> tuple[int, tuple[Symbol, ...]]:
    """Insults and threats soon after a negation are denied."""
    if symbol.kind == "negation":
        return DENIED_WORDS, (symbol,)
    if reach and symbol.kind in ("insult", "menace"):
        symbol = Symbol("denied", symbol.strength)
    return max(0, reach - 1), (symbol,)


def _report(quoting: bool, symbol: Symbol) -> tuple[bool, tuple[Symbol, ...]]:
    """Whatever follows a word of reported speech is somebody else's."""
    if quoting and symbol.strength:
        symbol = Symbol("reported", symbol.strength)
    return quoting or symbol.kind == "report", (symbol,)


def _aim_behind(reach: int, symbol: Symbol) -> tuple[int, tuple[Symbol, ...]]:
    """An insult soon after a target is aimed at it."""
    if symbol.kind == "target":
        return AIMED_WORDS, (symbol,)
    if reach and symbol.kind == "insult":
        symbol = Symbol("aimed", symbol.strength)
    return max(0, reach - 1), (symbol,)


def _aim_ahead(state: tuple[Symbol | None, int], symbol: Symbol) -> tuple[tuple, tuple[Symbol, ...]]:
    """An insult or threat is held back until a target follows, or is too far away to be meant."""
    held, reach = state
    if symbol.kind in ("insult", "menace"):
        return (symbol, AIMED_WORDS), (held,) if held else ()
    if held and symbol.kind == "target":
        said = "aimed" if held.kind == "insult" else "threat"
        return (None, 0), (Symbol(said, held.strength), symbol)
    if held and (reach == 1 or symbol.kind == "end"):
        return (None, 0), (held, symbol)
    return (held, max(0, reach - 1)), (symbol,)


ALPHABET = {".": Symbol("word"), "T": Symbol("target"), "N": Symbol("negation"), "R": Symbol("report"),
            "E": Symbol("end"), **{str(n): Symbol("insult", n) for n in range(1, 10)},
            **{c: Symbol("menace", n) for n, c in enumerate(THREATS, 1)}}


class _Arcs(dict):
    """One state's arcs, from a character to the next state's arcs and the findings written."""

    def __init__(self, machine: Machine, state: Hashable):
        super().__init__()
        self.machine, self.state = machine, state

    def __missing__(self, character: str) -> tuple[_Arcs, tuple[Symbol, ...]]:
        state, written = self.machine.transducer.step(self.state, ALPHABET[character])
        value = self[character] = self.machine.arcs(state), tuple(s for s in written if s.kind in FINDINGS)
        return value


class Machine:
    """A transducer whose states and arcs are worked out when they are first needed."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.states = transducer, {}

    def arcs(self, state: Hashable) -> _Arcs:
        if state not in self.states:
            self.states[state] = _Arcs(self, state)
        return self.states[state]

    def read(self, clause: str) -> list[Symbol]:
        """What is said in a clause."""
        arcs, found = self.arcs(self.transducer.start), []
        for character in clause + "E":
            arcs, written = arcs[character]
            if written:
                found += written
        return found


CLAUSE_GRAMMAR = Machine(Transducer(0, _deny).then(Transducer(False, _report))
                         .then(Transducer(0, _aim_behind)).then(Transducer((None, 0), _aim_ahead)))


def _clean(word: str) -> str:
    return word.strip(".,;:!?\"'()[]«»“”„…*|-").lower()


def _entries(word: str) -> list[str]:
    """Lexicon entries that a cleaned word can match: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEM_CHARS if len(word) > n)]


def _uses(words: list[str]) -> Iterator[tuple[str, bool]]:
    """Every cleaned word, and once more as aimed if a target follows it within its clause."""
    target = 0  # how many more words, going backwards, the target reaches
    for word in reversed(words):
        core = _clean(word)
        if CLAUSE_END.search(word):
            target = 0
        if core:
            yield core, False
            if target and core not in _CUE_OF:
                yield core, True
        target = AIMED_WORDS if _CUE_OF.get(core) == "T" else max(0, target - 1)


@dataclass
class ToxicityGrammar:
    """The learned insults and threats (entry to strength 1-9) and clause weights."""

    insults: dict[str, int]
    threats: dict[str, int] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(FINDINGS) + 2))

    def symbols(self, memo: dict[str, str], text: str) -> str:
        """The text as clause symbols; ``memo`` keeps what words turned into."""
        words = text.split()
        for word in {w for w in words if w not in memo}:
            memo[word] = self._symbol(word)
        return "".join(map(memo.__getitem__, words))

    def _symbol(self, word: str) -> str:
        core = _clean(word)
        insult, threat = (max((known.get(entry, 0) for entry in _entries(core)), default=0)
                          for known in (self.insults, self.threats))
        symbol = _CUE_OF.get(core) or (str(insult) if insult else THREATS[threat - 1] if threat else ".")
        return symbol + "E" * bool(CLAUSE_END.search(word))

    def measure(self, symbols: str) -> list[float]:
        """Per kind of clause the strength found, damped; then the strongest clause; then 1."""
        found, strongest = dict.fromkeys(FINDINGS, 0.0), 0
        for clause in _CHARGED_CLAUSE.findall(symbols):
            said = max(CLAUSE_GRAMMAR.read(clause), key=lambda s: s.strength, default=None)
            if said:
                found[said.kind] += said.strength
                strongest = max(strongest, said.strength)
        return [*(math.log1p(v) for v in found.values()), strongest / 9, 1.0]

    def measure_texts(self, texts: Iterable[str | None]) -> np.ndarray:
        memo: dict[str, str] = {}
        rows = []
        for text in texts:
            if len(memo) > REMEMBERED:
                memo.clear()
            rows.append(self.measure(self.symbols(memo, text or "")))
        return np.array(rows).reshape(-1, len(self.weights))


_CUE_OF = {word: symbol for symbol, words in CUES.items() for word in words.split()}


def learn_grammar(labelled: DataFrame) -> ToxicityGrammar:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1); other labels and null texts are left out.

    Without usable rows the grammar knows no insults and scores every text 0.5.
    """
    usable = (labelled.where("toxic IN (0, 1) AND text IS NOT NULL")
              .select("text", "toxic", F.xxhash64("text").alias("hash")).persist())

    def count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(
                    {(e, aimed) for w, aimed in _uses(text.split()) for e in _entries(w)})
            entries = [*toxic, *(e for e in clean if e not in toxic)]
            yield pd.DataFrame({"entry": [e for e, _ in entries], "aimed": [a for _, a in entries],
                                "toxic": [toxic[e] for e in entries], "clean": [clean[e] for e in entries]})

    teaching = usable.where("hash % 2 = 0")
    counts = (teaching.mapInPandas(count_entries, "entry string, aimed boolean, toxic long, clean long")
              .groupBy("entry", "aimed").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= MIN_TOXIC_TEXTS))
    sizes = teaching.agg(F.count_if(F.col("toxic") == 1).alias("t"),
                         F.count_if(F.col("toxic") == 0).alias("c")).first()
    odds = F.log(((F.col("toxic") + 0.1) / (sizes.t + 1)) / ((F.col("clean") + 0.1) / (sizes.c + 1)))
    typical = counts.select("entry", "aimed", odds.alias("odds"), "toxic").where("odds > 2.5")

    best = Window.partitionBy("aimed").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "entry")
    insults, threats = {}, {}
    for row in typical.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEXICON_SIZE).collect():
        (threats if row.aimed else insults)[row.entry] = min(9, max(1, round(2 * row.odds - 4)))
    grammar = ToxicityGrammar(insults, {e: n for e, n in threats.items() if e not in insults})

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series(list(grammar.measure_texts(texts)))

    rows = usable.where("hash % 2 != 0").select("toxic", measures("text").alias("x")).collect()
    usable.unpersist()
    if rows:
        grammar.weights = _logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows]))
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> list[float]:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
    return w.tolist()


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of at most ``LABELLED_PER_CLASS`` documents per class."""
    picked = None
    for value in (0, 1):
        part = (labels.where(F.col("toxic") == value).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_PER_CLASS))
        picked = part if picked is None else picked.unionAll(part)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score_documents(docs: DataFrame, grammar: ToxicityGrammar, text: str = "text") -> DataFrame:
    """Rows of ``row`` (all input columns) and ``score`` in 0..1; a null text counts as empty."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        measured = grammar.measure_texts(chain.from_iterable(text_parts(texts)))
        return pa.array(1 / (1 + np.exp(-np.clip(measured @ grammar.weights, -30, 30))), pa.float64())

    return docs.select(F.struct("*").alias("row"), scored(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("score"))
