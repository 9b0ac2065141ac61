"""How far the sources of each language diverge in their use of words.

Every language gets a vocabulary of its own: all terms that stand in at least
``MIN_DOCS`` of its documents, without an upper limit.  ``CountVectorizer`` finds
it and turns documents into sparse count vectors; a term carries its language
as a tag, so one fit serves all languages.  Vectors are added up per source, and
two sources are compared by the sparse sums alone: terms that neither uses all
contribute the same.

``CountVectorizer`` keeps its vocabulary in the memory of Spark's driver.  Terms
are therefore dealt into slices by hash, as many as the number of distinct terms
asks for, and each slice is fitted on its own part of every document.  A term lies
in one slice only, so the counts stay exact and a fit never holds more than about
``SLICE_TERMS`` terms.

A kept term is one row that lists the sources using it, so comparing them doesn't
group or join the terms again.  Sources go by number, and every task gets the list
of their sizes; it is short, since the result has a row for each pair of them.

All arithmetic is on whole numbers.  A term's share p in a source is
``1 + floor(10^9 (count + 1) / (N + V))`` with N kept occurrences and V kept terms,
and a share p diverges from a share q by ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.batches import part_bounds, text_parts
from workforce.operators.keys import assign_sequential_keys
from workforce.session import new_work_dir

MIN_DOCS = 3
TOP_TERMS = 200
SLICE_TERMS = 1_000_000
UNLIMITED = 2**31 - 1
PAIR_BLOCK = 2_000_000  # term-wise pairs of sources compared at once

# Letters A-Z become small; every other byte of ASCII becomes a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
SAMPLED = 64  # one term in so many is counted to estimate their number


def _divergence(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def _share(count: str, size: str) -> str:
    """1 + floor(10^9 (count + 1) / size), divided in two steps so that whole numbers of 64 bits hold it."""
    scaled = f"({count} + 1) * 100000L"
    return f"1 + {scaled} div ({size}) * 10000L + {scaled} % ({size}) * 10000L div ({size})"


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """:func:`_share` for arrays."""
    whole, left = np.divmod((counts + 1) * 100_000, sizes)
    return 1 + whole * 10_000 + left * 10_000 // sizes


def estimate_terms(docs: DataFrame) -> int:
    """About how many distinct terms all texts hold, from the terms in a fixed share of the hash space."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_parts(batch.column(0)):
                codes = map(crc32, set("\n".join(texts).encode().translate(TERM_BYTES).split()))
                yield pa.RecordBatch.from_arrays([pa.array([c for c in codes if c % SAMPLED == 0], pa.int64())], ["code"])

    return SAMPLED * docs.select("text").mapInArrow(sample, "code long").distinct().count()


def tagged_terms(docs: DataFrame, slices: int) -> DataFrame:
    """(slice, number, terms): the terms of each document per slice, tagged with the language.

    ``docs`` has lang, text and the source's number.
    """
    def deal(lang: str, numbers: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        _, offsets, letters = texts.buffers()
        spaced = pa.py_buffer((letters.to_pybytes() if letters else b"").translate(TERM_BYTES))
        words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, spaced))
        rows, found = pc.list_parent_indices(words), words.flatten()
        filled = pc.greater(pc.binary_length(found), 0)  # blanks at the ends of a text leave empty words
        rows, found = rows.filter(filled).to_numpy(), found.filter(filled).dictionary_encode()
        known, codes = found.dictionary, found.indices.to_numpy()
        slice_of = np.array([crc32(word) % slices for word in known.cast(pa.binary()).to_pylist()], "i8")
        places = rows * slices + slice_of[codes]
        order = np.argsort(places, kind="stable")
        places = places[order]
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        terms = pc.binary_join_element_wise(lang, known, "\0").take(pa.array(codes[order]))
        return pa.RecordBatch.from_arrays(
            [pa.array((places[firsts] % slices).astype("i4")), numbers.take(pa.array(places[firsts] // slices)),
             pa.ListArray.from_arrays(pa.array(np.append(firsts, len(places)).astype("i4")), terms)],
            ["slice", "number", "terms"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in part_bounds(batch["text"]):
                part = batch.slice(start, stop - start)
                langs = part["lang"].dictionary_encode()
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    rows = pa.array(np.flatnonzero(langs.indices.to_numpy() == code))
                    yield deal(lang, part["number"].take(rows), part["text"].take(rows).cast(pa.string()))

    return docs.select("lang", "number", "text").mapInArrow(split, "slice int, number long, terms array<string>")


def number_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, number) for every source of every language."""
    return assign_sequential_keys(docs.select("lang", "source").distinct(), ["lang", "source"], "number").checkpoint()


def term_uses(docs: DataFrame, sources: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, total, uses) for every kept term, written to the shared work folder.

    ``uses`` holds the number of each source that uses the term, and how often it
    does.  ``docs`` has lang, source and text without nulls.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "divergence")
    slices = 1 + estimate_terms(docs) // SLICE_TERMS
    (tagged_terms(docs.join(F.broadcast(sources), ["lang", "source"]), slices)
     .write.partitionBy("slice").parquet(f"{folder}/terms"))
    schema = "lang string, term string, total long, uses array<struct<number: long, n: long>>"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/uses")
    tagged = spark.read.schema("number long, terms array<string>, slice int").parquet(f"{folder}/terms")
    for number in range(slices):
        part = tagged.where(F.col("slice") == number)
        if part.isEmpty():
            continue
        vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=UNLIMITED)
        model = vectorizer.fit(part)
        # The saved model is a table of its vocabulary, which would take far more memory as Python strings.
        model.save(f"{folder}/model-{number}")
        names = (spark.read.parquet(f"{folder}/model-{number}/data")
                 .select(F.posexplode("vocabulary").alias("place", "entry"))
                 .withColumn("term", F.substring_index("entry", "\0", -1))
                 .select("place", "term", F.expr("left(entry, char_length(entry) - char_length(term) - 1)").alias("lang")))
        if names.isEmpty():
            continue
        sums = (model.transform(part).select("number", F.unwrap_udt("vector").alias("v"))
                .select("number", F.explode(F.arrays_zip("v.indices", "v.values")).alias("entry"))
                .groupBy("number", F.col("entry.indices").alias("place"))
                .agg(F.sum("entry.values").cast("long").alias("n")))
        uses = sums.groupBy("place").agg(F.sum("n").alias("total"), F.collect_list(F.struct("number", "n")).alias("uses"))
        (uses.join(names, "place").select("lang", "term", "total", "uses")
         .write.mode("append").parquet(f"{folder}/uses"))
    return spark.read.schema(schema).parquet(f"{folder}/uses")


def source_term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, n) for every kept term that a source uses.

    ``docs`` has lang, source and text without nulls.
    """
    sources = number_sources(docs)
    return (term_uses(docs, sources, min_docs).select("term", F.inline("uses"))
            .join(F.broadcast(sources), "number").select("lang", "source", "term", "n"))


def _pairs_within_terms(batches: Iterator[pa.RecordBatch], sizes: np.ndarray,
                        rests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For two sources of a language, what the terms that both use add beyond the terms one of them uses.

    ``sizes`` and ``rests`` hold, by a source's number, what its counts are divided
    by and the share of a term that it doesn't use.
    """
    for batch in batches:
        lengths = np.diff(batch["uses"].offsets.to_numpy())
        uses, firsts = batch["uses"].flatten(), np.concatenate([[0], np.cumsum(lengths)])
        number, n = (uses.field(name).to_numpy(zero_copy_only=False) for name in ("number", "n"))
        p, rest = _shares(n, sizes[number]), rests[number]
        blocks = np.cumsum(lengths.astype("i8") ** 2) // PAIR_BLOCK
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(lengths)]):
            entry = np.arange(firsts[start], firsts[stop])
            size = np.repeat(lengths[start:stop], lengths[start:stop])  # partners of each entry, itself included
            left = np.repeat(entry, size)
            right = (np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size)
                     + np.repeat(np.repeat(firsts[start:stop], lengths[start:stop]), size))
            value = sum(sign * ((a - b) * (a - b) // b) for sign, a, b in (
                (1, p[left], p[right]), (-1, p[left], rest[right]), (-1, rest[left], p[right]),
                (1, rest[left], rest[right])))
            known, local = np.unique(number[entry], return_inverse=True)
            pairs, place = np.unique(local[left - entry[0]] * len(known) + local[right - entry[0]], return_inverse=True)
            totals = np.zeros(len(pairs), "i8")
            np.add.at(totals, place, value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[pairs // len(known)]), pa.array(known[pairs % len(known)]), pa.array(totals)],
                ["a", "b", "value"])


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
                  lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares a source with each other source of the language: value
    is the divergence summed over all kept terms.  Part ``term`` lists at most
    ``top_terms`` terms that the source uses more than the language as a whole,
    with their divergence.  Ranks start at 1 with the highest value; equal values
    follow the item's bytes.

    Null languages, sources and texts are empty strings.  A source without terms,
    or in a language that keeps none, is still compared.  Repeated rows count as
    documents of their own; no rows give no result, and further columns are ignored.
    """
    clean = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                          for name, c in (("lang", lang), ("source", source), ("text", text))])
    sources = number_sources(clean)
    kept = term_uses(clean, sources, min_docs)
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("whole"))
    each = kept.select("term", "total", F.inline("uses"))
    groups = (sources.join(each.groupBy("number").agg(F.sum("n").alias("size")), "number", "left")
              .join(languages, "lang", "left").na.fill(0, ["size", "terms", "whole"])
              # The share of a term that the source doesn't use.
              .withColumn("rest", F.expr(f"IF(terms = 0, 1, {_share('0', 'size + greatest(terms, 1)')})")).checkpoint())
    shares = (each.join(F.broadcast(groups), "number")
              .select("lang", "source", "term", "number", "rest", F.expr(_share("n", "size + terms")).alias("p"),
                      F.expr(_share("total", "whole + terms")).alias("q")))

    by_number = groups.select("number", (F.col("size") + F.col("terms")).alias("size"), "rest").orderBy("number").toArrow()
    sizes, rests = (np.concatenate([[0], by_number[name].to_numpy()]) for name in ("size", "rest"))
    both = (kept.where(F.size("uses") > 1).select("uses")
            .mapInArrow(lambda batches: _pairs_within_terms(batches, sizes, rests), "a long, b long, value long")
            .groupBy("a", "b").agg(F.sum("value").alias("both")))
    left, right = groups.alias("l"), groups.alias("r")
    pairs = left.join(right, F.expr("l.lang = r.lang AND l.source != r.source")).select(
        "l.lang", "l.source", F.col("r.source").alias("item"), F.col("l.number").alias("a"), F.col("r.number").alias("b"),
        F.col("l.rest").alias("p"), F.col("r.rest").alias("q"), "l.terms")
    # A source's terms by their share: few distinct values, however large the vocabulary.
    spread = shares.groupBy("lang", "number", "rest", "p").agg(F.count("*").alias("n")).checkpoint()
    alone = []
    for own, value, none in (("a", _divergence("s.p", "g.rest"), _divergence("s.rest", "g.rest")),
                             ("b", _divergence("g.rest", "s.p"), _divergence("g.rest", "s.rest"))):
        other = "b" if own == "a" else "a"
        alone.append(spread.alias("s").join(groups.alias("g"), F.expr("s.lang = g.lang AND s.number != g.number"))
                     .groupBy(F.col("s.number").alias(own), F.col("g.number").alias(other))
                     .agg(F.expr(f"sum(s.n * ({value} - {none}))").alias(f"only_{own}")))
    summed = pairs.join(alone[0], ["a", "b"], "left").join(alone[1], ["a", "b"], "left").join(both, ["a", "b"], "left")
    value = F.expr(f"terms * ({_divergence('p', 'q')}) + coalesce(only_a, 0) + coalesce(only_b, 0) + coalesce(both, 0)")
    compared = summed.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    marked = (shares.where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      F.expr(_divergence("p", "q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (compared.withColumn("rank", F.row_number().over(order))
            .unionAll(marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
