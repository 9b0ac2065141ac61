"""Line-first quality cleaning of documents, in SQL expressions only.

Every line is judged on its own: navigation bars, legal boilerplate, symbol
noise, shouting and long lines without any sentence punctuation fail.  Failing lines are removed, and a document that loses too large a share
of its text is rejected as a whole, as is one that is too short or mostly
repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.3

# A line that contains any of these fails.
NOISE = {
    "navigation bar": r"\|[^|]*\|[^|]*\|",
    "symbols": r"(?:[#*$%&<>]{2,}+[^#*$%&<>]{1,60}+){3}",
    "shouting": r"(?:\p{Lu}{2,}+\P{L}++){5}",
}
# A short line that contains any of these fails.
BOILERPLATE = (r"(?i)all rights reserved|licensed under|released under the|privacy policy"
               r"|terms of (?:use|service)|accept cookies")
BOILERPLATE_CHARS = 200
SENTENCE_MARK = "[.!?…]"
EIGHT_WORDS = r"(?:\S++\s++){7}\S"


def is_faulty_line(line: Column) -> Column:
    """Whether a line breaks any of the line rules."""
    return (line.rlike("|".join(NOISE.values()))
            | ((F.octet_length(line) <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
            | (~line.rlike(SENTENCE_MARK) & line.rlike(EIGHT_WORDS)))


def _words(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks."""
    for blank in "\t\n\v\f\r":  # one plain separator splits faster than a pattern
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: ``row`` (all input columns) and ``quality``.

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words inside three-word windows that occur twice or more),
    clean_text (failing lines removed), base_failed and kept.

    A null text counts as empty: no words, base_failed, not kept.  Repeated
    rows are judged alike, and input columns may have any name.  Windows are
    compared by a 64-bit hash.
    """
    step = docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    step = (step
            .withColumn("words", _words(F.col("text")))
            .withColumn("lines", F.split("text", "\n")))
    step = step.withColumns({
        "n_words": F.size("words").cast("long"),
        "full_lines": F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "clean_text": F.array_join(F.filter("lines", lambda x: ~is_faulty_line(x)), "\n"),
        "windows": F.expr("slice(transform(words, (w, i) -> "
                          "xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))"),
    })
    # Windows sorted by hash stand next to their repeats; texts without repeats skip the sort.
    step = step.withColumn("sorted", F.expr(
        "IF(size(array_distinct(windows)) < size(windows), "
        "sort_array(transform(windows, (h, i) -> struct(h, i))), array())"))
    step = step.withColumn("repeated", F.expr(
        "transform(filter(sorted, (e, k) -> coalesce(e.h = get(sorted, k - 1).h, false) "
        "OR coalesce(e.h = get(sorted, k + 1).h, false)), e -> e.i)"))
    step = step.select(
        "row", "n_words", "clean_text", "text",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("size(array_distinct(flatten(transform(repeated, i -> array(i, i + 1, i + 2)))))")
        .cast("long").alias("n_repeat_words"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    keeps_enough = (F.char_length("clean_text")
                    >= F.char_length("text") * F.lit(1 - MAX_LOST_SHARE))
    quality = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
                       base_failed.alias("base_failed"), (~base_failed & keeps_enough).alias("kept"))
    # Exploding one value keeps later filters above it; pushed below, a filter on the
    # verdict would repeat all the expressions that the verdict rests on.
    return step.select("row", F.explode(F.array(quality)).alias("quality"))


def keep_clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed and all columns kept."""
    kept = judge_documents(docs, text).where("quality.kept")
    return kept.select(*[
        (F.col("quality.clean_text") if name == text else F.col(f"row.`{name}`")).alias(name)
        for name in docs.columns])
