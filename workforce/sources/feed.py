"""Typing landed feed lines into staging rows.

Each feed line carries the 35 staging fields as CSV text.  An integer field
fits when, without surrounding spaces, it is an optional sign and digits in
the 32-bit range; a text field fits when its character count is within its
declared length; a null always fits.  Lines whose fields all fit become
staging rows (integers parsed, text kept exactly); the others go to a
quarantine that names the failing columns.

All of this is per-row column expressions, so it runs in one scan with no
shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.numbers import int_text_fits, text_fits
from workforce.schema import INTEGER_COLUMNS, LABEL_LENGTHS, STAGING_COLUMNS, STAGING_NAMES

LINE_KEY = ["source_file", "line_no"]


def field_fits(c: str) -> Column:
    return int_text_fits(c) if c in INTEGER_COLUMNS else text_fits(c, LABEL_LENGTHS[c])


def failing_columns() -> Column:
    """Names of the fields that do not fit, in staging order (empty when all fit).

    Lines that fit everywhere, nearly all of them, stop at the combined test;
    the list is assembled as a ``concat`` of one-element arrays, which stays
    in generated code.
    """
    empty = F.array().cast("array<string>")
    fits = [(c, field_fits(c)) for c in STAGING_NAMES]
    all_fit = fits[0][1]
    for _, ok in fits[1:]:
        all_fit = all_fit & ok
    names = F.concat(*[F.when(ok, empty).otherwise(F.array(F.lit(c))) for c, ok in fits])
    return F.when(all_fit, empty).otherwise(names)


def typed_columns() -> list[Column]:
    """The staging columns parsed from text (valid only for lines that fit)."""
    cols = []
    for name, dtype in STAGING_COLUMNS:
        if name in INTEGER_COLUMNS:
            cols.append(F.trim(F.col(name)).try_cast(dtype).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return cols


def with_failures(feed: DataFrame) -> DataFrame:
    return feed.withColumn("failing_columns", failing_columns())


def staged_lines(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose fields all fit, typed: ``source_file``, ``line_no``, any ``keep``
    columns, then the 35 staging columns."""
    return (checked.where(F.size("failing_columns") == 0)
            .select(*LINE_KEY, *keep, *typed_columns()))


def quarantined_lines(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with at least one field that does not fit, with the failing column names."""
    return (checked.where(F.size("failing_columns") > 0)
            .select(*LINE_KEY, *keep, "failing_columns"))


def stage_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed staging rows and quarantined lines (repeats kept)."""
    checked = with_failures(feed)
    return staged_lines(checked), quarantined_lines(checked)
