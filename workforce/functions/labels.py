"""Column expressions that clean and interpret text labels.

Trimming removes the space character (U+0020) only, so a leading tab or a
trailing no-break space survives; this matches how the warehouse load treats
labels.  Spark's one-argument ``trim`` already strips only spaces, which keeps
these expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce.functions._col import as_col


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020), keeping other whitespace."""
    return F.trim(as_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn the empty string into null."""
    trimmed = trim_spaces(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def flag_text(c: Column | str) -> Column:
    """Lower-case form of a Yes/No flag after trimming spaces."""
    return F.lower(trim_spaces(c))


def is_flag_yes(c: Column | str) -> Column:
    """True when the flag reads yes in any case; null input gives null."""
    return flag_text(c) == "yes"


def is_flag_no(c: Column | str) -> Column:
    """True when the flag reads no in any case; null input gives null."""
    return flag_text(c) == "no"


def clean_flag(c: Column | str) -> Column:
    """Trim a flag and map any casing of yes/no to ``Yes``/``No``.

    Other values (``Unknown``, ``Y``, ``Sometimes``) keep their trimmed
    spelling, and null stays null.
    """
    low = flag_text(c)
    return (
        F.when(low == "yes", F.lit("Yes"))
        .when(low == "no", F.lit("No"))
        .otherwise(trim_spaces(c))
    )


def flag_group(c: Column | str) -> Column:
    """Group label for a stored flag: ``Yes``, ``No``, or the stored value unchanged."""
    low = flag_text(c)
    return F.when(low == "yes", F.lit("Yes")).when(low == "no", F.lit("No")).otherwise(as_col(c))


# How the warehouse load cleans each staging label.
LABEL_CLEANERS = {
    "Attrition": clean_flag,
    "BusinessTravel": trim_spaces,
    "Department": trim_spaces,
    "EducationField": blank_to_null,
    "Gender": trim_spaces,
    "JobRole": trim_spaces,
    "MaritalStatus": trim_spaces,
    "OverTime": clean_flag,
}


def cleaned_label(name: str) -> Column:
    """The cleaned value of staging label ``name``, aliased to the same name."""
    return LABEL_CLEANERS[name](name).alias(name)
