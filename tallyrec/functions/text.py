"""Expressions for cleaning and splitting text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that mark a missing amount in a survey answer.
SENTINELS = ("NA", "0")

# An optionally signed ASCII decimal without an exponent: 12, 12. or .5
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"^(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip_commas(text: Column) -> Column:
    """Remove commas, such as thousands separators in amounts and delimiters in report labels."""
    return F.replace(text, F.lit(","), F.lit(""))


def is_stated(text: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """Check that ``text`` is neither null nor a sentinel. Matching is exact, so ``00`` and ``0.0`` pass."""
    return text.isNotNull() & ~text.isin(*sentinels)


def replace_missing_label(
    label: Column, missing: str = "NA", default: str = "Yearly"
) -> Column:
    """Replace the ``missing`` label with ``default``. All other values, including null, are unchanged."""
    return F.when(label == missing, default).otherwise(label)


def is_csv_line(line: Column) -> Column:
    """Check whether every field of ``line`` is either correctly quoted or unquoted."""
    return matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")


def csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. The line must pass ``is_csv_line``."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
