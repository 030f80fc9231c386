"""Parsing of residue measures that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a plain decimal number with an optional exponent, e.g. "0.76", "-3", ".5", "1.294e+01"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# the texts that mean "no value" in the residue CSV
MISSING_TEXTS = ("", "NA")


def trimmed(text: Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_decimal(text: Column) -> Column:
    return trimmed(text).rlike(DECIMAL_PATTERN)


def is_missing(text: Column) -> Column:
    """Null, empty or ``NA`` after trimming."""
    return text.isNull() | trimmed(text).isin(*MISSING_TEXTS)


def parse_measure(text: Column) -> Column:
    """Trimmed text read as a decimal number; anything else becomes null."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
