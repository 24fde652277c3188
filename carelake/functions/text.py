"""Text normalisation rules for codes, names and identifiers.

All rules are built-in Spark expressions, so they stay inside whole-stage code
generation.  ``trim`` removes only the space character: a leading tab is kept,
which is how a tab-padded facility code stays distinguishable downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (not tabs)."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """Code rule for facility, status and similar: strip spaces, upper-case."""
    return F.upper(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Strip spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest (``walk-in care`` gives ``Walk-in Care``)."""
    return F.initcap(F.trim(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Name key for identity matching: white space collapsed and stripped, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def digits_only(c: Column | str) -> Column:
    """Keep only the digits 0-9 of a value (an SSN with or without dashes)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
