"""Text column expressions: tokenizers, white space handling, cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters: the analysed terms and the language vote.
LETTER_RUN = r"\p{L}+"
# Word tokens of the sentiment scorer: letters and digits joined by ' or -.
SCORE_TOKEN = r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*"
# Leading or trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (Python's ``str.strip``)."""
    return F.regexp_replace(col_(c), EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def letter_tokens(c: Column | str) -> Column:
    """Lower-cased maximal letter runs in text order; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_(c), F.lit(""))), F.lit(LETTER_RUN), 0)


def score_tokens(c: Column | str) -> Column:
    """Lower-cased word tokens used by the sentiment scorer."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_(c), F.lit(""))), F.lit(SCORE_TOKEN), 0)


def clean_text(c: Column | str) -> Column:
    """Replace every carriage return with one space; null becomes ''."""
    return F.replace(F.coalesce(col_(c), F.lit("")), F.lit("\r"), F.lit(" "))


def space_split(c: Column | str) -> Column:
    """Split on the single space U+0020 only, keeping empty tokens."""
    return F.split(F.coalesce(col_(c), F.lit("")), " ", -1)
