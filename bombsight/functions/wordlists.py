"""Small word tables turned into literals, behind a size check.

Marker words, stop words and lexicons are dimension tables that do not grow
with the data.  Jobs embed them as literal sets and maps so that the row-wise
work stays narrow (no shuffle, no join).  A table above the bound stays
distributed: ``with_word_values`` joins it to the distinct words of the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = TypeVar("Value")

DEFAULT_MAX_ROWS = 50_000

# Negation words of the sentiment scorer; tokens ending in n't also negate.
NEGATORS = ["not", "no", "never", "nor", "neither", "without", "cannot"]
# Factor applied to a weight after a negation.
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score s / sqrt(s*s + alpha).
COMPOUND_ALPHA = 15.0


class TableTooLarge(ValueError):
    """A word table exceeds the bound for literal embedding."""


def collect_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> list:
    """Collect a dimension table, refusing more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TableTooLarge(f"table has more than {max_rows} rows; join it instead")
    return rows


def small_or_none(read: Callable[..., Value], *table) -> Value | None:
    """``read(*table)``, or None when the table is too large to be a literal."""
    try:
        return read(*table)
    except TableTooLarge:
        return None


def with_word_values(texts: DataFrame, tokens: str, table: DataFrame, out: str) -> DataFrame:
    """Add the map ``out`` from the tokens of each row to their values in a large word table.

    ``table`` has unique words in ``word`` and their ``value``.  Texts with equal tokens are
    looked up once.  Batch tables only: a stream cannot be joined with its own groups.
    """
    keyed = texts.withColumn("_text_key", F.sha2(F.concat_ws(" ", tokens), 256))
    words = keyed.select("_text_key", F.explode(tokens).alias("word")).distinct()
    found = words.join(table.select("word", "value"), "word").groupBy("_text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias(out)
    )
    return keyed.join(found, "_text_key", "left").drop("_text_key")


def word_set(df: DataFrame, column: str, max_rows: int = DEFAULT_MAX_ROWS) -> list[str]:
    """Distinct non-null values of one string column, sorted."""
    rows = collect_small(df.select(column).where(df[column].isNotNull()).distinct(), max_rows)
    return sorted(r[0] for r in rows)


def grouped_words(df: DataFrame, key: str, word: str, max_rows: int = DEFAULT_MAX_ROWS) -> dict[str, list[str]]:
    """``{key: sorted distinct words}`` of a two-column word table."""
    rows = collect_small(df.select(key, word).where(df[key].isNotNull() & df[word].isNotNull()).distinct(), max_rows)
    out: dict[str, set[str]] = {}
    for k, w in rows:
        out.setdefault(k, set()).add(w)
    return {k: sorted(v) for k, v in sorted(out.items())}


def weight_map(df: DataFrame, key: str = "term", value: str = "valence", max_rows: int = DEFAULT_MAX_ROWS) -> dict[str, float]:
    """``{term: weight}`` of a lexicon table whose terms are unique."""
    rows = collect_small(df.select(key, value), max_rows)
    return {r[0]: float(r[1]) for r in rows if r[0] is not None and r[1] is not None}
