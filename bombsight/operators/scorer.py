"""Rule-based polarity with a full entry list: boosters, negators, phrases, emphasis.

The lexicon scorer in ``enrich`` weighs single words.  Here every entry has a kind
(``word``, ``booster``, ``negator``) and may hold several words; capitals, exclamation
marks and a contrasting "but" count as well.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence
from bombsight.functions.wordlists import COMPOUND_ALPHA, with_word_values, word_set

# Published constants of the rule set: emphasis by capitals, fading of boosters with their
# distance, weights around "but", and the effect of exclamation and question marks.
CAPITALS = 0.733
FADING = [1.0, 0.95, 0.9]
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NEVER_SO = 1.25
SURROUNDING_MARKS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _units(text: Column, phrases: list[str]) -> Column:
    """Words and listed phrases in text order, without marks around them; emoticons stay."""
    listed = "|".join(re.escape(p) for p in sorted(phrases, key=len, reverse=True))
    pattern = (rf"(?iu)(?<!\S)(?:{listed})(?![\p{{L}}\p{{N}}])|\S+") if phrases else r"\S+"
    found = F.regexp_extract_all(F.translate(text, "’", "'"), F.lit(pattern), 0)

    def clean(unit: Column) -> Column:
        bare = F.regexp_replace(unit, SURROUNDING_MARKS, "")
        return F.when(F.length(bare) > 0, bare).otherwise(unit)

    return F.transform(found, clean)


def _emphasis(text: Column) -> Column:
    exclamations = F.least(F.regexp_count(text, F.lit("!")), F.lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
    questions = F.regexp_count(text, F.lit(r"\?"))
    return exclamations + F.when(questions > 3, MANY_QUESTIONS).when(questions > 1, questions * PER_QUESTION).otherwise(0.0)


def rule_polarity(reviews: DataFrame, entries: DataFrame, review_col: str = "review") -> DataFrame:
    """Add ``compound`` in [-1, 1]; a text without entries scores 0, a null text null.

    ``entries`` has ``term``, ``kind`` and ``value``; a term should stand in it once.
    """
    text = F.col(review_col)
    phrases = word_set(entries.where(F.col("term").contains(" ")), "term")
    staged = reviews.withColumn("_units", _units(text, phrases)).withColumn("_low", F.transform("_units", F.lower))
    table = entries.groupBy(F.col("term").alias("word")).agg(F.max(F.struct("kind", "value")).alias("value"))
    staged = with_word_values(staged, "_low", table, "_known")

    def describe(unit: Column) -> Column:
        entry = F.try_element_at("_known", F.lower(unit))
        return F.struct(
            F.lower(unit).alias("low"), entry["kind"].alias("kind"), entry["value"].alias("value"),
            ((F.upper(unit) == unit) & (F.lower(unit) != unit)).alias("capitals"),
        )

    staged = staged.withColumn("_units", F.transform("_units", describe))
    n_capitals = F.size(F.filter("_units", lambda u: u["capitals"]))
    staged = staged.withColumn("_shouts", (n_capitals > 0) & (n_capitals < F.size("_units")))
    staged = fence(staged.withColumn("_but", F.array_position("_low", "but")), "scored_units")
    units = F.col("_units")

    def stressed(unit: Column) -> Column:
        return F.when(F.col("_shouts") & unit["capitals"], F.lit(CAPITALS)).otherwise(0.0)

    def negation(i: Column, back: int) -> Column:
        near = [F.get(units, i - k)["low"] for k in range(1, back)]
        at = F.get(units, i - back)
        never_so = F.lit(False)
        for word in near:
            never_so = never_so | F.coalesce(word.isin("so", "this"), F.lit(False))
        factor = F.when((at["low"] == "never") & never_so, F.lit(NEVER_SO))
        if near:
            factor = factor.when((at["low"] == "without") & (near[-1] == "doubt"), F.lit(1.0))
        return factor.when(at["kind"] == "negator", at["value"]).otherwise(1.0)

    def contribution(unit: Column, i: Column) -> Column:
        sign = F.signum(unit["value"])
        score = unit["value"] + sign * stressed(unit)
        for back, fading in enumerate(FADING, 1):
            before = F.get(units, i - back)
            boost = F.when(before["kind"] == "booster", sign * (before["value"] + stressed(before)) * fading).otherwise(0.0)
            score = (score + boost) * negation(i, back)
        place = F.when(F.col("_but") == 0, 1.0).when(i + 1 < F.col("_but"), BEFORE_BUT).otherwise(AFTER_BUT)
        return F.when(unit["kind"] == "word", score * place).otherwise(0.0)

    total = F.aggregate(F.transform(units, contribution), F.lit(0.0), lambda a, b: a + b)
    scored = staged.withColumn("_total", total)
    total = F.col("_total") + F.signum("_total") * _emphasis(text)
    compound = F.round(total / F.sqrt(total * total + COMPOUND_ALPHA), 4)
    return scored.withColumn("compound", compound).drop("_units", "_low", "_known", "_shouts", "_but", "_total")
