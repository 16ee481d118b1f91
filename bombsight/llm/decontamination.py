"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of ten consecutive words.  A document holds a window only
if it holds every shingle of it, so one shingle is enough to look for: the one that is rarest
over all documents.  These prefixes are joined to the shingles of the documents; a match whose
window would begin before the text or end after it is left out, and the rest is compared word
by word.  All steps are built-in column functions, and a document's words never leave the task
that split them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence
from bombsight.session import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Rows broadcast at a time, about 200 bytes each; a larger benchmark takes several passes.
BLOCK_ROWS = 500_000
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SEPARATORS), "")


def shingle_key(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from the place ``at``, counted from 0, in any case."""
    return F.xxhash64(*[F.lower(F.get(words, at + k)) for k in range(size)])


def shingle_places(docs: DataFrame, size: int) -> DataFrame:
    """One row per word of every document with the key of the shingle that begins there.

    A last row per document has the empty word and, as its place, the number of words.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.array_append(words_of("text"), "").alias("words"))
    # without the fence the optimizer splits every text once more to drop those without words
    placed = fence(texts, "split_texts").select("*", F.posexplode("words").alias("at", "word"))
    return placed.withColumn("key", shingle_key("words", F.col("at"), size))


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of all items: window, n_words, size of its shingles, and item_ids as strings."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = words.select("item_id", "words", length.alias("n_words"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    window = lower_ascii(F.array_join(F.slice("words", F.col("start"), F.col("n_words")), " "))
    return starts.groupBy(window.alias("window"), "n_words", F.least("n_words", F.lit(SHINGLE_WORDS)).alias("size")).agg(
        F.collect_set(F.coalesce("item_id", F.lit(""))).alias("item_ids")
    )


def _blocks(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` in parts by ``key`` that are small enough to broadcast."""
    parts = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    for part in range(parts):
        yield F.broadcast(rows.where(F.pmod("key", F.lit(parts)) == part) if parts > 1 else rows)


def rarest_shingles(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Each window with the ``key`` and ``offset`` of its rarest shingle; windows that cannot occur are left out."""
    split = windows.select("*", F.split("window", " ").alias("words"))
    offsets = split.select("*", F.explode(F.sequence(F.lit(0), F.col("n_words") - size)).alias("offset"))
    shingles = stored(offsets.select("window", "n_words", "item_ids", "offset", shingle_key("words", F.col("offset"), size).alias("key")), "shingles")
    counts = None
    for block in _blocks(shingles.select("key").distinct()):
        part = shingle_places(docs, size).join(block, "key").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    rarest = shingles.join(counts, "key", "left").groupBy("window").agg(
        F.min(F.struct("n", "offset", "key", "n_words", "item_ids")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent")
    )
    return rarest.where("absent = 0").select("window", "rarest.*")


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids for every row of ``docs``.

    ``n_hit`` counts the words that lie in an occurrence of a window of any item, and ``item_ids``
    holds these items as sorted strings.  Only A-Z and a-z are equal in comparisons.  An item of
    fewer than ten words is one window; one without words occurs nowhere, and an item without an
    id counts as ''.  A null or empty text has no words.  Rows that repeat stay.  ``docs`` needs
    doc_id and text, ``items`` item_id and text; other columns are ignored.
    """
    windows = stored(item_windows(items), "windows")
    sizes = sorted((r["size"] for r in windows.select("size").distinct().collect()), reverse=True) or [SHINGLE_WORDS]
    found = None
    for size in sizes:
        prefixes = stored(rarest_shingles(docs, windows.where(F.col("size") == size), size), "prefixes")
        for block in _blocks(prefixes):
            part = _occurrences(shingle_places(docs, size).join(block, "key", "left"))
            found = part if found is None else found.unionByName(part.where("span is not null"))
    ended = F.col("span").isNull()
    per_text = found.groupBy("doc_id", "text_key").agg(
        F.count_if(ended).alias("copies"), F.max(F.when(ended, F.col("at"))).alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("item_ids").alias("item_ids"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], done["end"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["n"].cast("bigint"),
    )
    return per_text.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), covered.alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def _occurrences(matched: DataFrame) -> DataFrame:
    """The span of every window that really occurs, and the end row of every document with a null span."""
    first = F.col("at") - F.col("offset")
    end = first + F.col("n_words")
    inside = (first >= 0) & (end < F.size("words"))  # the last element is the end mark
    text = F.when(inside, lower_ascii(F.array_join(F.slice("words", first + 1, F.col("n_words")), " ")))
    span = F.when(text == F.col("window"), F.struct(first.alias("first"), end.alias("end")))
    last = F.col("at") == F.size("words") - 1
    checked = matched.where(last | (text == F.col("window")))
    return checked.select("doc_id", "text_key", "at", span.alias("span"), F.when(~last, F.col("item_ids")).alias("item_ids"))
