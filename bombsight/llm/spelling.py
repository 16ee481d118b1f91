"""Group words with their spelling variants, looking for neighbours with Bloom filters.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Instead of comparing words, every word's possible deletions and replacements are generated and
probed against blocked Bloom filters of the vocabulary, one or more for each word length, which
are broadcast a bounded number of bytes at a time.  An insertion is the deletion of the longer
word.  Only probes that hit are shuffled: a join with the vocabulary finds the word behind a hit
and removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence
from bombsight.llm.text_batches import mix
from bombsight.session import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that occurs this many times as often.
VARIANT_FACTOR = 10
#: One in so many pairs of a document and a word loses a letter, so that known variants exist.
TYPO_RATE = 31
#: Everything but A-Z, a-z and U+00C0 to U+00FF; a negated set would be matched ten times as slowly.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
#: What a letter may be replaced by: the lower-case ASCII letters and U+00C0 to U+00FF, all one byte in Latin-1.
ALPHABET = np.frombuffer((ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))).encode("latin-1"), np.uint8)

#: Longer words share the filters of this length.
LONGEST_SHARD = 32
#: A length with more words gets several filters.
FILTER_WORDS = 1_000_000
WORDS_PER_BLOCK = 2  # of 64 bits
#: Blocks broadcast at a time, 64 MB; a larger vocabulary takes several passes.
PASS_BLOCKS = 8_000_000
PROBES_AT_ONCE = 1 << 19
#: Words whose edits one task generates, a few seconds of work.
TASK_WORDS = 50_000

_RNG = np.random.Generator(np.random.PCG64(20240613))
_LETTERS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """The ``word``s of all texts that are long and frequent enough, with their number ``n``.

    A word is a run of Latin letters with A-Z in lower case.  Where the checksum of document id
    and word is divisible by ``TYPO_RATE``, all its occurrences there lack one letter.
    """
    texts = docs.select(
        F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("id"),
        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), SEPARATORS).alias("runs"),
    )
    # the fences keep the optimizer from repeating the work of a column wherever it is used
    runs = fence(texts, "letter_runs").select("id", F.explode("runs").alias("run")).where(F.char_length("run") >= LEAST_LETTERS)
    lowered = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    runs = fence(runs.select("id", lowered.alias("run")), "lowered_runs").withColumn("sum", F.crc32(F.concat("id", "run")))
    at = (F.col("sum") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    words = fence(runs, "summed_runs").select(F.when(F.col("sum") % TYPO_RATE == 0, shorter).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def _by_length(words: pa.Array) -> Iterator[np.ndarray]:
    """The letters of the words as one matrix for each length."""
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in encoded], np.int64)
    for length in np.unique(lengths):
        yield np.frombuffer(b"".join(encoded[i] for i in np.flatnonzero(lengths == length)), np.uint8).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    table = np.full(length + 1, _BASE, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Sums of the hashed letters before each place, so that one edit changes a term or shifts a tail."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(_LETTERS[letters] * _powers(letters.shape[1])[:-1], axis=1, out=sums[:, 1:])
    return sums


@dataclass
class Shards:
    """How the Bloom filters share the vocabulary: per length the number of the first filter, and per filter its blocks."""

    words: int
    first: np.ndarray
    blocks: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> Shards:
        filters = -(-counts // FILTER_WORDS)
        each = counts // np.maximum(filters, 1) // WORDS_PER_BLOCK + 1
        return cls(int(counts.sum()), np.concatenate([[0], np.cumsum(filters)]), np.repeat(each, filters))

    def of(self, length: int, keys: np.ndarray) -> np.ndarray:
        """The filter of each key among words of one length, -1 where this length has none."""
        length = min(length, LONGEST_SHARD)
        own = int(self.first[length + 1] - self.first[length])
        if not own:
            return np.full(len(keys), -1)
        return self.first[length] + (keys % np.uint64(own)).astype(np.int64)

    def passes(self) -> Iterator[tuple[int, int]]:
        """Ranges of filters that are small enough to broadcast together."""
        start = 0
        while start < len(self.blocks):
            end = max(start + 1, int(np.searchsorted(np.cumsum(self.blocks[start:]), PASS_BLOCKS, side="right")) + start)
            yield start, end
            start = end


def _blocks_and_bits(keys: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each key and the four bits that stand for it there."""
    bits = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return ((keys >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64), bits


def add_keys(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` with the hash ``key`` of the word."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(word) for word in batch["word"].to_pylist()], np.int64)
            keys = np.zeros(len(lengths), np.uint64)
            for letters in _by_length(batch["word"]):
                keys[lengths == letters.shape[1]] = mix(_sums(letters)[:, -1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    return words.select("word", "n").mapInArrow(add, "word string, n bigint, key bigint")


def _edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All words that one deletion, or one replacement by a later letter, makes of words of one length.

    Yields the length of the new words and, for each, the number of the old word, the place of the
    edit, the new letter (0 for a deletion) and the key.  Of equal letters in a row only the first
    is deleted.
    """
    (count, length), sums, powers = letters.shape, _sums(letters), _powers(letters.shape[1])
    cells = PROBES_AT_ONCE // len(ALPHABET)
    for start in range(0, count * length, cells):
        owner, at = np.divmod(np.arange(start, min(start + cells, count * length)), length)
        whole, old = sums[owner, -1], letters[owner, at]
        once = np.flatnonzero((at == 0) | (old != letters[owner, at - 1]))
        tail = (whole[once] - sums[owner[once], at[once] + 1]) * _BASE_INVERSE
        yield length - 1, owner[once], at[once], np.zeros(len(once), np.uint8), mix(sums[owner[once], at[once]] + tail)
        cell, new = np.nonzero(old[:, None] < ALPHABET)
        changed = (_LETTERS[ALPHABET[new]] - _LETTERS[old[cell]]) * powers[at[cell]]
        yield length, owner[cell], at[cell], ALPHABET[new], mix(whole[cell] + changed)


def _probe(letters: np.ndarray, shards: Shards, known: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The edits of some words of one length that the filters ``known`` may hold."""
    sources = mix(_sums(letters)[:, -1]).view(np.int64)
    for length, owner, at, letter, keys in _edits(letters):
        own = shards.of(length, keys)
        for shard in np.unique(own):
            if shard not in known:
                continue
            mine = np.flatnonzero(own == shard)
            block, bits = _blocks_and_bits(keys[mine], len(known[shard]))
            hit = mine[known[shard][block] & bits == bits]
            new = [chr(code) if code else "" for code in letter[hit]]
            columns = [sources[owner[hit]], keys[hit].view(np.int64), at[hit].astype(np.int32), new]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:3]] + [pa.array(new, pa.string())], names=["source", "key", "at", "letter"])


def word_filters(vocabulary: DataFrame) -> tuple[Shards, DataFrame]:
    """Bloom filters of the vocabulary, ``blocks`` of each ``shard``; every one is made in a task of its own."""
    length = F.least(F.char_length("word"), F.lit(LONGEST_SHARD))
    counts = np.zeros(LONGEST_SHARD + 1, np.int64)
    for row in vocabulary.groupBy(length.alias("length")).count().collect():
        counts[row["length"]] = row["count"]
    shards = Shards.for_counts(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths = batch["key"].to_numpy().view(np.uint64), batch["length"].to_numpy()
            own = np.zeros(len(keys), np.int64)
            for one in np.unique(lengths):
                own[lengths == one] = shards.of(int(one), keys[lengths == one])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(own)], names=["key", "shard"])

    def build(words: pa.Table) -> pa.Table:
        shard = words["shard"][0].as_py()
        blocks = np.zeros(int(shards.blocks[shard]), np.uint64)
        np.bitwise_or.at(blocks, *_blocks_and_bits(words["key"].to_numpy().view(np.uint64), len(blocks)))
        return pa.table({"shard": pa.array([shard], pa.int64()), "blocks": pa.array([blocks.tobytes()], pa.binary())})

    placed = vocabulary.select("key", length.alias("length")).mapInArrow(place, "key bigint, shard bigint")
    return shards, placed.groupBy("shard").applyInArrow(build, "shard bigint, blocks binary")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """word, n, near, near_n for every two words that are one edit apart, each way round.

    ``vocabulary`` is a stored table of unique words with ``n`` and ``key``.
    """
    shards, filters = word_filters(vocabulary)
    filters, context, hits = stored(filters, "word-filters"), vocabulary.sparkSession.sparkContext, None
    words = vocabulary.select("word").repartition(shards.words // TASK_WORDS + 1)
    for start, end in shards.passes():
        chosen = filters.where(F.col("shard").between(start, end - 1)).collect()
        loaded = context.broadcast({row["shard"]: bytes(row["blocks"]) for row in chosen})

        def probe(batches: Iterator[pa.RecordBatch], loaded=loaded) -> Iterator[pa.RecordBatch]:
            known = {shard: np.frombuffer(blocks, np.uint64) for shard, blocks in loaded.value.items()}
            for batch in batches:
                for letters in _by_length(batch["word"]):
                    yield from _probe(letters, shards, known)

        found = words.mapInArrow(probe, "source bigint, key bigint, at int, letter string")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))  # no words
    targets = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    sources = vocabulary.select(F.col("key").alias("source"), "word", "n")
    edited = F.concat(F.substring("word", F.lit(1), F.col("at")), "letter", F.substring("word", F.col("at") + 2, F.char_length("word")))
    pairs = hits.join(targets, "key").join(sources, "source").where(edited == F.col("near"))
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    A form occurs ten times as often as its word, so chains are short and have no loops; each
    round doubles the steps that every word has gone.
    """
    forms = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        gone = stored(forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        forms = gone.select("word", "root")
        if gone.where("further is not null").isEmpty():
            return forms


def group_spellings(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for the frequent long words of all texts.

    ``n_near`` counts the words one edit away.  The form of a word is the most frequent of them,
    the first in code-point order among equals, if it occurs at least ``VARIANT_FACTOR`` times as
    often.  ``root`` follows the forms to the last; it is the word itself where there is none.
    Null and empty texts have no words, a null id counts as '', rows that repeat count again, and
    other columns than doc_id and text are ignored.
    """
    vocabulary = stored(add_keys(count_words(docs)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_variant = -F.col("best.minus_n") >= VARIANT_FACTOR * F.col("n")
    placed = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_variant, F.col("best.form")).alias("form"), F.when(is_variant, -F.col("best.minus_n")).alias("form_n"),
    ), "word-forms")
    roots = last_forms(placed.where("form is not null"))
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
