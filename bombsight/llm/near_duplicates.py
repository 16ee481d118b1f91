"""Near-duplicate documents by compressed minima of their word shingles.

Documents are linked when their sets of five-word shingles overlap by a given share.

1. One pass hashes each text to a HyperMinHash sketch: for each of 150 hash functions the
   smallest value, stored in a byte as its number of leading zeros (two bits) and the six
   bits after them.  Documents with equal sets become one class.
2. Bands of registers bring classes together that may be alike: 25 of six at a similarity
   of 0.85, 30 of five at 0.80.  The chance that no band agrees is below one in 100,000.
3. Within a band's bucket the sketches estimate the similarity, corrected for registers
   that agree by chance.  First only the links of a maximum spanning forest are confirmed on
   the full sets, which joins a group of copies with as many tests as it has members.
4. Estimated links also join documents into neighbourhoods, and any two documents above the
   threshold lie in the same one.  Where a neighbourhood still has several groups, the full
   sets of its documents meet in blocks, and only links that join two groups come out.
5. Groups are connected components of the confirmed links.

Large buckets are split into blocks, so no group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.functions.components import connected_components
from bombsight.llm.text_batches import Runs, Texts, mix, slices, windows, with_text_columns

SHINGLE_WORDS = 5
REGISTERS = 150
#: Registers that a band may take, and the largest chance that a pair at the threshold shares no band.
BAND_SIZES, MOST_MISSED = (6, 5, 3, 2, 1), 1e-5
ZERO_BITS, MANTISSA_BITS = 2, 6
#: Share of registers of two unlike sets of similar size that agree by chance.
CHANCE = 0.18 / 2**MANTISSA_BITS
#: Estimates this many standard errors below the threshold are still tested on the full sets.
MARGIN = 4.5
#: Most documents, and about the most characters, that a block takes of one side.
BLOCK, BLOCK_CHARS = 1_000, 1 << 24
FILTER_WORDS = 1 << 17

_RNG = np.random.Generator(np.random.PCG64(4242))
_XORS = _RNG.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RNG.integers(0, 1 << 63, max(BAND_SIZES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> Runs:
    """The distinct five-word shingles of each text, lower-cased; a shorter text is one shingle."""
    shingles = windows(texts.words(lower=True), SHINGLE_WORDS, whole_short=True)
    owners = shingles.owners()
    order = np.lexsort((shingles.hashes, owners))
    hashes = shingles.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    bounds = np.searchsorted(owners[new], np.arange(len(texts) + 1))
    return Runs(hashes[new], bounds, shingles.starts[:0], shingles.ends[:0])


def sketch(sets: Runs) -> np.ndarray:
    """The registers of each set, one byte each; zeros for an empty set."""
    filled = np.flatnonzero(np.diff(sets.bounds))
    registers = np.zeros((len(sets.bounds) - 1, REGISTERS), np.uint8)
    if not filled.size:
        return registers
    starts = sets.bounds[filled]
    for k in range(REGISTERS):
        least = np.minimum.reduceat((sets.hashes ^ _XORS[k]) * _FACTORS[k], starts)
        zeros = (64 - np.frexp(least.astype(np.float64))[1].clip(1, 64)).astype(np.uint64)
        after = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
        registers[filled, k] = (zeros % np.uint64(1 << ZERO_BITS)) << np.uint64(MANTISSA_BITS) | after
    return registers


def estimates(row: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one sketch to others, without the registers that agree by chance."""
    return ((others == row).mean(1) - CHANCE) / (1 - CHANCE)


def _describe(texts: Texts) -> list:
    """Set size, two checksums of the set and the sketch of each text."""
    sets = shingle_sets(texts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.hashes, dtype=np.uint64)])
    other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes), dtype=np.uint64)])
    keys = [(s[sets.bounds[1:]] - s[sets.bounds[:-1]]).view(np.int64) for s in (sums, other)]
    return [np.diff(sets.bounds), *keys, [r.tobytes() for r in sketch(sets)]]


_FIELDS = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_sum", T.LongType()),
    T.StructField("set_check", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
]
_SET = ["n_shingles", "set_sum", "set_check"]


def band_size(percent: int) -> int:
    """The most registers per band with which pairs at the threshold are still found."""
    fits = [size for size in BAND_SIZES if (1 - (percent / 100) ** size) ** (REGISTERS // size) <= MOST_MISSED]
    return max(fits, default=1)


def _band_keys(size: int):
    """A bucket for each band of ``size`` registers of (class_id, sketch)."""
    bands = REGISTERS // size

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, bands, size)
            keys = mix((rows.astype(np.uint64) * _BAND_FACTORS[:size]).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            ids = np.repeat(batch.column(0).to_numpy(), bands)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["bucket", "class_id"])

    return deal


def _blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list]:
    """Runs of rows with equal first ``keys`` columns in a sorted stream, as lists of column parts."""
    held: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns[:keys]:
            change |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            part = [c[lo:hi] for c in columns]
            if held and any(h[0] != p[0] for h, p in zip(held[-1][:keys], part)):
                yield [np.concatenate(c) for c in zip(*held)] if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _pairs(found: Iterator[np.ndarray], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Arrays of id pairs as record batches a, b with the smaller id first."""
    held: list[np.ndarray] = []
    for last, pairs in _with_last(found):
        held.append(pairs)
        if last or sum(map(len, held)) >= rows:
            both = np.sort(np.concatenate(held), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], names=["a", "b"])
            held = []


def _with_last(found: Iterator[np.ndarray]) -> Iterator[tuple[bool, np.ndarray]]:
    for pairs in found:
        yield False, pairs
    yield True, np.zeros((0, 2), np.int64)


def _registers(sketches: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)


def _forest(ids: np.ndarray, rows: np.ndarray, cut: float) -> np.ndarray:
    """The maximum spanning forest over pairs estimated at ``cut`` or more."""
    n, now = len(ids), 0
    best, towards, outside = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    pairs = []
    for _ in range(n - 1):
        outside[now] = False
        rest = np.flatnonzero(outside)
        alike = estimates(rows[now], rows[rest])
        closer = alike > best[rest]
        best[rest[closer]], towards[rest[closer]] = alike[closer], now
        now = rest[np.argmax(best[rest])]
        if best[now] >= cut:
            pairs.append((ids[now], ids[towards[now]]))
    return np.array(pairs, np.int64).reshape(-1, 2)


def _likely(cut: float):
    """Per block of (bucket, block, class_id, sketch), the pairs of its spanning forest."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pairs(_forest(ids, _registers(own), cut) for _, _, ids, own in _blocks(batches, 2) if len(ids) > 1)

    return link


def _across(alike: Callable[[np.ndarray], Callable[[int, np.ndarray], np.ndarray]]):
    """Per block of (bucket, block, class_id, group, side, content), links that join its groups.

    Rows of side 0 are compared with those of side 1, rows of side 2 with each other.
    ``alike`` takes the contents of a block and gives a test of one row against others.
    Groups that a link has joined count as one, so there are fewer links than groups.
    """

    def search(ids: np.ndarray, groups: np.ndarray, sides: np.ndarray, contents: np.ndarray) -> np.ndarray:
        labels, test, found = np.unique(groups, return_inverse=True)[1], alike(contents), []
        for i in np.flatnonzero(sides != 1):
            others = (sides > 0) & (labels != labels[i])
            if sides[i] == 2:
                others[:i] = False
            rest = np.flatnonzero(others)
            for j in rest[test(i, rest)] if rest.size else ():
                if labels[j] != labels[i]:
                    found.append((ids[i], ids[j]))
                    labels[labels == labels[j]] = labels[i]
        return np.array(found, np.int64).reshape(-1, 2)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pairs(search(*rows) for _, _, *rows in _blocks(batches, 2) if (rows[1] != rows[1][0]).any())

    return link


def _close_sketches(cut: float):
    def alike(sketches: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        rows = _registers(sketches)
        return lambda i, rest: estimates(rows[i], rows[rest]) >= cut

    return alike


def _close_sets(percent: int):
    """Whether full sets share at least ``percent`` in a hundred of their union."""

    def alike(packed: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(p) // 8 for p in packed])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)[1]
        own = np.zeros(len(codes), bool)

        def test(i: int, rest: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
            close = 100 * small >= percent * large
            if close.any():
                own[codes[edges[i] : edges[i + 1]]] = True
                common = np.add.reduceat(own[codes], edges[:-1], dtype=np.int64)[rest]
                own[codes[edges[i] : edges[i + 1]]] = False
                close &= 100 * common >= percent * (small + large - common)
            return close

        return test

    return alike


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` in a hundred of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                one, two = ([s for part in slices(batch.column(k)) for s in _split(shingle_sets(part))] for k in (2, 3))
                keep = []
                for x, y in zip(one, two):
                    both = np.intersect1d(x, y, assume_unique=True).size
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    first = texts.select(F.col("class_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("class_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _split(sets: Runs) -> list[np.ndarray]:
    return [sets.hashes[a:b] for a, b in zip(sets.bounds, sets.bounds[1:])]


def find_near_duplicates(docs: DataFrame, folder: str, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept.

    ``percent`` is the least share of common shingles in a hundred of two texts' union.
    Null and empty texts and texts of white space have no shingles and are linked with
    nothing.  Repeated rows all come back.  A row without doc_id cannot be named by others:
    it is linked with nothing, keeps a null component_id and is kept.  Other columns are left
    out.  Intermediate tables go to ``folder``, a new shared one.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(with_text_columns(docs, _describe, _FIELDS).drop("text"), "sets")
    named = described.where("doc_id is not null and n_shingles > 0")
    classes = stored(
        named.groupBy(*_SET).agg(F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch")), "classes"
    )
    cut = percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5

    # buckets of two or more classes, in blocks that all hold the bucket's smallest class
    sketches = classes.select("class_id", "sketch")
    bands = sketches.mapInArrow(_band_keys(band_size(percent)), "bucket long, class_id long")
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("members"), F.min("class_id").alias("head")).where("members > 1")
    members = stored(bands.join(sizes, "bucket"), "members")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.when(F.col("class_id") == F.col("head"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("class_id"), blocks).cast("int"))
    )
    dealt = members.withColumn("block", F.explode(block)).join(sketches, "class_id")
    likely = _in_blocks(dealt, "class_id", "sketch").mapInArrow(_likely(cut), "a long, b long").distinct()
    likely = stored(likely, "likely")

    # the texts of all classes that a test can need, read once
    ends = likely.select(F.col("a").alias("class_id")).union(likely.select("b"))
    needed = ends.union(members.where(F.col("members") > BLOCK).select("class_id")).distinct()
    texts = _maybe_in(docs, needed).join(needed, F.col("doc_id") == F.col("class_id")).select("class_id", "text")
    texts = stored(texts.dropDuplicates(["class_id", "text"]), "texts")
    links = stored(_confirm(likely, texts, percent), "links")
    groups = connected_components(links, f"{folder}/groups")

    # neighbourhoods: what the estimates join, in large buckets also from block to block
    def grouped(rows: DataFrame, name: str) -> DataFrame:
        placed = rows.join(groups, F.col("class_id") == F.col("node"), "left")
        return stored(placed.select(*rows.columns, F.coalesce("component", "class_id").alias("group")), name)

    wide = members.where(F.col("members") > BLOCK).select("bucket", "class_id", F.lit(REGISTERS).alias("chars"))
    apart = _split_buckets(grouped(wide, "wide")).join(sketches, "class_id")
    near = _in_blocks(apart, "class_id", "group", "side", "sketch").mapInArrow(_across(_close_sketches(cut)), "a long, b long")
    around = connected_components(likely.union(near), f"{folder}/around").select(
        F.col("component").alias("bucket"), F.col("node").alias("class_id")
    )

    # full sets of neighbourhoods with several groups
    lengths = texts.groupBy("class_id").agg(F.sum(F.length("text")).alias("chars"))
    rest = stored(_split_buckets(grouped(around.join(lengths, "class_id"), "around-placed")), "rest")
    sets = texts.join(rest.select("class_id").distinct(), "class_id", "left_semi").select("class_id", "text").mapInArrow(
        _pack_sets, "class_id long, shingles binary"
    )
    full = _in_blocks(rest.join(sets, "class_id"), "class_id", "group", "side", "shingles")
    found = stored(full.mapInArrow(_across(_close_sets(percent)), "a long, b long").distinct(), "more-links")
    if not found.isEmpty():
        groups = connected_components(links.union(found), f"{folder}/all-groups")

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        *_SET, F.coalesce("component", "class_id").alias("component_id")
    )
    # documents without shingles match no class; their ids spread them over the partitions
    alone = F.col("n_shingles") == 0
    keyed = described.select("doc_id", "n_shingles", F.when(alone, F.xxhash64("doc_id")).otherwise(F.col("set_sum")).alias("set_sum"), "set_check")
    joined = keyed.join(named, _SET, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _maybe_in(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose id is not needed, before their texts are shuffled.

    A bitmap of hashed ids is broadcast, as at most FILTER_WORDS rows of 64 bits.  With far
    more ids than bits it lets everything pass, which costs time but no result.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))

    bit = place("class_id")
    bits = needed.groupBy((bit / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(class_id), {64 * FILTER_WORDS}) % 64 as int))")).alias("bits")
    )
    marked = docs.withColumn("place", place("doc_id")).join(F.broadcast(bits), (F.col("place") / 64).cast("int") == F.col("word"))
    return marked.where(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1).select(*docs.columns)


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text that has one, as 64-bit hashes in one binary value."""
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            sets = shingle_sets(part)
            packed = pa.array([s.tobytes() for s in _split(sets)], pa.binary())
            rows = pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), packed], names=["class_id", "shingles"])
            yield rows.filter(pa.array(np.diff(sets.bounds) > 0))
            at += len(part)


def _in_blocks(dealt: DataFrame, *columns: str) -> DataFrame:
    """The rows of each (bucket, block) together, in one task."""
    return dealt.select("bucket", "block", *columns).repartition("bucket", "block").sortWithinPartitions("bucket", "block")


def _split_buckets(placed: DataFrame) -> DataFrame:
    """Buckets with several groups, as blocks in which rows of side 0 meet those of side 1.

    A small bucket is one block whose rows all meet (side 2).  In a large one, the members
    of its head's group only have to meet the others: both are cut into slots, and there is a
    block for each pair of an own and another slot and for each pair of other slots.  So a
    large group of copies goes out once for every slot outside of it.  A slot takes about
    BLOCK rows or BLOCK_CHARS characters, whichever is less.
    """
    room = F.lit(1 / BLOCK) + F.col("chars") / BLOCK_CHARS
    heads = placed.groupBy("bucket").agg(F.min_by("group", "class_id").alias("main"))
    marked = placed.join(heads, "bucket").withColumns({"inside": F.col("group") == F.col("main"), "room": room})
    sizes = marked.groupBy("bucket").agg(
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("room"))), F.lit(0.0)).alias("own"),
        F.sum(F.when(~F.col("inside"), F.col("room"))).alias("rest"),
    ).where("rest > 0")
    slots = marked.join(sizes, "bucket").selectExpr("*", "int(ceil(own)) as m", "int(ceil(rest)) as u").withColumn(
        "slot", F.pmod(F.xxhash64("class_id"), F.when(F.col("inside"), F.col("m")).otherwise(F.col("u"))).cast("int")
    )
    places = F.expr("""
        case when own + rest <= 1 then array(struct(0 as block, 2 as side))
             when inside then transform(sequence(0, u - 1), j -> struct(slot * u + j as block, 1 as side))
             else concat(
                 transform(sequence(0, m - 1), i -> struct(i * u + slot as block, 0 as side)),
                 transform(sequence(slot, u - 1), j -> struct(-1 - slot * u - j as block, 0 as side)),
                 transform(sequence(0, slot), i -> struct(-1 - i * u - slot as block, 1 as side)))
        end""")
    return slots.withColumn("place", F.explode(places)).select("bucket", "place.*", "class_id", "group")
