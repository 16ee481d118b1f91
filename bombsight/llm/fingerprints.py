r"""Homomorphic fingerprints of documents, and edits between neighbouring documents.

A text is the multiset of its paragraphs (the parts between ``\n``).  Each paragraph is
hashed to a wide vector and the fingerprint is the sum of the vectors, lane by lane:

* 8 lanes modulo 2**64 from a cryptographic hash of the paragraph's bytes decide equality;
* 256 lanes modulo 2**16 from the hashed three-word windows of the paragraph, each adding
  +1 or -1 to one lane, tell how alike two texts are.

So the order of paragraphs does not matter, and a paragraph is added to or taken from a
fingerprint without the rest of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bombsight.llm.text_batches import Texts, slices, windows

EXACT_LANES, LIKENESS_LANES, WINDOW_WORDS = 8, 256, 3
#: Text in one range of documents, so that a task stays as large however many documents there are.
RANGE_CHARS = 16_000_000


def _vectors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The summed vectors of each text: exact lanes (uint64) and likeness lanes (int16)."""
    lines = texts.lines()
    raw = texts.data.tobytes()
    digests = b"".join(blake2b(raw[a:b], digest_size=64).digest() for a, b in zip(lines.starts.tolist(), lines.ends.tolist()))
    lanes = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES)
    exact = np.add.reduceat(lanes, lines.bounds[:-1], axis=0)
    # every paragraph is hashed as a text of its own, so that no window spans two of them
    edges = np.concatenate([lines.starts, [len(texts.data)]])
    runs = windows(Texts(texts.data, edges).words(), WINDOW_WORDS, whole_short=True)
    owners = np.repeat(lines.owners(), np.diff(runs.bounds))
    lane = owners * LIKENESS_LANES + (runs.hashes & np.uint64(LIKENESS_LANES - 1)).astype(np.int64)
    size = len(texts) * LIKENESS_LANES
    plus = (runs.hashes >> np.uint64(63)).astype(bool)
    sums = np.bincount(lane[plus], minlength=size) - np.bincount(lane[~plus], minlength=size)
    return exact, sums.astype(np.int16).reshape(-1, LIKENESS_LANES)


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [_vectors(part) for part in slices(pa.array(texts, pa.large_string()))]
    if not parts:
        return np.zeros((0, EXACT_LANES), np.uint64), np.zeros((0, LIKENESS_LANES), np.int16)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def to_text(exact: np.ndarray, likeness: np.ndarray) -> list[str]:
    """Fingerprints as base64 strings, one per row of the two arrays."""
    return [
        base64.b64encode(a.astype("<u8").tobytes() + b.astype("<i2").tobytes()).decode() for a, b in zip(exact, likeness)
    ]


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: 8 * EXACT_LANES], "<u8"), np.frombuffer(raw[8 * EXACT_LANES :], "<i2")


def fingerprint(text: str) -> str:
    return to_text(*vectors([text]))[0]


def insert(fingerprint_: str, paragraph: str, times: int = 1) -> str:
    """The fingerprint after a paragraph was added ``times`` times (negative: taken away)."""
    old, new = from_text(fingerprint_), from_text(fingerprint(paragraph))
    with np.errstate(over="ignore"):
        exact = old[0] + new[0] * np.uint64(times % (1 << 64))
        alike = (old[1].astype(np.int64) + times * new[1].astype(np.int64)).astype(np.int16)
    return to_text(exact[None], alike[None])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 to 1 for each pair of rows: 1 for equal fingerprints, else the shared part of their windows."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    gap = (a[1] - b[1]).astype(np.float64)  # wraps around like the sums themselves
    total = (x * x).sum(1) + (y * y).sum(1)
    shared = np.clip(1 - (gap * gap).sum(1) / np.maximum(total, 1), 0, 1)
    shared[total == 0] = 0
    return np.where((a[0] == b[0]).all(1), 1.0, shared)


EDIT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def _in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents dealt by ranges of descending doc_id, each range closed by a copy of its successor.

    The range edges are quantiles of the ids.  A range's successor is the first row of the
    next range (of the first range after the last), marked with ``closes``; only the
    ranges' numbers and highest ids, not rows, pass through the driver.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))  # a null id comes last
    keyed = docs.select("doc_id", "text", key.alias("key"), key.cast("double").alias("at"))
    parts = F.lit([k / ranges for k in range(1, ranges)] or [0.5])
    edges = keyed.select(F.percentile_approx("key", parts, 100 * ranges)).first()[0] or [0]  # any edge will do for an empty table
    splits = [-float("inf"), *sorted({float(e) for e in edges}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(keyed)
    tops = {r[0]: r[1] for r in dealt.groupBy("range").agg(F.max("key")).collect()}
    order = sorted(tops, reverse=True)
    closed = [(tops[after], own) for own, after in zip(order, order[1:] + order[:1])]
    heads = docs.sparkSession.createDataFrame(closed, "key long, before double")  # one row per range
    places = F.array(F.struct("range", F.lit(False).alias("closes")))
    copies = F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("closes")))
    return (
        dealt.join(F.broadcast(heads), "key", "left")
        .withColumn("place", F.explode(F.when(F.col("before").isNull(), places).otherwise(F.concat(places, copies))))
        .select("doc_id", "text", "key", "place.*")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "closes", F.desc("key"), "text")
        .select("doc_id", "text", "closes")
    )


def fingerprint_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy's last half is replaced by the beginning of the next document in
    descending order of doc_id; after the last comes the first.  Null texts are empty.
    Rows with equal ids are ordered by text, null ids come last, repeated rows all stay,
    and a single document is its own successor.  Other columns are left out.  Texts are
    shuffled once; ``ranges`` sets how finely, by default one for every 16 million characters
    and four per core at least.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if ranges is None:
        volume = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        ranges = max(4 * docs.sparkSession.sparkContext.defaultParallelism, -(-volume // RANGE_CHARS))
    dealt = _in_ranges(docs, ranges)
    schema = to_arrow_schema(EDIT_SCHEMA)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row still waits for its successor: id, text and vectors
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                ids, texts, closes = (c.to_pylist() for c in whole.slice(at, 500).columns)
                exact, alike = vectors(texts)
                if held:
                    ids, texts, closes = [held[0], *ids], [held[1], *texts], [False, *closes]
                    exact, alike = np.concatenate([held[2], exact]), np.concatenate([held[3], alike])
                own = [i for i in range(len(ids) - 1) if not closes[i]]
                held = None if closes[-1] else (ids[-1], texts[-1], exact[-1:], alike[-1:])
                if not own:
                    continue
                after = [i + 1 for i in own]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
                changed = vectors(edited)
                mine = exact[own], alike[own]
                columns = [
                    [ids[i] for i in own],
                    [len(texts[i]) for i in own],
                    [sha256(t.encode()).hexdigest() for t in edited],
                    to_text(*mine),
                    to_text(*changed),
                    likeness(mine, changed),
                    likeness(mine, (exact[after], alike[after])),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    return dealt.mapInArrow(compare, EDIT_SCHEMA)
