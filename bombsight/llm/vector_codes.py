"""Compress vectors to short codes with one small codebook for each part of the vector.

A codebook is learned by ball k-means.  The parts assigned to an entry form a ball around it.
Only entries whose half distance from the ball's centre lies within its radius are neighbours
that could be nearer to any of its parts.  Parts in the core of a ball, closer than half the
distance to the first neighbour, stay without any comparison; around it lie rings, and the parts
of a ring are compared with the neighbours up to this ring only.  Everything is computed in
integers, so the same vectors give the same codes however they are split over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small
from bombsight.session import new_run_dir, remove_dir, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component becomes the whole number below this many times its value.
SCALE = 4096
LARGEST_SUM = (1 << 63) - 1

SCHEMA = "vec_id bigint, label string, units binary, codes binary, error bigint, sums array<bigint>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has no null, infinite or undefined component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _limit(width: int) -> int:
    """The largest component for which squared distances of whole vectors fit into 64 bits."""
    return math.isqrt((1 << 61) // (PARTS * width)) // 2


def to_units(embeddings: pa.Array, width: int) -> np.ndarray:
    """Whole-number components as (vectors, parts, width), shorter vectors filled up with zeros."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy(zero_copy_only=False)
    limit = _limit(width)
    units = np.zeros((len(lengths), PARTS * width), np.int64)
    units[np.arange(PARTS * width) < lengths[:, None]] = np.clip(np.floor(flat * SCALE), -limit, limit)
    return units.reshape(-1, PARTS, width)


def nearest_entries(units: np.ndarray, book: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, starting from earlier ``codes``.

    ``units`` are the parts of one position.  Of equally near entries the first is taken.
    """
    apart = ((book[:, None] - book[None]) ** 2).sum(-1)
    by_distance = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, by_distance, 1)
    own = ((units - book[codes]) ** 2).sum(-1)
    best, least = codes.copy(), own.copy()
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, codes, own)
    # an entry can be as near only if it lies within twice the part's distance from the ball's centre
    neighbours = (apart <= 4 * radius[:, None]).sum(1)
    ring = np.arange(len(units))
    for rank in range(int(neighbours.max(initial=0))):
        ring = ring[apart[codes[ring], rank] <= 4 * own[ring]]
        entry = by_distance[codes[ring], rank]
        distance = ((units[ring] - book[entry]) ** 2).sum(-1)
        better = (distance < least[ring]) | ((distance == least[ring]) & (entry < best[ring]))
        best[ring[better]], least[ring[better]] = entry[better], distance[better]
    return best, least


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Assign all parts to the nearest entries of ``books`` (parts, entries, width).

    Besides the vectors, every batch gives one row with ``sums`` only: the sums of the parts of
    each entry, then their numbers.  So a round needs one pass over the vectors.
    """
    _, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if "embedding" in batch.schema.names:
                units = to_units(batch["embedding"], width)
                codes = np.zeros((len(units), PARTS), np.uint8)
            else:
                units = np.frombuffer(b"".join(batch["units"].to_pylist()), "<i4").reshape(-1, PARTS, width).astype(np.int64)
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, PARTS).copy()
            error, used = np.zeros(len(units), np.int64), np.zeros((PARTS, entries), np.int64)
            totals = np.zeros((PARTS, entries, width), np.int64)
            for part in range(PARTS):
                codes[:, part], least = nearest_entries(units[:, part], books[part], codes[:, part].astype(np.int64))
                error += least
                np.add.at(totals[part], codes[:, part], units[:, part])
                used[part] = np.bincount(codes[:, part], minlength=entries)
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (units.astype("<i4"), codes)]
            vectors = [batch["vec_id"], batch["label"], *packed, pa.array(error), pa.nulls(len(units), schema.types[-1])]
            yield pa.RecordBatch.from_arrays(vectors, schema=schema)
            sums = pa.array([np.concatenate([totals.ravel(), used.ravel()])], schema.types[-1])
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in schema.types[:-1]), sums], schema=schema)

    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("units", pa.binary()), ("codes", pa.binary()),
                        ("error", pa.int64()), ("sums", pa.list_(pa.int64()))])
    return rows.mapInArrow(assign, SCHEMA)


def _moved(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused ones stay."""
    added = assigned.where("sums is not null").select(F.posexplode("sums").alias("slot", "value")).groupBy("slot").agg(F.sum("value").alias("value"))
    sums = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for row in added.collect():
        sums[row["slot"]] = row["value"]
    used = sums[books.size :].reshape(books.shape[:2])[..., None]
    return np.where(used > 0, sums[: books.size].reshape(books.shape) // np.maximum(used, 1), books)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """vec_id, code, error and label_error of every usable vector, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between
    the vector and its entries in units of 1 / ``SCALE``, and ``label_error`` its sum over all
    vectors with the same label, null being a label too (at most 2**63 - 1).  The codebooks begin
    with the vectors of the smallest ids.

    Vectors that are null or have a null, infinite or undefined component are left out.  Shorter
    vectors are filled up with zeros to a multiple of ``PARTS`` that fits the longest.  Components
    are cut where squared distances would pass 64 bits, for 64 components at 23,000.  Rows that
    repeat stay, null ids come last, and columns other than vec_id, embedding and label are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-codes")
    rows = usable_vectors(vectors).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    units = to_units(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), -(-longest // PARTS))
    books = units.transpose(1, 0, 2)
    for number in range(ROUNDS + 1):
        _assign(rows, books).write.parquet(f"{folder}/{number}")
        assigned = spark.read.schema(SCHEMA).parquet(f"{folder}/{number}")
        rows = assigned.where("sums is null").drop("sums")
        if number:
            remove_dir(spark, f"{folder}/{number - 1}")
        if number < ROUNDS:
            books = _moved(books, assigned)
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST_SUM)).cast("bigint").alias("label_error")
    by_label = broadcast_if_small(stored(rows.groupBy(F.col("label").alias("same")).agg(total), "label-errors"))
    coded = rows.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
