"""Vectorised word, line and character statistics over Arrow text columns.

A task reads its rows as Arrow record batches.  The UTF-8 bytes of a text column
lie in one buffer, so words, lines and word windows of many texts are found and
hashed with a few array operations instead of a Python loop over words.  Work is
done on slices of about a megabyte, which bounds the memory of a task whatever the
batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 20

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z
_WINDOW_FACTORS = _RNG.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
WORD_BYTES = ~WHITE_SPACE
#: ASCII letters and every byte of longer characters.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n + 1, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Runs:
    """Hashed runs of bytes (words or lines) of several texts.

    ``bounds[i]:bounds[i + 1]`` are the runs of text ``i``; ``starts`` and ``ends`` are
    byte positions in the slice.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass
class Texts:
    """A slice of a text column: the bytes of all texts and where each text begins."""

    data: np.ndarray
    offsets: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _hash(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        up, down = _power_tables(len(self.data))
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[self.data] * up[: len(self.data)], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self, lower: bool = False, of: np.ndarray = WORD_BYTES) -> Runs:
        """Maximal runs of the bytes ``of``, by default of anything but ASCII white space."""
        inside = np.empty(len(self.data) + 2, bool)
        inside[0] = inside[-1] = False
        inside[1:-1] = of[self.data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = inside[1:-1][edges]  # a word never runs on into the next text
        stops[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = self._hash(starts, ends, lower)
        return Runs(hashes, np.searchsorted(starts, self.offsets), starts, ends)

    def beginnings(self, runs: Runs, size: int) -> np.ndarray:
        """Lower-cased hashes of the first ``size`` bytes of each run, 0 for runs that are no longer."""
        longer = runs.ends - runs.starts > size
        return np.where(longer, self._hash(runs.starts, np.minimum(runs.starts + size, runs.ends), True) + np.uint64(size), np.uint64(0))

    def lines(self) -> Runs:
        r"""The texts split at ``\n``; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        owners = np.searchsorted(self.offsets, breaks, side="right") - 1
        counts = np.bincount(owners, minlength=len(self)) + 1
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
        first, last = np.zeros(bounds[-1], bool), np.zeros(bounds[-1], bool)
        first[bounds[:-1]] = last[bounds[1:] - 1] = True
        starts[first], starts[~first] = self.offsets[:-1], breaks + 1
        ends[last], ends[~last] = self.offsets[1:], breaks
        return Runs(self._hash(starts, ends, False), bounds, starts, ends)

    def totals(self, of_byte: np.ndarray) -> np.ndarray:
        """Per text, the sum of a small number looked up for each byte."""
        return segment_sums(of_byte[self.data], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``, 0 for empty segments."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def windows(runs: Runs, size: int, whole_short: bool = False) -> Runs:
    """Hashes of ``size`` consecutive runs of one text.

    With ``whole_short``, a text with fewer runs (but at least one) gives its whole
    sequence as a single window; otherwise it gives none.
    """
    n, counts = len(runs.hashes), np.diff(runs.bounds)
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total += runs.hashes[k : k + len(total)] * _WINDOW_FACTORS[k]
    owner_end = np.repeat(runs.bounds[1:], counts)
    at = np.arange(n)
    keep = at + size <= owner_end
    picked = at[keep]
    made = np.maximum(counts - size + 1, 0)
    if not whole_short or not (short := np.flatnonzero((counts > 0) & (counts < size))).size:
        return Runs(mix(total[picked]), np.concatenate([[0], np.cumsum(made)]), picked, picked + size)
    made[short] = 1
    bounds = np.concatenate([[0], np.cumsum(made)])
    starts, ends, hashes = (np.empty(bounds[-1], t) for t in (np.int64, np.int64, np.uint64))
    own = np.ones(bounds[-1], bool)
    own[bounds[short]] = False
    starts[own], ends[own], hashes[own] = picked, picked + size, total[picked]
    for i in short:
        lo, hi = runs.bounds[i], runs.bounds[i + 1]
        starts[bounds[i]], ends[bounds[i]] = lo, hi
        hashes[bounds[i]] = (runs.hashes[lo:hi] * _WINDOW_FACTORS[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
    return Runs(mix(hashes), bounds, starts, ends)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts, null as empty, in slices of whole texts of about ``most`` bytes."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield Texts(raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def with_text_columns(
    docs: DataFrame, compute: Callable[[Texts], list], fields: list[T.StructField], text: str = "text"
) -> DataFrame:
    """``docs`` with columns computed from a text column, in one pass without a shuffle.

    ``compute`` gets a slice of texts and returns one array per field.  A column of the
    input that has the name of a computed one is replaced.
    """
    names = {f.name.lower() for f in fields}
    source = docs.withColumn("__text", docs[text].cast("string"))
    source = source.drop(*[c for c in docs.columns if c.lower() in names])
    kept = source.columns[:-1]
    schema = T.StructType([source.schema[c] for c in kept] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(texts) for texts in slices(batch.column(len(kept)))]
            made = [
                pa.concat_arrays([pa.array(p[i], type=t) for p in parts]) if parts else pa.array([], type=t)
                for i, t in enumerate(types)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*kept, *[f.name for f in fields]])

    return source.mapInArrow(add, schema)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``Texts.words(lower=True)`` gives these words."""
    parts = [part.words(lower=True).hashes for part in slices(pa.array(words, pa.string()))]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
