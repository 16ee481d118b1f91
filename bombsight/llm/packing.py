"""Pack tokenised documents into training sequences of a fixed length.

Tokenising is one pass over the documents with no shuffle.  Packing is bounded-space
best-fit: a task keeps a fixed number of sequences open and looks them up by free space
in a bitset, so the tightest sequence that still takes a piece is found with two bit
operations.  Pieces arrive longest first, which lets short ones fill the gaps.  When the
limit of open sequences is reached, the fullest one is closed.  Where documents were repeated
on purpose, their copies can be kept in different sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 65_536
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's text is split before merging: contractions, letters, digits, the rest, white space.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("token_ids", T.BinaryType()),
    ]
)


@cache
def load_encoding(vocabulary: str):
    """A byte-level BPE encoder from a rank file; loaded once per worker process."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode(encoding, text: str) -> list[int]:
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def tokenize(
    docs: DataFrame, vocabulary: str | None = None, most: int = SEQUENCE_TOKENS, separator: int = 0
) -> DataFrame:
    """Documents as pieces of at most ``most`` tokens: doc_id, piece, start, length, token_ids.

    Each document's ids end with ``separator``.  Only a longer document is cut; all its
    pieces but the first are full.  ``token_ids`` holds little-endian unsigned 32-bit ids.
    Null and empty texts give the separator alone; a null doc_id and repeated rows are kept.
    ``vocabulary`` is the path of a rank file, by default the byte-level one in the folder
    named by TOKENIZER_DIR; workers read it from their own disk.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = to_arrow_schema(PIECE_SCHEMA)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, rows = whole.slice(at, 1000), []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.array([*encode(encoding, text.as_py() or ""), separator], "<u4")
                    first = (len(ids) - 1) % most + 1
                    edges = [0, *range(first, len(ids) + 1, most)]
                    rows += [
                        (doc_id, k, lo, hi - lo, ids[lo:hi].tobytes()) for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=f.type) for values, f in zip(zip(*rows), schema)], schema=schema
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


class BestFit:
    """Open sequences of one task, keyed by free space.

    With ``apart`` above 0, sequences that took a document are held back until the next
    document comes, so its other copies go elsewhere, if need be into new sequences.  When
    ``apart`` sequences are held and no other fits, they are opened again: so many sequences
    at most are begun only to keep copies apart.
    """

    def __init__(self, capacity: int, most_open: int, apart: int = 0) -> None:
        self.capacity, self.most_open, self.apart = capacity, most_open, apart
        self.held: list[tuple[int, int]] = []
        self.document = None
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free places is open
        self.open = self.begun = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def _keep(self, sequence: int, left: int) -> None:
        if self.open == self.most_open:
            self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
        self.by_space[left].append(sequence)
        self.spaces |= 1 << left
        self.open += 1

    def _release(self) -> None:
        for sequence, left in self.held:
            self._keep(sequence, left)
        self.held.clear()

    def place(self, length: int, document: int | None = None) -> tuple[int, int]:
        """The sequence that takes the piece and the place in it; copies of a document must come in a row."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {self.capacity}")
        if self.held and (document != self.document or (len(self.held) >= self.apart and not self.spaces >> length)):
            self._release()
        self.document = document
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.begun
            self.begun += 1
        left = space - length
        if left >= length and self.apart and document is not None:
            self.held.append((sequence, left))
        elif left:
            self._keep(sequence, left)
        return sequence, self.capacity - space


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, apart: int = 0
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each in exactly one sequence, without gaps.

    Needs the columns doc_id, piece, start and length (1 to ``capacity``); others are
    carried, those named like the two new ones are replaced.  Rows are dealt to tasks by
    document and large shares are split, so a task packs many pieces whatever the file
    layout and no document or repeated row overloads one.  An empty table stays empty.

    With ``apart``, equal rows are dealt to tasks in turn and a task keeps copies of a document
    in different sequences, for which it begins at most that many more than it needs.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    names, lengths, ids = [f.name for f in schema], pieces.columns.index("length"), pieces.columns.index("doc_id")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(capacity, most_open, apart), TaskContext.get().partitionId() << 36
        for batch in batches:
            places = [fit.place(*piece) for piece in zip(batch.column(lengths).to_pylist(), batch.column(ids).to_pylist())]
            found = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1].copy())], names=names
            )

    dealt = pieces.hint("rebalance") if apart else pieces.hint("rebalance", "doc_id")
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "start").mapInArrow(place, schema)


def shuffle_sequences(packed: DataFrame, seed: int = 17) -> DataFrame:
    """Packed pieces with whole sequences in random order, the pieces of each in a row by ``offset``.

    The order is a hash of ``sequence_id``, so equal input gives equal order.
    """
    keyed = packed.withColumn("_order", F.xxhash64(F.lit(seed), "sequence_id")).hint("rebalance", "_order")
    return keyed.sortWithinPartitions("_order", "sequence_id", "offset").drop("_order")
