"""Quality classifier: attention over the passages of a document.

A document is a bag of passages of a hundred words.  Each passage is encoded from simple
statistics of its bytes and words, a gated attention learned from document labels weighs
the passages, and the weighted sum is scored.  So one junk passage in a long text counts,
and no passage needs a label of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.llm.labelled import training_rows
from bombsight.llm.text_batches import Texts, segment_sums, slices, with_text_columns

PASSAGE_WORDS = 100
TRAINING_ROWS_PER_LABEL = 4_000

#: Bytes counted in each passage, per word or per byte.
_CLASSES = [
    list(b"#*$%&|<>"), list(b"!?"), list(b".,;:"), list(range(65, 91)), list(range(48, 58)), list(b"\n"),
    list(b"()[]{}=/\\_@~^+"), list(range(192, 256)),
]
_CLASS_OF = np.zeros(256, np.uint8)
for _k, _members in enumerate(_CLASSES, 1):
    _CLASS_OF[_members] = _k
FEATURES = len(_CLASSES) + 5


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and for each text the bounds of its passages (one at least)."""
    words = texts.words(lower=True)
    counts = np.diff(words.bounds)
    made = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(made)])
    owner = np.repeat(np.arange(len(texts)), made)
    first = words.bounds[owner] + (np.arange(bounds[-1]) - bounds[owner]) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.bounds[owner + 1])
    places = np.append(words.starts, len(texts.data))
    begin = np.where(np.arange(bounds[-1]) == bounds[owner], texts.offsets[owner], places[first])
    edges = np.append(begin, len(texts.data))
    size = np.maximum(np.diff(edges), 1)
    n = np.maximum(last - first, 1)
    classes = _CLASS_OF[texts.data]
    columns = [segment_sums(classes == k, edges) / (size if k in (4, 8) else n) for k in range(1, len(_CLASSES) + 1)]
    runs = np.append(first, len(words.hashes))
    of_passage = np.repeat(np.arange(bounds[-1]), last - first)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_passage[1:] == of_passage[:-1])
    columns += [
        segment_sums(again, runs) / n,
        _distinct(words.hashes, of_passage, bounds[-1]) / n,
        np.log1p(size / n),
        np.log1p(n) / np.log(PASSAGE_WORDS),
        (last > first).astype(float),
    ]
    return np.stack(columns, 1), bounds


def _distinct(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    keys = np.sort((hashes & np.uint64((1 << 36) - 1)) | (owners.astype(np.uint64) << np.uint64(36)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(36)).astype(np.int64), minlength=n)


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer: h = tanh(xE), weights = softmax(a(tanh(hV) * sigmoid(hU)))."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, x: np.ndarray, bounds: np.ndarray, y: np.ndarray, importance: np.ndarray,
        hidden: int = 16, steps: int = 300, rate: float = 0.03, decay: float = 1e-4, seed: int = 3,
    ) -> AttentionModel:
        """Full-batch Adam on the weighted log loss; ``bounds`` are the passages of each document."""
        random = np.random.default_rng(seed)
        mean, scale = x.mean(0), x.std(0) + 1e-3
        shapes = {"E": (x.shape[1] + 1, hidden), "V": (hidden, 8), "U": (hidden, 8), "a": (8,), "c": (hidden,), "b": (1,)}
        w = {k: random.normal(0, 0.3, s) for k, s in shapes.items()}
        model = cls(mean, scale, w)
        first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
        importance = importance / importance.sum()
        for step in range(1, steps + 1):
            grads = model._gradients(x, bounds, y, importance)
            for k, g in grads.items():
                g = g + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return model

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        w, starts, counts = self.weights, bounds[:-1], np.diff(bounds)
        inputs = np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])
        h = np.tanh(inputs @ w["E"])
        content, gate = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-h @ w["U"]))
        energy = (content * gate) @ w["a"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), counts)
        pooled = np.add.reduceat(h * attention[:, None], starts, axis=0)
        return inputs, h, content, gate, attention, pooled, pooled @ w["c"] + w["b"][0]

    def _gradients(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict:
        w, starts, counts = self.weights, bounds[:-1], np.diff(bounds)
        inputs, h, content, gate, attention, pooled, logit = self._forward(x, bounds)
        error = (1 / (1 + np.exp(-logit)) - y) * importance
        own = np.repeat(error, counts)
        value = own * (h @ w["c"])
        d_energy = attention * (value - np.repeat(np.add.reduceat(attention * value, starts), counts))
        mixed = d_energy[:, None] * w["a"]
        d_content, d_gate = mixed * gate * (1 - content**2), mixed * content * gate * (1 - gate)
        d_h = (own * attention)[:, None] * w["c"] + d_content @ w["V"].T + d_gate @ w["U"].T
        return {
            "E": inputs.T @ (d_h * (1 - h**2)), "V": h.T @ d_content, "U": h.T @ d_gate,
            "a": (content * gate).T @ d_energy, "c": pooled.T @ error, "b": error.sum(keepdims=True),
        }

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(x, bounds)[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS_PER_LABEL) -> AttentionModel | None:
    """Learn from at most ``per_label`` labelled documents of each quality, read whole.

    ``labels`` has doc_id and quality (1 is good).  Without rows of both labels there is
    nothing to learn and the result is None.
    """
    rows, counts = training_rows(docs, labels, "quality", per_label)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                x, bounds = passages(part)
                found = [x[a:b].astype("<f4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(2).slice(at, len(part)), pa.array(found, pa.binary())],
                    names=["labelled", "label", "passages"],
                )
                at += len(part)

    encoded = sorted(rows.mapInArrow(encode, "labelled long, label int, passages binary").collect())
    if len({r["label"] for r in encoded}) < 2:
        return None
    bags = [np.frombuffer(r["passages"], "<f4").reshape(-1, FEATURES) for r in encoded]
    y = np.array([r["label"] for r in encoded], float)
    share = [counts[k] / max(1, (y == k).sum()) for k in (0, 1)]
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return AttentionModel.fit(np.concatenate(bags).astype(float), bounds, y, np.where(y == 1, share[1], share[0]))


def score_quality(docs: DataFrame, model: AttentionModel | None, column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 in ``column``, in one pass without a shuffle.

    Every text is read whole.  Null and empty texts are one passage without words and get a
    score too; without a model every score is 1, which rejects nothing.  Other columns stay,
    one of the same name as ``column`` is replaced.
    """
    if model is None:
        return docs.withColumn(column, F.lit(1.0))
    field = T.StructField(column, T.DoubleType())
    return with_text_columns(docs, lambda texts: [model.score(*passages(texts))], [field])
