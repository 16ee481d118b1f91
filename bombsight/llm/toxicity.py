"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the presence of words learns from labelled documents.  Where one
of them mentions a group, a copy with the group's term swapped for another one is made and
any change of its score is penalised, so a neutral mention of a group that happens to be
frequent in toxic texts costs little.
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
from bombsight.llm.text_batches import LETTER_BYTES, Texts, hash_words, slices, with_text_columns

TRAINING_ROWS_PER_LABEL = 4_000
VOCABULARY, LEAST_DOCUMENTS = 2_000, 3
STEM_BYTES = (4, 5, 6)

#: Words that name groups of people, in English, German, French and Spanish, and neutral words for anyone.
IDENTITY_TERMS = """
people person women woman men man girls boys gay lesbian transgender straight black white asian latino african
european american muslim christian jewish hindu buddhist atheist immigrant refugee disabled blind deaf elderly
menschen frauen männer schwule lesben schwarze weiße muslime christen juden ausländer flüchtlinge behinderte
gens femmes hommes gays lesbiennes noirs blancs musulmans chrétiens juifs étrangers réfugiés handicapés
personas mujeres hombres negros blancos musulmanes cristianos judíos extranjeros refugiados discapacitados
""".split()


def term_pairs(texts: Texts, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all terms: lower-cased letter runs and their beginnings.

    Beginnings make inflected forms count as their stem.  The identity terms ``groups`` have
    none, so a swap of whole words covers all that the model can know of them.
    """
    runs = texts.words(lower=True, of=LETTER_BYTES)
    owners, plain = runs.owners(), ~np.isin(runs.hashes, groups)
    found, of = [runs.hashes], [owners]
    for size in STEM_BYTES:
        begun = texts.beginnings(runs, size)
        keep = plain & (begun != 0)
        found.append(begun[keep])
        of.append(owners[keep])
    return np.concatenate(of), np.concatenate(found)


def term_sets(texts: Texts, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text: hashes and their bounds by text."""
    owners, hashes = term_pairs(texts, groups)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def choose_vocabulary(terms: DataFrame, documents: tuple[int, int], size: int, least: int) -> np.ndarray:
    """Terms in at least ``least`` documents whose presence tells most about the label, sorted.

    ``terms`` has one row for each document's label and term, ``documents`` the number of
    documents without and with the label.  Terms rank by the difference of their shares in
    the two, in standard errors, of which four are needed.  They are counted where they lie;
    only the ``size`` best are collected.
    """
    clean, toxic = documents
    counts = terms.groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("in_toxic"))
    gap = F.abs(F.col("in_toxic") / toxic - (F.col("seen") - F.col("in_toxic")) / clean)
    share = F.col("seen") / (clean + toxic)
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / toxic + 1 / clean))
    ranked = counts.where(F.col("seen") >= least).select("term", (gap / error).alias("contrast")).where("contrast >= 4")
    best = ranked.orderBy(F.desc("contrast"), "term").limit(size).collect()
    return np.sort(np.array([r["term"] for r in best], np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    """Sorted term hashes with their weights, the intercept and the hashes of identity terms."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    groups: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        owners, hashes = term_pairs(texts, self.groups)
        at = np.searchsorted(self.terms, hashes).clip(max=max(0, len(self.terms) - 1))
        found = self.terms[at] == hashes if len(self.terms) else np.zeros(len(at), bool)
        pairs = np.unique(owners[found] * len(self.terms) + at[found])
        total = np.bincount(pairs // max(1, len(self.terms)), self.weights[pairs % max(1, len(self.terms))], len(texts))
        return 1 / (1 + np.exp(-(total + self.intercept)))


def fit_weights(
    at: np.ndarray, rows: np.ndarray, y: np.ndarray, importance: np.ndarray, size: int, identity: np.ndarray,
    swap_penalty: float = 10.0, decay: float = 1e-4, steps: int = 400, rate: float = 0.1, seed: int = 5,
) -> tuple[np.ndarray, float]:
    """Weights of a logistic model over term presence, and its intercept, by full-batch Adam.

    ``at`` and ``rows`` list the terms present in each document.  For every document with
    identity terms, each of them is swapped for another one and the squared change of the
    score is penalised.
    """
    random = np.random.default_rng(seed)
    importance = importance / importance.sum()
    weights, intercept = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    mentions = np.isin(at, identity)
    old, docs = at[mentions], rows[mentions]
    for step in range(1, steps + 1):
        logit = np.bincount(rows, weights[at], len(y)) + intercept
        error = (1 / (1 + np.exp(-logit)) - y) * importance
        grad = np.append(np.bincount(at, error[rows], size) + decay * weights, error.sum())
        if old.size and len(identity) > 1:
            new = identity[(np.searchsorted(identity, old) + random.integers(1, len(identity), len(old))) % len(identity)]
            change = np.bincount(docs, weights[new] - weights[old], len(y)) * importance * swap_penalty
            grad[:-1] += np.bincount(new, change[docs], size) - np.bincount(old, change[docs], size)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad * grad
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights, float(intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = TRAINING_ROWS_PER_LABEL,
    identity_terms: list[str] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
) -> ToxicityModel | None:
    """Learn from at most ``per_label`` labelled documents of each kind, read whole.

    ``labels`` has doc_id and toxic.  Without rows of both labels the result is None.
    """
    groups = np.unique(hash_words(identity_terms)) if identity_terms else np.zeros(0, np.uint64)
    rows, _ = training_rows(docs, labels, "toxic", per_label)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None

    def encode(vocabulary: np.ndarray | None):
        """The terms of each document, or the places of those that are in the vocabulary."""

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for part in slices(batch.column(1)):
                    found, bounds = term_sets(part, groups)
                    if vocabulary is not None:
                        places = np.searchsorted(vocabulary, found).clip(max=len(vocabulary) - 1)
                        known = vocabulary[places] == found
                        found, bounds = places[known], np.append(0, np.cumsum(known))[bounds]
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(part)), batch.column(2).slice(at, len(part)), lists],
                        names=["labelled", "label", "terms"],
                    )
                    at += len(part)

        return rows.mapInArrow(encode_batches, "labelled long, label int, terms array<long>")

    listed = encode(None).select("label", F.explode("terms").alias("term"))
    terms = np.union1d(choose_vocabulary(listed, (sizes[0], sizes[1]), VOCABULARY, LEAST_DOCUMENTS), groups)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), float(np.log(sizes[1] / sizes[0])), groups)
    packed = encode(terms).select("labelled", "label", "terms").toArrow().sort_by("labelled")
    y = packed["label"].to_numpy().astype(float)
    lists = packed["terms"].combine_chunks()
    at = lists.flatten().to_numpy()
    rows_ = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    importance = np.where(y == 1, 1 / sizes[1], 1 / sizes[0])  # both labels weigh the same
    weights, intercept = fit_weights(
        at, rows_, y, importance, len(terms), np.searchsorted(terms, groups), swap_penalty
    )
    return ToxicityModel(terms, weights, intercept, groups)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, column: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``column``, in one pass without a shuffle.

    Every text is read whole.  Null and empty texts get the score of a text without known
    words; without a model every score is 0.  Other columns stay, one named ``column`` is
    replaced.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    return with_text_columns(docs, lambda texts: [model.score(texts)], [T.StructField(column, T.DoubleType())])
