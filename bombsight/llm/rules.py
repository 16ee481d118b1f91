"""Quality rules over word statistics, completed by an isolation forest.

Every text gets plain counts (words, symbols, repeated lines, repeated words).  Two hard
rules reject on those counts alone.  The rest is judged by how quickly random splits of
the counts' ratios set a document apart from a sample of the corpus: a short average path
means that few documents look like it.  The path-length threshold is calibrated on
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.llm.text_batches import WHITE_SPACE, Texts, segment_sums, windows, with_text_columns

SYMBOLS = b"#*$%&|<>"
TREES, SAMPLE_PER_TREE = 256, 32
#: Width of the scores that the threshold is chosen between.
SCORE_BINS = 10_000

_is_symbol = np.zeros(256, np.uint8)
_is_symbol[list(SYMBOLS)] = 1
_is_upper = np.zeros(256, np.uint8)
_is_upper[65:91] = 1
_is_mark = np.zeros(256, np.uint8)
_is_mark[list(b"!?")] = 1
_is_word_char = (~WHITE_SPACE).astype(np.uint8)
_is_word_char[128:192] = 0  # continuation bytes: one count per code point

COUNT_FIELDS = [
    T.StructField(name, T.LongType())
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words")
]


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per run, whether an equal one of the same text exists, and whether one came earlier."""
    keys = hashes ^ (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    any_, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    any_[order], earlier[order] = same[1:] | same[:-1], same[:-1]
    return any_, earlier


def count_rules(texts: Texts) -> list[np.ndarray]:
    """The counts of COUNT_FIELDS for each text of a slice."""
    words, lines = texts.words(), texts.lines()
    triples = windows(words, 3)
    repeated, _ = _repeats(triples.hashes, triples.owners())
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[triples.starts[repeated] + k] = True
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owners = lines.owners()
    duplicate = np.zeros(len(owners), np.uint8)
    duplicate[filled] = _repeats(lines.hashes[filled], owners[filled])[1]
    _, seen = _repeats(words.hashes, words.owners())
    return [
        np.diff(words.bounds),
        texts.totals(_is_word_char),
        texts.totals(_is_symbol),
        segment_sums(duplicate, lines.bounds),
        segment_sums(covered, words.bounds),
        texts.totals(_is_upper),
        texts.totals(_is_mark),
        segment_sums(~seen, words.bounds),
    ]


def rule_statistics() -> list:
    """The ratios that the forest splits on, as columns over the counts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        (F.col("n_symbols") / words).alias("symbols"),
        (F.col("n_marks") / words).alias("marks"),
        (F.col("n_upper") / chars).alias("capitals"),
        (1 - F.col("n_distinct_words") / words).alias("sameness"),
    ]


@dataclass
class IsolationForest:
    """Random splits over small samples, all trees as arrays: leaf nodes have feature -1."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    levels: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE_PER_TREE, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        levels = max(1, int(np.ceil(np.log2(max(2, sample)))))
        nodes = 2 ** (levels + 1) - 1
        feature, value = np.full((trees, nodes), -1), np.zeros((trees, nodes))
        depth = np.zeros((trees, nodes))
        for tree in range(trees):
            picked = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            todo = [(0, 0, picked)]
            while todo:
                node, level, own = todo.pop()
                spread = np.flatnonzero(own.max(0) > own.min(0))
                if level == levels or not spread.size:
                    depth[tree, node] = level + expected_path(len(own))
                    continue
                k = random.choice(spread)
                cut = random.uniform(own[:, k].min(), own[:, k].max())
                feature[tree, node], value[tree, node] = k, cut
                todo += [(2 * node + 1, level + 1, own[own[:, k] <= cut]), (2 * node + 2, level + 1, own[own[:, k] > cut])]
        return cls(feature, value, depth, levels)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1: 2 to the power of minus the mean path over its expectation."""
        total = np.zeros(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                own = feature[node]
                right = rows[np.arange(len(rows)), np.maximum(own, 0)] > value[node]
                node = np.where(own < 0, node, 2 * node + 1 + right)
            total += depth[node]
        return 2 ** (-total / len(self.feature) / expected_path(SAMPLE_PER_TREE))


def expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return max(0.0, n - 1.0) if n < 3 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def base_failed():
    """The hard rules: fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _matrix(rows: DataFrame) -> np.ndarray:
    return np.array(rows.select(*rule_statistics()).collect(), np.float64).reshape(-1, len(rule_statistics()))


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float = 20.0, default: float = 0.6) -> float:
    """The score above which documents are rejected.

    ``good`` and ``bad`` count the labelled rows of each different score.  Maximises the share of
    bad rows above it less ``cost`` times the share of good ones, halfway to the next score.
    Without rows of both labels it is ``default``.
    """
    if not good.sum() or not bad.sum():
        return default
    order = np.argsort(-scores)
    gain = np.cumsum(bad[order]) / bad.sum() - cost * np.cumsum(good[order]) / good.sum()
    ranked = np.append(scores[order], 0.0)
    best = int(np.argmax(gain))
    return float("inf") if gain[best] <= 0 else float(ranked[best] + ranked[best + 1]) / 2


def judge_by_rules(docs: DataFrame, labels: DataFrame, folder: str, trees: int = TREES) -> DataFrame:
    """doc_id, the counts, base_failed, anomaly (0 to 1) and kept for every document.

    Texts are read once; their counts are written to ``folder``, a new shared one, and all
    later steps read those.  The forest is fitted on ``trees`` times 32 documents that pass
    the hard rules, drawn by a hash of the row, so from the whole table and alike in every run.
    The threshold is chosen from the scores of all labelled documents (quality 1 is good), counted
    in narrow steps.  Null and empty texts have no words and fail.  Null labels are ignored, and
    repeated rows are judged each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with_text_columns(texts, count_rules, COUNT_FIELDS).drop("text").write.parquet(folder)
    counts = spark.read.parquet(folder)
    passed = counts.where(~base_failed())
    order = F.xxhash64("doc_id", "word_chars", "n_words")
    sample = _matrix(passed.orderBy(order, "doc_id").limit(trees * SAMPLE_PER_TREE))
    if not len(sample):
        return counts.select("*", F.lit(True).alias("base_failed"), F.lit(1.0).alias("anomaly"), F.lit(False).alias("kept"))
    forest = IsolationForest.fit(sample, trees)

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.stack(columns, 1).astype(np.float64)))

    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    marked = passed.join(known, F.col("doc_id") == F.col("labelled"))
    step = F.floor(anomaly(*rule_statistics()) * SCORE_BINS)
    steps = marked.groupBy(step.alias("step")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).collect()
    found = np.array([(row["step"], row["good"], row["bad"]) for row in steps], np.float64).reshape(-1, 3).T
    threshold = calibrate((found[0] + 0.5) / SCORE_BINS, found[1], found[2])
    return counts.select("*", base_failed().alias("base_failed"), anomaly(*rule_statistics()).alias("anomaly")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )
