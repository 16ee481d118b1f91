"""Vector codes against a plain k-means that compares every part with every entry."""

import math

import numpy as np
import pytest

from bombsight.llm import vector_codes


def plain(vectors):
    width = -(-max(len(v) for _, v, _ in vectors) // 8)
    order = sorted(vectors, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    units = np.array([[math.floor(4096 * x) for x in v] + [0] * (8 * width - len(v)) for _, v, _ in order]).reshape(-1, 8, width)
    books = units[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distances = ((units[:, :, None] - books) ** 2).sum(-1)
        codes = distances.argmin(-1)
        for part, entry in np.ndindex(books.shape[:2]):
            mine = units[codes[:, part] == entry, part]
            if len(mine) and turn < 6:
                books[part, entry] = mine.sum(0) // len(mine)
    errors = distances.min(-1).sum(1).tolist()
    by_label = {}
    for (_, _, label), error in zip(order, errors):
        by_label[label] = by_label.get(label, 0) + error
    rows = [(row[0], "".join(f"{c:02x}" for c in code), error, by_label[row[2]]) for row, code, error in zip(order, codes, errors)]
    return sorted(rows, key=repr), books


@pytest.mark.parametrize("count", [5, 700])
def test_codes_equal_a_plain_search(spark, count):
    """Made-up vectors: clusters, ties on a coarse grid, repeated rows, odd lengths, null ids and labels."""
    draw = np.random.default_rng(count)
    centres = draw.normal(size=(9, 24))
    made = [(i, np.round(centres[i % 9] + draw.normal(size=24) / 5, 1).tolist(), i % 4 or None) for i in range(count)]
    made += [(3, made[3][1], 7), (None, [0.5] * 24, None), (10_000, [0.25] * 5, 1), (10_001, [], 1)]
    bad = [(20_000, None, 1), (20_001, [None] + [0.0] * 23, 1), (20_002, [math.inf] * 24, 1), (20_003, [math.nan] * 24, 1)]
    rows = [(*row, "x") for row in made + bad]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    coded, books = vector_codes.compress_vectors(table)
    expected, expected_books = plain(made)
    assert sorted(map(tuple, coded.collect()), key=repr) == expected
    assert (books == expected_books).all()


def test_tables_without_vectors_and_huge_components(spark):
    schema = "vec_id long, embedding array<float>, label string"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].collect() == []
    huge = spark.createDataFrame([(1, [3e38] * 8, "a"), (2, [-3e38] * 8, "a")], schema)
    assert [row["error"] for row in vector_codes.compress_vectors(huge)[0].collect()] == [0, 0]
