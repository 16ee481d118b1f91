"""Benchmark passages against a search of all windows in all texts."""

import random
import re

from bombsight.llm import decontamination

LOWER = {code: code + 32 for code in range(65, 91)}
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(texts, items):
    windows = {}
    for item_id, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[start : start + size]), set()).add("" if item_id is None else str(item_id))
    rows = []
    for doc_id, text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in windows:
                    hit.update(range(start, start + size))
                    found |= windows[tuple(words[start : start + size])]
        rows.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(rows, key=repr)


def test_passages_match_a_search_of_every_window(spark, monkeypatch):
    """Made-up texts of few different words, so that shingles repeat, and items of all lengths."""
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", 40)  # several passes
    draw = random.Random(4)
    words = ["the", "Ärger", "ärger", "no1", "a", "ΟΔΟΣ", "x9", "end"]
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate([12, 30, 10, 9, 25, 10])]
    items += [(50, "two-words"), (51, "Unique"), (52, None), (53, "..."), (None, items[0][1]), (1, items[2][1]), (54, "never said anywhere " * 4)]
    texts = [(None, None), (1, ""), (2, " .,"), (2, " .,"), (3, "unique"), (4, "Two words; two\nWORDS two"), (5, items[1][1]), (5, items[1][1])]
    texts += [(6 + i, " ".join(draw.choices(words, k=20)) + "," + item[1].upper() + "\x7f" + (item[1] if i % 2 else "")) for i, item in enumerate(items[:6])]
    texts += [(20, " ".join(draw.choices(words, k=30_000)))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, n_words int")
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = decontamination.find_benchmark_passages(docs, table)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(texts, items)
    clean = decontamination.find_benchmark_passages(docs, table.limit(0)).collect()
    assert sorted(map(tuple, clean), key=repr) == expected(texts, [])
    assert decontamination.find_benchmark_passages(docs.limit(0), table).collect() == []
