"""Spelling groups against a comparison of all words."""

from collections import Counter
from zlib import crc32
import re

from bombsight.llm import spelling

LOWER = {code: code + 32 for code in range(65, 91)}


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    n = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            n[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    n = {word: count for word, count in n.items() if len(word) >= 7 and count >= 2}
    neighbours = {word: sorted((other for other in n if near(word, other)), key=lambda w: (-n[w], w)) for word in n}
    form = {word: found[0] for word, found in neighbours.items() if found and n[found[0]] >= 10 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n[word], len(neighbours[word]), n.get(form.get(word))) for word in n}


def test_words_find_their_common_spelling(spark, monkeypatch):
    """Made-up words: chains of forms, ties, letters in a row, a very long word, null and empty texts."""
    monkeypatch.setattr(spelling, "FILTER_WORDS", 5)  # several filters for a length
    monkeypatch.setattr(spelling, "PASS_BLOCKS", 8)  # and several passes
    texts = [(1, "colours " * 250 + "colour's"), (2, "Colourss " * 24), (3, "COLOURSSS colourssz " * 2), (4, "colouts, colouts"), (5, None), (6, ""), (None, "ünbound-Ünbound ünbound")]
    texts += [(7, "balloon ballooon balloon ballooon baloonn baloonn"), (8, "abcdefgh abcdefgi " * 2 + "abcdefgj " * 30), (9, "x" * 9000 + " " + "x" * 9001)] * 2
    texts += [(i, " ".join(f"word{'abcdefg'[i % 7]}{'hijkl'[i % 5]}ending" for _ in range(1 + i % 13))) for i in range(10, 90)]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in texts], "doc_id long, text string, word string")
    got = [tuple(row) for row in spelling.group_spellings(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(texts)
    assert sum(root != form for _, form, root, *_ in got if form) >= 1
    assert spelling.group_spellings(docs.limit(0)).collect() == []
