"""The training-data operators against brute force, round trips and small odd tables."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bombsight.llm import (
    fingerprints, licenses, mixing, near_duplicates, packing, quality, rules, toxicity, url_templates, web_archives,
)
from bombsight.session import new_run_dir

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_words string, sequence_id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, repeated rows, a very long text, and columns named like results."""
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = " ".join(rng.choice(vocabulary, 120))
    texts = [None, "", " \n\t", "one two", "one two", base, base.upper(), base + " more words here", base[: len(base) // 2]]
    texts += [" ".join(rng.choice(vocabulary, n)) for n in (40, 60, 300, 60_000)] + ["a b c\na b c\na b c\nx # y", "é ä\x85ö 漢字"]
    rows = [(i, t, "ab"[i % 2], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "text without id", None, None, None)], SCHEMA).repartition(3)


def test_packing_places_every_token_once(docs):
    packed = packing.pack(packing.tokenize(docs)).collect()
    whole = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"] or -1, r["start"])):
        whole.setdefault(r["doc_id"], []).append(r)
    assert set(whole) == {r["doc_id"] for r in docs.collect()}
    assert all(r["length"] == 2048 for r in packed if r["piece"] > 0)
    filled = {}
    for r in packed:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    long_ids = np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in whole[12]])
    encoding = packing.load_encoding(packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    assert encoding.decode(long_ids[:-1].tolist()) == next(r["text"] for r in docs.collect() if r["doc_id"] == 12)


def test_best_fit_closes_the_fullest():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n)[0] for n in (7, 6, 9, 4, 3)] == [0, 1, 2, 1, 3]  # the first was closed for the third
    with pytest.raises(ValueError):
        fit.place(11)


def test_fingerprints_ignore_order_and_follow_edits():
    one = fingerprints.fingerprint("a b c d\ne f\ng")
    assert one == fingerprints.fingerprint("g\na b c d\ne f") != fingerprints.fingerprint("g\na b c d\ne f\ne f")
    assert fingerprints.insert(fingerprints.fingerprint("a b c d\ne f"), "g") == one
    assert fingerprints.insert(one, "g", -1) == fingerprints.fingerprint("a b c d\ne f")


def test_edits_take_the_next_document(docs):
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").distinct().collect()), reverse=True)
    expected = {}
    for i, (doc_id, text) in enumerate(rows):
        after, half = rows[(i + 1) % len(rows)][1], len(text) // 2
        expected[doc_id] = hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    found = fingerprints.fingerprint_edits(docs.where("doc_id is not null").distinct(), 5).collect()
    assert {r["doc_id"]: r["edited_sha256"] for r in found} == expected
    assert fingerprints.fingerprint_edits(docs).count() == docs.count()


def test_rule_counts_match_brute_force(spark, docs):
    labels = spark.createDataFrame([(5, 1), (11, 0), (None, 1), (6, None)], "doc_id long, quality int")
    for r in rules.judge_by_rules(docs, labels, new_run_dir(spark, "t")).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORDS.findall(r["text"] or "")
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert not (r["base_failed"] and r["kept"])


def linked_groups(docs):
    """The smallest id that each document reaches over pairs of sets that overlap by 85 in a hundred."""
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    group, changed = {d: d for d in sets}, True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_duplicates_match_brute_force(spark, docs):
    found = near_duplicates.find_near_duplicates(docs, new_run_dir(spark, "t")).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == linked_groups(docs)


@pytest.mark.parametrize("block", [1_000, 20])
def test_near_duplicates_around_the_threshold(spark, monkeypatch, block):
    """Made-up variants of a few texts, most pairs just below the threshold and some above it."""
    rng = np.random.default_rng(8)
    texts = []
    for family in range(3):
        base = [f"f{family}w{i}" for i in range(250)]
        for _ in range(60):
            words = base.copy()
            for at in rng.choice(250, rng.integers(1, 6), replace=False):
                words[at] = f"x{rng.integers(1 << 40)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, texts[i]) for i in rng.permutation(len(texts)).tolist()], "doc_id long, text string")
    expected = linked_groups(docs)
    assert 3 < len(set(expected.values())) < len(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    found = near_duplicates.find_near_duplicates(docs, new_run_dir(spark, "t")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    """Made-up words: 100 shingles each, 90 in common, so 82 in a hundred of the union."""
    words = [f"w{i}" for i in range(114)]
    texts = [" ".join(words[:104]), " ".join(words[10:]), " ".join(f"x{i}" for i in range(104))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {0, 2}
    for percent in (80, 85):
        size = near_duplicates.band_size(percent)
        assert (1 - (percent / 100) ** size) ** (near_duplicates.REGISTERS // size) < 1e-5


def test_corpus_decides_copies_by_row(spark):
    """Made-up texts: a row taken in twice, and an id with a copy and a text of its own."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (4, ""), (4, ""), (5, ""), (6, None), (6, None), (None, three)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, two), (3, three), (4, ""), (5, ""), (6, None)])


def test_licenses_are_found_anywhere(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    texts = [f"{filler} {t} {filler}" for t in licenses.TEMPLATES.values()] + [filler, None, "", "licensed reserved released"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["license"] for r in licenses.find_licenses(docs).collect()}
    assert found == dict(enumerate(licenses.TEMPLATES))


def test_license_versions_are_told_apart(spark):
    header = (
        "# This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License"
        " as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    )
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        header.format("program", "", 2): "GPL-2.0 header",
        header.format("program", "", 3): "GPL-3.0 header",
        header.format("library", "Lesser ", 2.1): "LGPL-2.1 header",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0 full notice",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0 full notice",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0 notice",
        "To the extent possible under law, A. B. has waived all copyright and related or neighboring rights to this.": "CC0-1.0 notice",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect())
    assert found == list(enumerate(texts.values()))


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source")
    )
    mixed = mixing.mix_sources(docs, new_run_dir(spark, "t"), {"small": 1.0, "large": 1.0})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] - 10_000) < 500 and abs(sizes["large"] - 10_000) < 500
    assert mixing.mix_sources(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_a_tiny_source_is_repeated_as_often_as_its_weight_asks(spark):
    """Columns are named like those that the mix works with."""
    rows = [(1, "x", "tiny", "own", 1.5, [0.5])] + [(i, "y" * 100, "large", "own", 1.5, [0.5]) for i in range(2, 602)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_source string, rate double, steps array<double>")
    mixed = mixing.mix_sources(docs, new_run_dir(spark, "t"), {"tiny": 1.0, "large": 1.0})
    tiny = mixed.where("source = 'tiny'")
    assert abs(tiny.count() - 30_000) < 6 * 30_000**0.5 and tiny.select("copy").distinct().count() == tiny.count()
    assert mixed.columns == [*docs.columns, "copy"] and mixed.select(*docs.columns).distinct().count() <= len(rows)
    for rate in (0.0, 0.3, 7.0, 1e4, 1e7):
        first, steps = mixing.poisson_steps(rate)
        assert steps[-1] > 1 - 1e-6 and abs(first + (1 - steps).sum() - rate) <= 1e-5 * max(1, rate)


def test_the_rule_threshold_counts_every_label():
    scores, good, bad = np.array([0.3, 0.5, 0.7, 0.9]), np.array([90, 9, 0, 1]), np.array([1, 2, 30, 67])
    assert rules.calibrate(scores, good, bad, cost=5) == pytest.approx(0.6)
    assert rules.calibrate(scores, good[::-1], bad, cost=5) == float("inf")
    assert rules.calibrate(scores, good, 0 * bad, default=0.4) == 0.4


def test_archives_round_trip(spark):
    body = "<p>" + "ä" * 600
    rows = [(1, "http://a/1", body), (2, "http://a/2", body), (3, None, None), (4, "http://a/ü\r\nx", "short"), (5, "u", "short")]
    folder = new_run_dir(spark, "t")
    index = web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in web_archives.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items() if r["refers_to"]} == {1: ("revisit", 2)}
    for page_id, _, html in rows:
        assert found[page_id]["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()
        assert page_id == 1 or found[page_id]["payload"] == (html or "").encode()


def test_url_rules_and_templates(spark):
    urls = [f"http://h.org/{part}/{i}" for part in ("bad", "good") for i in range(40)]
    rows = [*urls, None, "no scheme", "HTTP://X.Example.NET/en/1?q#f", "http://example.net/fr/"]
    labelled = spark.createDataFrame([(u, int("bad" in u)) for u in urls[::2]], "url string, bad int")
    pages = spark.createDataFrame([(u,) for u in rows], "url string")
    judged = url_templates.filter_urls(pages, labelled, [("net/", "block"), ("example.net/en/", "allow")], new_run_dir(spark, "t"))
    found = {r["url"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert all(found[u] == (None, "block" if "bad" in u else "allow") for u in urls)
    assert found[rows[-2]] == ("example.net/en/", "allow") and found[rows[-1]] == ("net/", "block") and None in found


def judged_urls(spark, labels, more=()):
    """The verdict of each labelled address and of ``more``, without rules."""
    labelled = spark.createDataFrame(list(labels.items()), "url string, bad int")
    pages = spark.createDataFrame([(u,) for u in [*labels, *more]], "url string")
    return {r["url"]: r["verdict"] for r in url_templates.filter_urls(pages, labelled, [], new_run_dir(spark, "t")).collect()}


def test_url_sections_stay_apart_among_many(spark):
    sections = ["casino", *(f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh")]
    labels = {f"http://h.org/{s}/{i}x": int(s == "casino") for s in sections for i in range(200 if s == "casino" else 2)}
    assert all(v == ("block" if "casino" in u else "allow") for u, v in judged_urls(spark, labels).items())


def test_url_sections_below_dates_are_told_apart(spark):
    labels = {f"http://h.org/2024/05/{i}/{s}/x": int(s == "casino") for s in ("casino", "news") for i in range(10, 30)}
    more = ["http://h.org/2023/01/02/casino/x", "http://h.org/2023/01/02/casino/x/y/z", "http://h.org/2023/01/02/news/y"]
    found = judged_urls(spark, labels, more)
    assert all(v == ("block" if "casino" in u else "allow") for u, v in found.items())


def test_few_url_labels_decide_nothing(spark):
    labels = {f"http://clean.org/a/{i}": int(i < 3) for i in range(40)} | {"http://one.org/a/b/c": 1}
    labels |= {f"http://few.org/a/b/{s}/d/e": int(s != "z") for s in "xyz"}
    found = judged_urls(spark, labels, ["http://one.org/a/b/d", "http://one.org/", "http://few.org/a"])
    assert set(found.values()) == {"allow"}


def test_classifiers_on_held_out_texts(spark):
    """Made-up texts: junk has symbols after each word, toxic ones hold an invented insult."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = [f"{w}{'#' * (i % 2)}" for w in rng.choice(["river", "stone", "light", "women", "muslims"], 60)]
        rows.append((i, " ".join(words + ["grumbold"] * (i % 3 == 0)), 1 - i % 2, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels, rest = docs.where("doc_id < 400").drop("text"), docs.where("doc_id >= 400")
    good = quality.score_quality(rest, quality.fit_quality(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in good)
    model = toxicity.fit_toxicity(docs, labels)
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in toxicity.score_toxicity(rest, model).collect())
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_swapped_identity_terms_keep_the_score():
    at, rows = np.array([0, 1, 0, 2, 0, 2]), np.array([0, 1, 2, 3, 4, 5])
    y, even, groups = np.array([1.0, 0, 1, 0, 1, 0]), np.ones(6), np.array([0, 1])
    free, _ = toxicity.fit_weights(at, rows, y, even, 3, groups, swap_penalty=0.0)
    held, _ = toxicity.fit_weights(at, rows, y, even, 3, groups, swap_penalty=50.0)
    assert abs(held[0] - held[1]) < 0.1 * abs(free[0] - free[1])
