"""Empty tables, clashing columns and repeated rows, and what the operators promise about copies and wording of paths."""

import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from bombsight.llm import fingerprints, licenses, packing, quality, toxicity, url_templates, web_archives
from bombsight.llm.labelled import training_rows
from bombsight.session import new_run_dir

DOCS = "doc_id long, text string, source string, score string, length string, contained string, range string, term string"


def odd_rows(spark):
    """Made-up rows: nulls, an empty text, repeats, and columns named like results."""
    rows = [(1, None), (2, ""), (3, "Licensed under the MIT License."), (3, "Licensed under the MIT License."), (None, "no id")]
    return spark.createDataFrame([(i, t, None, "s", "l", "c", "r", "t") for i, t in rows], DOCS)


@pytest.mark.parametrize("rows", [0, 5])
def test_operators_take_odd_and_empty_tables(spark, rows):
    docs = odd_rows(spark).limit(rows)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 1), (3, 0, 0)], "doc_id long, quality int, toxic int")
    assert fingerprints.fingerprint_edits(docs).count() == rows
    assert licenses.find_licenses(docs).count() == (2 if rows else 0)
    assert packing.pack(packing.tokenize(docs)).count() == rows
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("score between 0 and 1").count() == rows
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("score between 0 and 1").count() == rows
    pages = docs.selectExpr("doc_id as page_id", "text as url", "text as html", "score as payload", "length as host", "range as verdict")
    known = pages.selectExpr("url", "1 as bad")
    assert url_templates.filter_urls(pages, known, [], new_run_dir(spark, "t")).where("verdict in ('allow', 'block')").count() == rows
    folder = new_run_dir(spark, "t")
    assert web_archives.read_records(web_archives.write_archives(pages, folder), folder).count() == rows


def test_corpus_stages_take_odd_rows(spark, sf0001):
    docs = odd_rows(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.pack(spark, docs, sf0001).count() == 5


def test_repeats_of_a_document_go_to_different_sequences(spark):
    """Made-up short documents, each five times; whole sequences come out together, in random order."""
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["river", "stone", "light"], n)) for n in rng.integers(3, 700, 150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts) for _ in range(5)], "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    members, order = defaultdict(list), []
    for r in packed:
        members[r["sequence_id"]].append((r["doc_id"], r["offset"], r["length"]))
        order += [r["sequence_id"]] if order[-1:] != [r["sequence_id"]] else []
    assert len(packed) == 750 and len(order) == len(members) and order != sorted(order)
    for pieces in members.values():
        assert len({doc_id for doc_id, *_ in pieces}) == len(pieces)
        assert [at for _, at, _ in pieces] == [sum(n for *_, n in pieces[:k]) for k in range(len(pieces))]
    plain = packing.pack(packing.tokenize(docs)).select("sequence_id").distinct().count()
    assert len(members) <= plain + corpus_pipeline.SPARE_SEQUENCES


def test_copies_share_a_sequence_only_when_nothing_else_fits():
    fit = packing.BestFit(10, 100, apart=2)
    taken = [fit.place(3, 1)[0] for _ in range(4)]
    assert set(taken[:2]) == set(taken[2:]) == {0, 1}
    assert fit.place(4, 2)[1] == 6 and fit.begun == 2
    plain = packing.BestFit(10, 100)
    assert [plain.place(3, 1)[0] for _ in range(4)] == [0, 0, 0, 1]


def test_best_fit_packs_as_few_sequences_as_possible():
    """Lengths that fill sequences exactly, made by cutting full ones."""
    rng = np.random.default_rng(6)
    lengths = []
    for _ in range(300):
        cuts = np.sort(rng.choice(np.arange(1, 100), 3, replace=False))
        lengths += np.diff([0, *cuts, 100]).tolist()
    fit = packing.BestFit(100, 1000)
    for n in sorted(lengths, reverse=True):
        fit.place(n)
    assert 300 <= fit.begun <= 303


def test_url_segments_with_digits_follow_their_labels(spark):
    labels = {f"http://h.org/{s}/{i}": int(s == "casino777") for s in ("casino777", "news24") for i in range(8)}
    pages = spark.createDataFrame([(u,) for u in [*labels, "http://h.org/casino777/99", "http://h.org/news24/99", "http://h.org/*/7"]], "url string")
    known = spark.createDataFrame(list(labels.items()), "url string, bad int")
    judged = {r["url"]: r for r in url_templates.filter_urls(pages, known, [], new_run_dir(spark, "t")).collect()}
    assert all(r["verdict"] == "block" for u, r in judged.items() if "casino" in u)
    assert all(r["verdict"] == "allow" for u, r in judged.items() if "news" in u)
    assert judged["http://h.org/news24/99"]["template"] == "h.org/news24/*"


def test_repeated_labelled_rows_are_learned_once(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1)], "doc_id long, toxic int")
    rows, counts = training_rows(docs, labels, "toxic", 10)
    assert sorted(map(tuple, rows.collect())) == [(1, "a", 1), (2, None, 0)] and counts == {0: 1, 1: 1}


def test_license_matches_equal_a_plain_search(spark):
    """Made-up texts of licence words in random order, with whole and damaged notices."""
    rng = np.random.default_rng(9)
    names = ["MIT", "ISC", "BSD", "GPL-2.0 header", "CC-BY-SA-4.0 full notice"]
    templates = {name: licenses.TEMPLATES[name] for name in names}
    pool = " ".join(templates.values()).replace("[", "").replace("]", "").split()
    texts = []
    for i in range(60):
        words = templates[names[i % 5]].replace("[", "").replace("]", "").split()
        for at in rng.integers(0, len(words), i % 4):
            words[at] = "other"
        texts.append(" ".join([*rng.choice(pool, 40), *words, *rng.choice(pool, 40)]))

    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = set()
    for i, text in enumerate(texts):
        for name, template in templates.items():
            own, held = shingles(template), shingles(text)
            exact = [shingles(phrase) for phrase in re.findall(r"\[([^\]]*)\]", template)]
            if len(own & held) >= 0.8 * len(own) and all(e <= held for e in exact):
                expected.add((i, name))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs, templates).collect()}
    assert found == expected and 20 < len(found) < 60
