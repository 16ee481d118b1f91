"""One job per operator over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bombsight.llm import (
    decontamination, fingerprints, licenses, mixing, near_duplicates, packing, quality, rules, spelling, toxicity, url_templates,
    vector_codes, web_archives,
)
from bombsight.llm.labelled import held_out
from bombsight.session import new_run_dir
from bombsight.sources.tables import read_table


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in a training sequence and a checksum of their ids."""
    pieces = packing.tokenize(read_table(spark, data_dir, "documents"))
    digest = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digest)


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the rules and the forest keep it."""
    folder = new_run_dir(spark, "rule-counts")
    judged = rules.judge_by_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), folder)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def classify_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def classify_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to, and whether it stands for the group."""
    return near_duplicates.find_near_duplicates(read_table(spark, data_dir, "documents"), new_run_dir(spark, "near-duplicates"))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated to smoothed source weights, in a globally shuffled order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), new_run_dir(spark, "mix-rates"))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    folder = new_run_dir(spark, "web-archives")
    index = web_archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return web_archives.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


#: Addresses that are decided by hand; the longest rule that fits wins.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def filter_page_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the quality known of similar addresses.

    Page addresses end in the id of the document that was taken from the page, so a labelled
    document labels its address.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    bad = read_table(spark, data_dir, "labels").where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    number = F.expr(r"try_cast(nullif(regexp_extract(url, '/([0-9]+)(?:[.][a-z]+)?/?(?:[?#].*)?$', 1), '') as bigint)")
    labelled = pages.select("url", number.alias("doc_id")).where("doc_id is not null").join(bad, "doc_id").select("url", "bad")
    judged = url_templates.filter_urls(pages, labelled, URL_RULES, new_run_dir(spark, "url-templates"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "share")


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def compress_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with its error and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.books_digest(books)))


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of which benchmark items."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids",
    )


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent long words of all documents, each with the common spelling it is a variant of."""
    return spelling.group_spellings(read_table(spark, data_dir, "documents"))
