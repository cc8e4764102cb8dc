"""Corpus jobs over the tables `documents`, `pages`, `benchmark` and `labels` of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm import decontamination, filter_audit, language_id, license_scan, manifest, near_duplicates, page_text
from staybook.llm import quality_rules, text_model, url_filter, web_archives
from staybook.llm import piece_tokens as tokens
from staybook.llm import repeated_passages as repeats
from staybook.session import checkpoint_root


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of ten or more words from the benchmark, and from which items."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max("matches.length").alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    found = repeats.remove_repeated_passages(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("removed").alias("n_passages"))


#: Hosts and paths that are always taken or always left out.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to take by their URL: by rule where one fits, else by likeness to the URLs that rules decide."""
    return url_filter.filter_urls(read(spark, source_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the rules learned from labelled documents."""
    documents = read(spark, source_dir, "documents")
    rules = quality_rules.learn_from_labels(documents, read(spark, source_dir, "labels"))
    return quality_rules.judge_documents(documents, rules)


def piece_tokens(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to verify a tokenised corpus."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = tokens.load_model(path)
    encoded = tokens.encode_texts(read(spark, source_dir, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    return tokens.decode_ids(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and reports how each page was stored."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4()}"
    web_archives.write_archives(read(spark, source_dir, "pages"), path)
    captures = web_archives.assemble_captures(web_archives.read_records(spark, path).drop("payload"))
    return captures.select(
        web_archives.page_number(F.col("response.record_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        web_archives.page_number(F.col("response.refers_to")).alias("refers_to"),
        "response.url",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones; the rest can test it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    documents = read(spark, source_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language_id.train(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page, without what surrounds it."""
    return page_text.extract_main_text(read(spark, source_dir, "pages")).select("page_id", "url", "text", "n_chars")


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document's text is under a language model of the corpus; a seventh is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    documents = read(spark, source_dir, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return text_model.score_texts(documents, documents.filter("NOT held_out"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which licences each document names or states, and how much of it is licence wording."""
    found = license_scan.scan_licenses(read(spark, source_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").cast("long").alias("first_word"),
        F.array_max("named.start").cast("long").alias("last_word"),
        joined(F.col("named.label")).alias("base_labels"),
        joined(F.concat("named.label", "accepted.label")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"),
        F.size("accepted").cast("long").alias("n_passages"),
    )


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five text filters removes at each step of every order, to choose which to use and in what order."""
    counts = filter_audit.count_failures(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return filter_audit.audit_orders(counts, "ABCD" + filter_audit.COPIES)


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A digest and a proof for every document, tested on texts of which half have lost their line breaks."""
    odd = F.crc32(F.col("doc_id").cast("string")) % 2 != 0
    current = F.when(odd, F.col("text")).otherwise(F.replace("text", F.lit("\n"), F.lit("")))
    proven = manifest.build_manifest(read(spark, source_dir, "documents"), current)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified",
        F.size("path").alias("levels"),
    )
