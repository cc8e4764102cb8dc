"""Prepares a text corpus for training: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps.
`run` writes the result of every stage as Parquet and reads it again for the
next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm import decontamination, language_id, near_duplicates, piece_tokens, repeated_passages
from staybook.llm.queries import read
from staybook.session import checkpoint_root


#: Documents with at least this share of their five-word shingles in common are near copies.
NEAR_COPY_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents written in one of the labelled languages."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs, NEAR_COPY_PERCENT).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document that loses every word goes."""
    cut = repeated_passages.remove_repeated_passages(docs, keep_layout=True)
    cut = cut.filter("n_removed = 0 OR n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that share no passage with the benchmark."""
    return decontamination.decontaminate(docs, read(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds each document's token ids and their places in the text."""
    model = piece_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_tokens.encode_texts(docs, model)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("piece tokens", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in `source_dir`, with files in the session's checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
