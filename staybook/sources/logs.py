"""Reading the raw intake and outcome logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staybook.functions.nulls import null_tokens_to_null
from staybook.shelter import NULL_TOKENS


def read_log(spark: SparkSession, source_dir: str, name: str, tokens=NULL_TOKENS) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with missing-value tokens turned into nulls."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return null_tokens_to_null(raw, tokens)


def read_raw_logs(spark: SparkSession, source_dir: str, tokens=NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """The intake and outcome logs, null tokens turned into nulls."""
    return read_log(spark, source_dir, "intakes", tokens), read_log(spark, source_dir, "outcomes", tokens)
