"""Entity sampling that keeps each sampled entity's history whole.

The draw orders candidate ids by a seeded 64-bit hash of (seed, id), which is a
pseudo-random permutation fixed by the seed and independent of partitioning;
taking the first k ids of that order is a uniform draw without replacement.
Only the k drawn ids meet in one task (a top-k), never the whole id set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.dates import month_index
from staybook.operators.common import broadcast_if_small
from staybook.shelter import SAMPLE_FORCE_TEXT, SAMPLE_SEED, SAMPLE_SIZE

# Samples with more ids than this are joined back by a shuffle, not a broadcast.
MAX_BROADCAST_IDS = 1_000_000


def sample_entities(
    df: DataFrame,
    key: str = "animal_id",
    force_col: str = "breed",
    force_text: str = SAMPLE_FORCE_TEXT,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Every id with a row whose ``force_col`` contains ``force_text``
    (case-sensitive), plus a seeded draw of other ids filling up to ``n``:
    animal_id, forced.  Forced ids are all kept even beyond ``n``."""
    ids = df.where(F.col(key).isNotNull())
    has_text = F.col(force_col).contains(force_text)
    flagged = ids.groupBy(key).agg(F.coalesce(F.bool_or(has_text), F.lit(False)).alias("forced"))
    forced = flagged.where("forced")
    n_forced = ids.where(has_text).select(key).distinct().count()
    k = max(0, n - n_forced)
    fill = (
        flagged.where(~F.col("forced"))
        .orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
        .limit(k)
    )
    return forced.unionByName(fill).select(key, "forced")


def sample_histories(tables: dict[str, DataFrame], ids: DataFrame, key: str = "animal_id") -> dict[str, DataFrame]:
    """Every row of each table whose id was sampled (a semi join, repeated rows kept)."""
    keys = broadcast_if_small(ids.select(key), MAX_BROADCAST_IDS)
    return {name: df.join(keys, key, "left_semi") for name, df in tables.items()}


def sample_coverage(
    sample: DataFrame, source: DataFrame, sampled_rows: DataFrame, n: int,
    key: str = "animal_id", force_col: str = "breed", force_text: str = SAMPLE_FORCE_TEXT,
) -> DataFrame:
    """target, sample_size, forced_ids, missing_forced (forced source ids absent
    from the sampled rows), size_ok, passed."""
    forced_src = source.where(F.col(key).isNotNull() & F.col(force_col).contains(force_text)).select(key).distinct()
    missing = forced_src.join(sampled_rows.select(key), key, "left_anti")
    tagged = (
        sample.select(F.col(key), F.lit("sample").alias("_kind"))
        .unionByName(forced_src.select(F.col(key), F.lit("forced").alias("_kind")))
        .unionByName(missing.select(F.col(key), F.lit("missing").alias("_kind")))
    )
    counts = tagged.agg(
        F.count_distinct(F.when(F.col("_kind") == "sample", F.col(key))).alias("sample_size"),
        F.count_if(F.col("_kind") == "forced").alias("forced_ids"),
        F.count_if(F.col("_kind") == "missing").alias("missing_forced"),
    )
    return counts.select(
        F.lit(n).cast("long").alias("target"),
        "sample_size",
        "forced_ids",
        "missing_forced",
        (F.col("sample_size") == n).alias("size_ok"),
        ((F.col("sample_size") == n) & (F.col("missing_forced") == 0)).alias("passed"),
    )


def month_coverage(df: DataFrame, time: str, relation: str) -> DataFrame:
    """relation, months_present (distinct calendar months of the timestamps),
    months_expected (inclusive span), passed; 0, 0, true without timestamps."""
    ts = F.col(time).try_cast("timestamp_ntz")
    idx = month_index(ts)
    agg = df.agg(
        F.count_distinct(idx).alias("months_present"),
        F.coalesce(F.max(idx) - F.min(idx) + 1, F.lit(0)).cast("long").alias("months_expected"),
    )
    return agg.select(
        F.lit(relation).alias("relation"),
        F.col("months_present").cast("long"),
        "months_expected",
        (F.col("months_present") == F.col("months_expected")).alias("passed"),
    )


def history_rows(tables: dict[str, DataFrame], renames: dict[str, dict[str, str]], cols: Sequence[str]) -> DataFrame:
    """Stack several logs into one long table (relation plus ``cols``), each
    log's own column names mapped by ``renames``."""
    out = None
    for name, df in tables.items():
        mapping = renames.get(name, {})
        part = df.select(F.lit(name).alias("relation"), *[F.col(mapping.get(c, c)).alias(c) for c in cols])
        out = part if out is None else out.unionByName(part)
    return out
