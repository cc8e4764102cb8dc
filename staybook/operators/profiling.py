"""Column profiling: types, counts, frequencies, patterns and layer previews.

Value counts of a few category columns melt the table into (column_name, value)
pairs and aggregate once.  Profiles of all columns, ids and times among them,
count each column on its own.  Partial aggregation collapses hot values before
the shuffle in both.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def melt(df: DataFrame, cols: Sequence[str] | None = None, label: str | None = None) -> DataFrame:
    """Long form (relation?, column_name, value) of text columns; nulls kept."""
    cols = list(cols or df.columns)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    out = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    if label is not None:
        out = out.select(F.lit(label).alias("relation"), "*")
    return out


def _value_stats(df: DataFrame, col: str) -> DataFrame:
    """One row for a column: non_null, nulls, distinct_values, top_value, top_count."""
    freq = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()

    def total(number: Column) -> Column:
        return F.coalesce(number, F.lit(0)).cast("long")

    return freq.agg(
        total(F.sum(F.when(present, F.col("n")))).alias("non_null"),
        total(F.sum(F.when(~present, F.col("n")))).alias("nulls"),
        F.count_if(present).cast("long").alias("distinct_values"),
        F.max_by(F.col("value"), F.when(present, F.struct(F.col("n"), F.col("value")))).alias("top_value"),
        total(F.max(F.when(present, F.col("n")))).alias("top_count"),
    )


def column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every table: relation, column_name,
    data_type, non_null, nulls, distinct_values, top_value, top_count.

    Every column is counted on its own, so a task holds the distinct values of
    one column, not of all.  A columnar file is still read once in total; a
    table that is costly to work out should be written first."""
    stats = [
        _value_stats(df, c).select(
            F.lit(name).alias("relation"), F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), "*"
        )
        for name, df in tables.items()
        for i, (c, t) in enumerate(df.dtypes, 1)
    ]
    return reduce(DataFrame.union, stats).orderBy("relation", "position").drop("position")


def describe_strings(df: DataFrame) -> DataFrame:
    """Per column: count (non-null), unique, top, freq; null top and 0 freq
    for a column without values."""
    stats = column_stats({"t": df})
    return stats.select(
        "column_name",
        F.col("non_null").alias("count"),
        F.col("distinct_values").alias("unique"),
        F.col("top_value").alias("top"),
        F.col("top_count").alias("freq"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, data_type, non_null."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(t).alias("data_type"),
                    F.col(f"_c{i}").cast("long").alias("non_null"),
                )
                for i, (c, t) in enumerate(df.dtypes)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: column_name, nulls."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").cast("long").alias("nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def duplicate_rows(df: DataFrame, relation: str) -> DataFrame:
    """relation, rows, duplicate_rows (rows beyond the first of each group of
    identical rows; nulls equal to nulls)."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    ).select(F.lit(relation).alias("relation"), "rows", "duplicate_rows")


def duplicate_keys(df: DataFrame, key: str, relation: str) -> DataFrame:
    """relation, rows, distinct_ids (null counted once), duplicate_keys."""
    groups = df.groupBy(key).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").cast("long").alias("distinct_ids"),
    ).select(
        F.lit(relation).alias("relation"), "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("duplicate_keys")
    )


def value_counts(df: DataFrame, cols: Sequence[str], relation: str) -> DataFrame:
    """relation, column_name, value, count for each non-null value."""
    long = melt(df, cols, label=relation).where(F.col("value").isNotNull())
    return long.groupBy("relation", "column_name", "value").agg(F.count("*").alias("count"))


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent values of one value-count table, with their rank
    (from 1); ties broken by value.  A top-k: every task keeps its k best
    rows and one merge picks the result, so no task sees all values."""
    order = [F.desc("count"), F.col("value").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(W.orderBy(*order)))


def merged_rows(raw: DataFrame, cleaned: DataFrame, relation: str) -> DataFrame:
    """relation, raw_rows, silver_rows and their difference merged_rows, also for an empty log."""
    rows = raw.select(F.lit(True).alias("raw")).unionByName(cleaned.select(F.lit(False).alias("raw")))
    counts = rows.agg(F.count_if("raw").alias("raw_rows"), F.count_if(~F.col("raw")).alias("silver_rows"))
    return counts.select(F.lit(relation).alias("relation"), "*", (F.col("raw_rows") - F.col("silver_rows")).alias("merged_rows"))


def distinct_counts(df: DataFrame, col: str, by: str, groups: Sequence[str], name: str) -> DataFrame:
    """Exact number of distinct non-null ``col`` values for each listed value of ``by``; 0 where it has no rows."""
    found = df.where(F.col(by).isin(*groups)).groupBy(by).agg(F.count_distinct(col).alias(name))
    none = df.sparkSession.createDataFrame([(g, 0) for g in groups], f"{by} string, {name} long")
    return found.unionByName(none).groupBy(by).agg(F.max(name).alias(name))


def pattern_variants(counts: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Rows of a value-count table whose value matches a case-insensitive
    regular expression, once per matching pattern (adds column ``pattern``).
    Patterns are tested on distinct values only, after aggregation."""
    tagged = F.explode(
        F.array(*[F.when(F.col("value").rlike("(?i)" + p), F.lit(p)) for p in patterns])
    )
    return counts.select("*", tagged.alias("pattern")).where(F.col("pattern").isNotNull())


def column_agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """rows, mismatches (a null on either side disagrees), all_agree."""
    agree = F.coalesce(F.col(a) == F.col(b), F.lit(False))
    return df.agg(
        F.count("*").alias("rows"),
        F.count_if(~agree).alias("mismatches"),
    ).select("rows", "mismatches", (F.col("mismatches") == 0).alias("all_agree"))


def vocabulary_diff(left: DataFrame, right: DataFrame, col: str, labels=("left_only", "right_only")) -> DataFrame:
    """Non-null values of ``col`` found in one side only, with their counts on
    that side: side, value, count."""
    lc = left.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("count"))
    rc = right.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("count"))
    lo = lc.join(rc.select("value"), "value", "left_anti").select(F.lit(labels[0]).alias("side"), "value", "count")
    ro = rc.join(lc.select("value"), "value", "left_anti").select(F.lit(labels[1]).alias("side"), "value", "count")
    return lo.unionByName(ro)


def joint_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies of value combinations; rows with a null in ``cols`` left out."""
    return df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count("*").alias("count"))


def layer_preview(df: DataFrame, cols: Sequence[str], k: int, layer: str) -> DataFrame:
    """First k rows ordered by ``cols`` (ascending, nulls last): layer,
    position, cols.  A top-k: each task keeps k rows, then one merge."""
    order = [F.col(c).asc_nulls_last() for c in cols]
    top = df.select(*cols).orderBy(*order).limit(k)
    return top.select(
        F.lit(layer).alias("layer"),
        F.row_number().over(W.orderBy(*order)).cast("int").alias("position"),
        *cols,
    )


def describe_numeric(df: DataFrame, col: str, *more: Column) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation), max, and
    the named aggregates in ``more`` from the same pass.

    Spark's exact percentile keeps a map of distinct values to counts, so
    memory grows with the distinct values, not the rows."""
    c = F.col(col)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("_q"),
        F.max(c).alias("max"),
        *more,
    ).select(
        "*", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    ).drop("_q")
