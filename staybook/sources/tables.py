"""Named tables and CSV exports.

A named table is a folder under the session's table root that holds one
sub-folder per version.  Replacing a table writes a new version beside the old
ones; it counts once its files are complete.  Several jobs may replace a table at
once, and a write that stops part-way leaves the table as it was.

The last versions stay readable for results that still use them.  Older ones are
removed if this process wrote them; those of earlier runs are left to the
storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.functions.nulls import null_tokens_to_null
from staybook.session import warehouse_root
from staybook.shelter import NULL_TOKENS

# Versions of a table that stay readable.
KEPT_VERSIONS = 10

# Versions written by this process; only these may be removed again.
_written: set[str] = set()


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/{name}"


def new_version(folder: str) -> str:
    """A path for the next version of the table in ``folder``; later ones sort higher."""
    name = f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _written.add(f"{folder}/{name}")
    return f"{folder}/{name}"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit ``pattern``, in any store Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in store.globStatus(path) or ()]


def complete_versions(spark: SparkSession, folder: str, part: str = "") -> dict[str, list[str]]:
    """The complete versions of the table in ``folder``, newest first.

    With the name of a partition column as ``part``, the versions of each of its
    partitions; a version may hold some of them only.  Without one, all versions
    are listed under an empty name.
    """
    names = sorted((path.split("/")[-2] for path in _found(spark, f"{folder}/version-*/_SUCCESS")), reverse=True)
    if not part:
        return {"": [f"{folder}/{name}" for name in names]} if names else {}
    parts = defaultdict(list)
    for path in sorted(_found(spark, f"{folder}/version-*/{part}=*"), reverse=True):
        version, name = path.split("/")[-2:]
        if version in names:
            parts[name].append(f"{folder}/{version}/{name}")
    return parts


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of the table in ``folder``."""
    return next(iter(complete_versions(spark, folder).get("", ())), None)


def remove_old_versions(spark: SparkSession, folder: str, keep: int = KEPT_VERSIONS, part: str = "") -> None:
    """Removes all but the ``keep`` newest versions of a table, or of each of its
    partitions, as far as this process wrote them."""
    for paths in complete_versions(spark, folder, part).values():
        for old in paths[keep:]:
            if (old.rsplit("/", 1)[0] if part else old) in _written:
                path = spark._jvm.org.apache.hadoop.fs.Path(old)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), keep: int = KEPT_VERSIONS) -> DataFrame:
    """Write ``df`` as table ``name``, replacing any earlier version, and return
    the table read back (registered as a temporary view of the same name).  The
    last ``keep`` versions stay readable."""
    spark = df.sparkSession
    path = new_version(table_path(spark, name))
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    remove_old_versions(spark, table_path(spark, name), keep)
    return _registered(spark, name, path)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Add the rows of ``df`` to the newest version of table ``name`` and return
    the table read back.  Frames read before keep to the files they know."""
    spark = df.sparkSession
    path = _newest(spark, name)
    df.write.mode("append").parquet(path)
    return _registered(spark, name, path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read table ``name`` and register it as a temporary view."""
    return _registered(spark, name, _newest(spark, name))


def _newest(spark: SparkSession, name: str) -> str:
    path = latest_version(spark, table_path(spark, name))
    if path is None:
        raise FileNotFoundError(f"Table {name} has no complete version")
    return path


def _registered(spark: SparkSession, name: str, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(name)
    return table


def csv_export_sorted(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a headed CSV export sorted by ``order`` (ascending, nulls last).

    Every value is quoted, with inner quotes doubled, so commas, outer spaces
    and line breaks survive; nulls write as empty fields in quotes.  The global
    sort range-partitions the rows, so part files in name order hold the rows
    in sort order and no single task writes everything.
    """
    (
        df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, tokens=NULL_TOKENS) -> DataFrame:
    """Read headed CSV files with every column as text, values untrimmed, and
    missing-value tokens turned into nulls.  Multi-line fields stay off so the
    files remain splittable across tasks."""
    return null_tokens_to_null(read_csv_text(spark, path), tokens)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export back with every column as text, empty fields null.

    ``multi_line`` allows line breaks within values; each file is then read by one task."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
