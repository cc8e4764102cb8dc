"""A Merkle tree over a dataset, with a proof for every row.

Each source has a tree over its rows, and a last tree joins the sources. A row's
proof holds the siblings on its way to the root, so any single row can be
verified without the others. Proofs grow by pointer jumping: every node knows the
siblings up to some ancestor and takes over what that ancestor knows, which
doubles the distance with each join.

Digests are SHA-256 in lower-case hex.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staybook.operators.common import broadcast_if_small
from staybook.session import checkpoint_root

#: Children of a node.
ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Joins send a table to all tasks only up to about so many bytes.
BROADCAST_BYTES = 16 << 20
#: Bytes that the siblings on one level take: two digests and their place in an array.
LEVEL_BYTES = 200


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a digest and the siblings on its way up."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """A digest of all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """`rows`, written to `path` and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """Adds `place`, a row's place in its group from 0, and `size`, the rows of the group.

    Rows are dealt to tasks by ranges of group and order, so many tasks number a
    large group. They are written to `folder` first, which keeps the places when
    a task is repeated.
    """
    task = F.shiftright("at", 33)
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = _written(dealt.withColumn("at", F.monotonically_increasing_id()), f"{folder}/numbered")
    parts = dealt.groupBy(group, task.alias("task")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy(group).orderBy("task")) - F.col("n")
    parts = parts.select(group, "task", (before - F.col("start")).alias("shift"), F.sum("n").over(W.partitionBy(group)).alias("size"))
    numbered = dealt.withColumn("task", task).join(broadcast_if_small(parts, BROADCAST_BYTES // 100), [group, "task"])
    return numbered.withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "task")


def _with_siblings(nodes: DataFrame, level: int) -> DataFrame:
    """Points each node to its parent (`up_level`, `up`), with its siblings in `path`; a root points to itself.

    The first node of a run also gets the parent's digest in `above`.
    """
    root, own = F.col("size") == 1, F.col("place") % ARITY
    nodes = nodes.withColumn("up", F.expr(f"place div {ARITY}"))
    run = W.partitionBy("group", "up").orderBy("place").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    text = lambda start, n: F.array_join(F.slice("run", start, F.lit(n).cast("int")), "")
    siblings = F.struct(text(F.lit(1), own).alias("before"), text((own + 2).cast("int"), ARITY).alias("after"))
    return (
        nodes.withColumn("run", F.collect_list("digest").over(run))
        .withColumn("above", F.when(~root & (own == 0), F.sha2(F.array_join("run", ""), 256)))
        .withColumn("path", F.filter(F.array(siblings), lambda _: ~root))
        .withColumn("up_level", F.when(root, level).otherwise(level + 1))
        .drop("run")
    )


def _jump(nodes: DataFrame, ancestors: DataFrame, reach: int) -> DataFrame:
    """Adds to each node's path that of the ancestor it points to, and points it to where that one points."""
    names = {"level": "up_level", "place": "up", "path": "more", "up_level": "next_level", "up": "next"}
    known = ancestors.select("group", *[F.col(c).alias(name) for c, name in names.items()])
    known = broadcast_if_small(known, BROADCAST_BYTES // (LEVEL_BYTES * reach))
    joined = nodes.join(known, ["group", "up_level", "up"], "left")
    further = {
        "path": F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")),
        "up_level": F.coalesce("next_level", "up_level"),
        "up": F.coalesce("next", "up"),
    }
    return joined.withColumns(further).select(*nodes.columns)


def grow_trees(leaves: DataFrame, order: Sequence[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Builds a tree over the `digest` values of each `group` in `leaves`.

    While a group has several nodes, the joint digest of every three consecutive
    ones (fewer at the end) is a node of the next level. Returns the leaves with
    `path`, the siblings on every level up to the root, and a table of the roots
    (`group`, `digest`). A lone leaf is a root. Levels are written below `folder`.
    """
    spark = leaves.sparkSession
    leaves = _written(_with_siblings(number_rows(leaves, "group", order, folder), 0), f"{folder}/leaves")
    size, depth, nodes = leaves.agg(F.max("size")).first()[0] or 0, 0, leaves
    roots = leaves.filter("size = 1").select("group", "digest")
    while size > 1:
        size, depth = -(-size // ARITY), depth + 1
        parents = nodes.filter("above IS NOT NULL").select(
            "group", F.col("up").alias("place"), F.col("above").alias("digest"), F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size")
        )
        nodes = _written(_with_siblings(parents, depth), f"{folder}/inner/level={depth}")
    if not depth:
        return leaves, roots

    inner = spark.read.schema(nodes.schema.add("level", "integer")).parquet(f"{folder}/inner")
    roots = roots.union(inner.filter("size = 1").select("group", "digest"))
    inner, reach = inner.select("group", "level", "place", "size", "path", "up_level", "up"), 1
    while reach < depth:
        leaves = _jump(leaves, inner.filter(f"level = {reach} OR size = 1"), reach)
        far = _jump(inner.filter(f"level % {2 * reach} = 0 OR size = 1"), inner, reach)
        reach *= 2
        inner = _written(far, f"{folder}/reach-{reach}")
    return leaves, roots


def build_manifest(documents: DataFrame, current: Column | None = None, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Puts every row of `documents` into one tree and verifies it against the root.

    A row's digest covers `fields`. Trees are built over the rows of each
    `source` by rising `doc_id`, then over the sources in the order of their
    UTF-8 bytes, a null first. `current` is the text as it is found now (by
    default unchanged): its digest is folded with the row's siblings, and the row
    is `verified` if that gives the root. Rows with the same doc_id are ordered
    by their digests.

    Returns `doc_id`, `leaf`, `subroot` (of its source), `root`, `path`,
    `folded_root` and `verified`.
    """
    folder = f"{checkpoint_root(documents.sparkSession)}/manifest-{uuid.uuid4()}"
    columns = {name: F.col(name) for name in fields}
    found = row_digest([*(columns | {"text": F.col("text") if current is None else current}).values()])
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = documents.select("doc_id", group.alias("group"), row_digest([*columns.values()]).alias("digest"), found.alias("found"))
    leaves, subroots = grow_trees(rows, ["doc_id", "digest"], f"{folder}/sources")
    sources, roots = grow_trees(subroots.select(F.lit("").alias("group"), F.col("group").alias("source"), "digest"), ["source"], f"{folder}/top")
    tops = sources.join(F.broadcast(roots.select("group", F.col("digest").alias("root"))), "group")
    tops = tops.select(F.col("source").alias("group"), F.col("digest").alias("subroot"), "root", F.col("path").alias("more"))
    proven = leaves.join(broadcast_if_small(tops, BROADCAST_BYTES // (4 * LEVEL_BYTES)), "group").withColumn("path", F.concat("path", "more"))
    proven = proven.withColumn("folded_root", fold(F.col("found"), F.col("path")))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
