"""Runs a function over the texts of a table, batch by batch, and keeps the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staybook.llm.wordscan import pieces


def with_text_columns(
    rows: DataFrame, text: str, compute: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Adds the columns named in `schema`, computed from the column `text`.

    `compute` gets the texts of a bounded batch and returns one array per new
    column. A column of `rows` that has the name of a new one is replaced. No
    row moves to another task.
    """
    added = T.StructType.fromDDL(schema)
    kept = rows.drop(*(f.name for f in added if f.name.lower() != text.lower()))
    fields = [f for f in kept.schema if f.name not in added.names]
    where = kept.columns.index(text)

    def run(batches):
        for batch in pieces(batches, where):
            new = compute(batch.column(where))
            old = [c for c, name in zip(batch.columns, batch.schema.names) if name not in added.names]
            yield pa.RecordBatch.from_arrays([*old, *new], [f.name for f in fields] + added.names)

    return kept.mapInArrow(run, T.StructType([*fields, *added]))


def filter_texts(rows: DataFrame, text: str, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows whose text `keep` accepts, with their columns unchanged."""
    where = rows.columns.index(text)

    def run(batches):
        for batch in pieces(batches, where):
            yield batch.filter(keep(batch.column(where)))

    return rows.mapInArrow(run, rows.schema)
