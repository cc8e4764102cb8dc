"""Turning missing-value markers into real nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staybook.shelter import NULL_TOKENS


def _token_literals(tokens: Iterable[str]) -> list[Column]:
    return [F.lit(t) for t in tokens]


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS, literals: list[Column] | None = None) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else the text
    unchanged.  ``literals`` may pass the tokens as ready literal columns when
    many columns are cleaned at once."""
    if literals is None:
        literals = _token_literals(tokens)
    return F.when(col.isin(*literals), F.lit(None).cast("string")).otherwise(col)


def null_tokens_to_null(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_if_token` to every string column, keeping column order."""
    literals = _token_literals(tokens)
    return df.select(
        *[
            null_if_token(F.col(f.name), literals=literals).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
