"""Breed cleaning: protect label slashes, collapse crosses, unify aliases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from staybook.shelter import (
    BREED_ALIASES,
    CROSS_MARK,
    CROSS_SUFFIX,
    PROTECTED_LABEL,
    PROTECTED_LABEL_REWRITE,
)


def protect_label_tokens(
    col: Column, token: str = PROTECTED_LABEL, replacement: str = PROTECTED_LABEL_REWRITE
) -> Column:
    """Rewrite every ``token`` (case-sensitive) so its slash is not read as a cross."""
    return F.replace(col, F.lit(token), F.lit(replacement))


def standardize_breed(cleaned: Column, aliases=BREED_ALIASES) -> Column:
    """First matching rule wins: a cross becomes its first breed plus " Mix",
    otherwise the alias rules apply (substring tests ignoring case); anything
    else, null included, passes unchanged.  Apply once: it is not idempotent."""
    lowered = F.lower(cleaned)
    expr = F.when(
        cleaned.contains(CROSS_MARK),
        F.concat(F.split_part(cleaned, F.lit(CROSS_MARK), F.lit(1)), F.lit(CROSS_SUFFIX)),
    )
    for needles, result in aliases:
        cond = reduce(lambda a, b: a & b, [lowered.contains(n) for n in needles])
        expr = expr.when(cond, F.lit(result))
    return expr.otherwise(cleaned)
