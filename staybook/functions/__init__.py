"""Column -> Column expressions, all built from Spark's native functions."""

from staybook.functions.ages import age_group, age_to_days
from staybook.functions.breeds import protect_label_tokens, standardize_breed
from staybook.functions.dates import month_index, month_start, parse_event_date
from staybook.functions.nulls import null_if_token, null_tokens_to_null

__all__ = [
    "age_group", "age_to_days", "protect_label_tokens", "standardize_breed",
    "month_index", "month_start", "parse_event_date", "null_if_token", "null_tokens_to_null",
]
