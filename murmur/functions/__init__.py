"""Column expressions: epoch parsing, text cleaning and tokenising."""

from murmur.functions.text import clean_text, normalize_characters, strip_links, strip_mentions
from murmur.functions.time import (
    epoch_seconds,
    epoch_to_string,
    epoch_to_timestamp,
    utc_day,
    utc_month,
)

__all__ = [
    "clean_text",
    "normalize_characters",
    "strip_links",
    "strip_mentions",
    "epoch_seconds",
    "epoch_to_string",
    "epoch_to_timestamp",
    "utc_day",
    "utc_month",
]
