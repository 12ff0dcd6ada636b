"""Column expressions: typing rules for staging text and vault hashes."""

from layerhouse.functions.hashing import business_key, hash_of, key_hash, keys_hash
from layerhouse.functions.parse import (
    blank_to_null,
    epoch_millis_text,
    in_year,
    in_years,
    int_text,
    label,
    money_text,
    period_text,
    strip_space,
    time_text,
    year_start,
)

__all__ = [
    "blank_to_null",
    "business_key",
    "epoch_millis_text",
    "hash_of",
    "in_year",
    "in_years",
    "int_text",
    "key_hash",
    "keys_hash",
    "label",
    "money_text",
    "period_text",
    "strip_space",
    "time_text",
    "year_start",
]
