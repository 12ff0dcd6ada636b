"""Data Vault hash keys and hashdiffs.

A hash is the lower-case hex MD5 of the values' texts joined by ``||``; each
value is trimmed first, and a NULL or empty value stands as ``^^`` (so that
``concat_ws`` cannot silently skip it). Timestamps are written as
``yyyy-MM-dd HH:mm:ss``; decimal(20,2) values keep their two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

from layerhouse.functions.parse import blank_to_null, strip_space

SEPARATOR = "||"
NULL_TOKEN = "^^"


def hash_text(c: Column, data_type=None) -> Column:
    """The text a value contributes to a hash."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        # Not date_format, which passes through the session time zone.
        text = F.substring_index(c.cast("string"), ".", 1)
    elif isinstance(data_type, DecimalType):
        text = c.cast("decimal(38,2)").cast("string")
    else:
        text = c.cast("string")
    text = strip_space(text)
    return F.when(text.isNull() | (text == ""), F.lit(NULL_TOKEN)).otherwise(text)


def hash_of(*parts: Column | tuple[Column, object]) -> Column:
    """MD5 over the given values; a part may be ``(column, data_type)``."""
    texts = []
    for p in parts:
        if isinstance(p, tuple):
            texts.append(hash_text(p[0], p[1]))
        else:
            texts.append(hash_text(p))
    return F.md5(F.concat_ws(SEPARATOR, *texts))


def packed(*hashes: str) -> dict[str, Column]:
    """Hash columns as 16 bytes instead of 32 digits, for joins and grouping.

    Keys that are no hexadecimal number stand as their own bytes."""
    return {name: F.coalesce(F.unhex(name), F.encode(name, "UTF-8")) for name in hashes}


def unpacked(*hashes: str) -> dict[str, Column]:
    """The digits of packed hash columns."""
    return {name: F.lower(F.hex(name)) for name in hashes}


def business_key(c: Column) -> Column:
    """A business key as trimmed text; empty counts as NULL."""
    return blank_to_null(c.cast("string"))


def key_hash(key: Column) -> Column:
    """Hash of one business key, NULL when the key is NULL."""
    return F.when(key.isNotNull(), hash_of(key))


def keys_hash(*keys: Column) -> Column:
    """Hash of several business keys, NULL when any of them is NULL."""
    all_present = None
    for k in keys:
        cond = k.isNotNull()
        all_present = cond if all_present is None else (all_present & cond)
    return F.when(all_present, hash_of(*keys))
