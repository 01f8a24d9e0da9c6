"""Hashed key expressions used by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the surrogate-key macro writes for a NULL part.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def md5_concat(*cols: Column) -> Column:
    """Lower-hex MD5 of the parts joined with no separator; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-propagation of the key.
    """
    return F.md5(F.concat(*cols))


def surrogate_key(*cols: Column) -> Column:
    """Lower-hex MD5 of the parts cast to text and joined by ``-``; a NULL part
    becomes a fixed token, so the key itself is never NULL."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def key_timestamp_text(ts: Column) -> Column:
    """Millisecond text of a timestamp, the form used inside surrogate keys."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def hash_identifier(col: Column) -> Column:
    """Lower-hex MD5 of an identifier (user ids are never landed in clear)."""
    return F.md5(col)
