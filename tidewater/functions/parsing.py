"""Text-to-type expressions: strict and lenient casts, dates, path segments.

Every expression here is a plain Catalyst expression, so it stays inside
whole-stage code generation and never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SHORT_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
BATCH_TIME_DASHED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?\z"
BATCH_TIME_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})(\.[0-9]{1,6})?\z"


def strict_cast(text: Column, dtype: str, what: str = "value") -> Column:
    """Cast text to a number; text that is not a number fails the job."""
    typed = text.try_cast(dtype)
    return F.when(text.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {what} to {dtype}: "), text))
                  .cast(dtype)).otherwise(typed)


def lenient_int(text: Column) -> Column:
    """Digits with an optional sign within int range, else NULL (``3.0`` is NULL)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def lenient_amount(text: Column, scale: int = 0) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal(38,{scale})"))


def short_us_date(text: Column) -> Column:
    """``M/d/yy`` with one- or two-digit month and day.

    Two-digit years 00-69 are 20yy and 70-99 are 19yy.  Impossible dates and
    any other shape (four-digit years, blanks) give NULL.
    """
    m = F.regexp_extract(text, SHORT_US_DATE, 1).try_cast("int")
    d = F.regexp_extract(text, SHORT_US_DATE, 2).try_cast("int")
    yy = F.regexp_extract(text, SHORT_US_DATE, 3).try_cast("int")
    year = F.when(yy < 70, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%02d-%02d", year, m, d)
    return F.when(text.rlike(SHORT_US_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def batch_time(segment: Column) -> Column:
    """Batch time of a batch folder name.

    Accepts ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` and ``YYYYMMDDTHHMMSS.ffffff``;
    anything else gives NULL.  The result has no time zone.
    """
    dashed = F.regexp_replace(segment, BATCH_TIME_COMPACT, "$1-$2-$3 $4:$5:$6$7")
    return F.when(dashed.rlike(BATCH_TIME_DASHED), dashed.try_cast("timestamp_ntz"))


def parent_folder(path: Column) -> Column:
    """Name of the folder a file sits in (second-to-last ``/`` segment)."""
    return F.element_at(F.split(path, "/"), -2)


def last_segment(text: Column, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(text, sep, -1)


def decode_file_path(path: Column) -> Column:
    """Undo the percent-encoding of ``_metadata.file_path`` (keeps literal ``+``)."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
