"""Column functions shared by the analyses: typed attributes, time and text helpers.

Every function maps Columns to Columns with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# As SQL text, where a backslash is written twice.
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\\z"
SECONDS_PER_DAY = 86_400


def parse_int_sql(text: str) -> str:
    """SQL: decimal integer text to bigint; null when absent, empty, non-decimal or out of range."""
    return f"(CASE WHEN {text} RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast({text} AS BIGINT) END)"


def parse_timestamp_sql(text: str) -> str:
    """SQL: ISO text such as ``2014-06-04T13:18:18.120`` to a zone-less UTC timestamp, or null."""
    return f"(CASE WHEN {text} RLIKE '{_ISO_TIME}' THEN try_cast({text} AS TIMESTAMP_NTZ) END)"


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` after truncating each timestamp to whole seconds."""
    return seconds_since_epoch(end) - seconds_since_epoch(start)


def seconds_since_epoch(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, truncated toward the past.

    Independent of the session time zone, unlike ``unix_timestamp``.
    """
    days = F.date_diff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def whole_days(seconds: Column, rounding: str = "floor") -> Column:
    """Whole 24-hour periods in a number of seconds.

    ``floor`` rounds down (2.7 days gives 2, -0.5 gives -1). ``round2`` first
    rounds the day count to two decimals, then truncates toward zero, so 2.995
    days gives 3 and -0.5 gives 0.
    """
    days = seconds / F.lit(SECONDS_PER_DAY)
    if rounding == "floor":
        return F.floor(days).cast("bigint")
    if rounding == "round2":
        return F.round(days, 2).cast("bigint")
    raise ValueError(f"unknown rounding {rounding!r}")


def month_of(ts: Column) -> Column:
    """``YYYY-MM`` of a zone-less UTC timestamp."""
    return F.date_format(ts, "yyyy-MM")


def tag_list(tags: Column) -> Column:
    """``<a><b>`` to ``[a, b]``: split at angle brackets, empty pieces dropped, order and case kept."""
    return F.when(tags.isNotNull(), F.filter(F.split(tags, "[<>]"), lambda x: x != ""))


# A kept body word: Unicode letters, digits and underscores, with at most one
# trailing line feed.
PLAIN_WORD = "\\A[\\p{L}\\p{N}_]+\\n?\\z"


def clean_body(body: Column) -> Column:
    """Keep the pieces of the body between single spaces that are plain words.

    A piece touching markup or punctuation (``<p>word``, ``model,``) is dropped
    whole; kept pieces are joined with single spaces.
    """
    pieces = F.split(body, " ")
    return F.array_join(F.filter(pieces, lambda p: p.rlike(PLAIN_WORD)), " ")
