"""Scalar column expressions: rounding, hashing, URL and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    representation; reports here follow the binary half-even rule so that
    6.25 -> 6.2 and 0.35 -> 0.3 (as NumPy prints them).
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``100 * num / den`` rounded half-even; 0 when the denominator is 0."""
    share = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(rnd(share * F.lit(100.0), places), F.lit(0.0))


def hash_int(text: Column) -> Column:
    """First 8 hex digits of ``md5(text)`` read as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fraction(text: Column) -> Column:
    """``hash_int(text) / 2^32``: a reproducible uniform draw in [0, 1)."""
    return hash_int(text).cast("double") / F.lit(4294967296.0)


def strip_query(url: Column) -> Column:
    """Everything before the first ``?`` (fragments before it stay)."""
    return F.substring_index(url, "?", 1)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def utc_hour(ts: Column) -> Column:
    """Hour of day of an instant in UTC, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def time_of_day_bucket(ts: Column) -> Column:
    """Part of the day of the UTC hour h.

    morning 5 <= h < 12, afternoon 12 <= h < 17, evening 17 <= h < 21,
    night otherwise; null when the timestamp is null.
    """
    h = utc_hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when((h >= 5) & (h < 12), "morning")
        .when((h >= 12) & (h < 17), "afternoon")
        .when((h >= 17) & (h < 21), "evening")
        .otherwise("night")
    )
