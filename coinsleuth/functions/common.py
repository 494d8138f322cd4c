"""Small generic column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def strip_ws(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970 of a timestamp (with or without time zone; the session is UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_seconds(c.cast("timestamp"))


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (floor), as int."""
    secs = epoch_seconds(later) - epoch_seconds(earlier)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")


def sum_decimal(c: Column | str, type_: str = "decimal(20,8)") -> Column:
    """Sum of a decimal column, 0 when no row contributes, narrowed back to ``type_``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_)


def sorted_set(c: Column) -> Column:
    """Sorted distinct non-NULL values of a group."""
    return F.array_sort(F.collect_set(c))


def hll_count(c: Column | str, lg_k: int = 14) -> Column:
    """Approximate distinct count: exact for small groups (coupon mode), about 1% error beyond."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def cast_lenient(c: Column | str, type_: str) -> Column:
    """Cast that yields NULL instead of failing on text that is not a number, on a value
    that does not fit the narrower type, or under ANSI mode."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(type_)


def landing_name(key: Column | str, suffix: Column | str) -> Column:
    """Landing file name of a request: key followed by the feed's suffix (NULL suffix: NULL)."""
    key = F.col(key) if isinstance(key, str) else key
    suffix = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.when(suffix.isNotNull(), F.concat(key, suffix))


def utc_day(epoch_s: Column | str) -> Column:
    """UTC calendar day of epoch seconds, whatever the session time zone."""
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(epoch_s: Column | str) -> Column:
    """``yyyy-MM`` of the UTC day of epoch seconds."""
    return F.date_format(utc_day(epoch_s), "yyyy-MM")
