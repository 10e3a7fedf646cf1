"""Timestamp parsing without time-zone conversion.

Every parser extracts the date and time parts with a regular expression and
builds a TIMESTAMP_NTZ with ``try_make_timestamp_ntz``, so results never depend
on the session time zone and bad text yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import clean_text, col_

# ISO date-time: 'T' or space between date and time, optional fraction.
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,9})?)$"
# Compact date-time yyyyMMddHHmmss.
COMPACT_DATETIME = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
# yyyyMMdd_HHmmss with an optional fraction of a second.
UNDERSCORE_DATETIME = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2}(?:\.\d{1,9})?)$"


def _from_parts(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
    sec = parts[5].try_cast("decimal(18,9)").cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        parts[0].try_cast("int"), parts[1].try_cast("int"), parts[2].try_cast("int"),
        parts[3].try_cast("int"), parts[4].try_cast("int"), sec)
    return F.when(text.rlike(pattern), ts)


def parse_iso(c: str | Column) -> Column:
    return _from_parts(clean_text(c), ISO_DATETIME)


def parse_compact(c: str | Column) -> Column:
    return _from_parts(clean_text(c), COMPACT_DATETIME)


def parse_underscore(c: str | Column) -> Column:
    return _from_parts(clean_text(c), UNDERSCORE_DATETIME)


def date_from_yyyymmdd(c: str | Column) -> Column:
    """Midnight of a yyyyMMdd date, NULL when invalid."""
    t = clean_text(c)
    p = r"^(\d{4})(\d{2})(\d{2})$"
    ts = F.try_make_timestamp_ntz(
        F.regexp_extract(t, p, 1).try_cast("int"), F.regexp_extract(t, p, 2).try_cast("int"),
        F.regexp_extract(t, p, 3).try_cast("int"), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(16,6)"))
    return F.when(t.rlike(p), ts)


def seconds_of_hhmmss(c: str | Column) -> Column:
    """Seconds since midnight of an HHmmss time (optional fraction), NULL when invalid."""
    t = clean_text(c)
    p = r"^(\d{2})(\d{2})(\d{2}(?:\.\d{1,9})?)$"
    h = F.regexp_extract(t, p, 1).try_cast("int")
    m = F.regexp_extract(t, p, 2).try_cast("int")
    s = F.regexp_extract(t, p, 3).try_cast("double")
    ok = t.rlike(p) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """Add a (fractional) number of seconds to a TIMESTAMP_NTZ."""
    micros = F.round(seconds * 1_000_000).cast("bigint")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros / F.lit(1_000_000))


def unparseable(raw: str | Column, parsed: Column) -> Column:
    """True when the text is present but did not parse."""
    return clean_text(col_(raw)).isNotNull() & parsed.isNull()
