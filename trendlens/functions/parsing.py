"""Column expressions that type the text fields of trending records.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never raise on bad text: a value that does
not read becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter is an optional sign and digits with at most one '.', and at least
# one digit; the integer part is kept (truncated toward zero).
COUNTER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# ISO-8601 instants: date, optional 'T' or space + HH:mm[:ss[.fraction]],
# optional 'Z' or +hh:mm / -hh:mm offset.  No zone means UTC.
ISO_INSTANT = (r"^(\d{4})-(\d{2})-(\d{2})"
               r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z")

# The same shape as a datetime pattern (the regular expression above decides
# which text qualifies; the pattern then reads it, rejecting impossible dates).
ISO_FORMAT = "yyyy-MM-dd[['T'][ ]HH:mm[:ss[.SSSSSSSSS]]]XXX"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# Trending day as exported: yy.dd.mm with a two-digit year in 2000-2099.
TRENDING_DAY = r"^(\d{2})\.(\d{2})\.(\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter_to_long(text: Column | str) -> Column:
    """Counter text to BIGINT: ' 4021 ' -> 4021, '12.7' -> 12, '.5' -> 0.

    Any other text ('n/a', '', '-', '1e3', out of 64-bit range) gives NULL.
    """
    t = F.trim(_col(text))
    whole = F.regexp_replace(t, r"\.\d*\z", "")            # drop the fraction
    signed = F.regexp_replace(whole, r"^([+-]?)\z", "$10")  # '', '-', '+' are zero
    return F.when(t.rlike(COUNTER_TEXT), signed.try_cast("bigint"))


def iso_to_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a TIMESTAMP instant, independent of the session zone.

    '2026-01-03T17:00:02.000Z' is 17:00:02 UTC, '2026-01-03T17:00:02-05:00'
    is 22:00:02 UTC; text in any other shape, or naming an impossible date or
    time, gives NULL.  Text without a zone is read as UTC by appending 'Z'
    before the parse, so the session time zone never applies.
    """
    t = _col(text)
    # Digits past nanoseconds cannot change the microsecond instant; drop them.
    short = F.regexp_replace(t, r"(\.\d{9})\d+", "$1")
    zoned = F.when(t.rlike(ZONE_SUFFIX), short).otherwise(F.concat(short, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(zoned, F.lit(ISO_FORMAT)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def trending_day(text: Column | str) -> Column:
    """'26.14.02' (yy.dd.mm) -> DATE 2026-02-14; other text -> NULL."""
    t = _col(text)
    iso = F.concat(F.lit("20"), F.regexp_extract(t, TRENDING_DAY, 1), F.lit("-"),
                   F.regexp_extract(t, TRENDING_DAY, 3), F.lit("-"),
                   F.regexp_extract(t, TRENDING_DAY, 2))
    return F.when(t.rlike(TRENDING_DAY), F.try_to_date(iso, "yyyy-MM-dd"))
