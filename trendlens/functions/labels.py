"""Display labels for counts and ratios.

Numbers are rounded the way a browser's ``toFixed`` does it: from the exact
binary value of the double, halves up.  ``format_number`` already rounds from
the exact binary value, but breaks exact ties to even; exact ties at ``d``
decimals are the doubles ``m / 2^(d+1)`` with ``m`` odd, and for those
``format_string`` (halves up) is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(x: Column | str, decimals: int) -> Column:
    """Double -> text with exactly ``decimals`` decimals, no separators."""
    v = _col(x).cast("double") + F.lit(0.0)  # turns -0.0 into 0.0
    scaled = v * F.lit(float(2 ** (decimals + 1)))
    is_tie = (F.floor(scaled) == scaled) & (F.pmod(scaled, F.lit(2.0)) == F.lit(1.0))
    tie_text = F.format_string(f"%.{decimals}f", v)
    plain = F.regexp_replace(F.format_number(v, decimals), ",", "")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(is_tie, tie_text).otherwise(plain)


def count_label(n: Column | str) -> Column:
    """1,000,000 and up: millions with one decimal + 'M'; 1,000 and up:
    thousands + 'K'; otherwise the plain integer.  NULL stays NULL."""
    v = _col(n)
    d = v.cast("double")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(d >= 1_000_000, F.concat(fixed(d / F.lit(1_000_000.0), 1), F.lit("M")))
            .when(d >= 1_000, F.concat(fixed(d / F.lit(1_000.0), 1), F.lit("K")))
            .otherwise(v.cast("string")))


def percent_label(ratio: Column | str, decimals: int) -> Column:
    """ratio x 100 with ``decimals`` decimals and '%'; NULL stays NULL."""
    r = _col(ratio).cast("double")
    return F.when(r.isNotNull(), F.concat(fixed(r * F.lit(100.0), decimals), F.lit("%")))
