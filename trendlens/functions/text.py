"""Text normalisation for channel names typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property, which includes the no-break
# space) plus the information separators U+001C..U+001F, as Python's
# str.strip removes them.
_EDGE_SPACE = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ...)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes once as UTF-8, as a URL path segment is decoded.

    '+' stays '+', and a '%' that starts no escape stays as it is.
    """
    t = _col(text)
    guarded = F.regexp_replace(F.regexp_replace(t, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.coalesce(F.try_url_decode(guarded), t)


def name_key(text: Column | str) -> Column:
    """Matching key of a channel title: trimmed of Unicode space, lower-cased."""
    return F.lower(strip_space(text))


def request_name(arg: Column | str) -> Column:
    """A channel name as a request names it: percent-decoded, then trimmed."""
    return strip_space(percent_decode(arg))
