"""Text cleaning expressions used by the staging jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.  Direction marks such as
# U+200F are not white space and survive trimming.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Host of a URL: skip an optional scheme and user info, stop at a port, path,
# query or fragment.  Case is kept and subdomains stay.
URL_HOST_PATTERN = r"(?s)^(?:.*?://)?(?:[^/?#@]*@)?([^:/?#]*)"

# Text a failed IP lookup writes in place of a geography value.
ERROR_MARKERS = ("MISSING", "INVALID", "ERROR")


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(as_column(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = as_column(c)
    return c.isNull() | (utrim(c) == "")


def non_blank_trimmed(c: Column | str) -> Column:
    """The trimmed value, or NULL when nothing is left."""
    t = utrim(c)
    return F.when(t != "", t)


def coalesce_non_blank(*cols: Column | str) -> Column:
    """First value that is not blank after trimming, itself trimmed."""
    return F.coalesce(*[non_blank_trimmed(c) for c in cols])


def normalize_id(c: Column | str) -> Column:
    """Remove one trailing '.0', so a float-exported id equals its integer text."""
    return F.regexp_replace(as_column(c), r"\.0\z", "")


def url_host(c: Column | str) -> Column:
    """Storefront host of a page URL; NULL for saved `file://` pages and NULL URLs."""
    c = as_column(c)
    return F.when(~c.startswith("file://"), F.regexp_extract(c, URL_HOST_PATTERN, 1))


def scrub_markers(c: Column | str, markers: Iterable[str] = ERROR_MARKERS) -> Column:
    """NULL when the upper-cased value contains any marker; otherwise the value unchanged."""
    c = as_column(c)
    upper = F.upper(c)
    hit = None
    for m in markers:
        cond = upper.contains(m)
        hit = cond if hit is None else (hit | cond)
    return F.when(~hit, c)
