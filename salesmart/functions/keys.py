"""Deterministic surrogate keys.

A key is the first 60 bits of the MD5 digest of its pipe-joined parts, read as
a non-negative 64-bit integer.  It never equals -1, the key of the unknown
members, and it is stable across runs, so facts written by an earlier load
stay joinable after the dimensions are rebuilt.  DuckDB reproduces it as
`('0x' || substr(md5(s), 1, 15))::BIGINT`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column


def key_text(parts: list[Column | str], null_as: str | None = None) -> Column:
    """Pipe-joined text of the parts.  A NULL part gives NULL unless `null_as` is set."""
    texts = []
    for i, p in enumerate(parts):
        t = as_column(p).cast("string")
        if null_as is not None:
            t = F.coalesce(t, F.lit(null_as))
        if i:
            texts.append(F.lit("|"))
        texts.append(t)
    return F.concat(*texts)


def hash_key(text: Column) -> Column:
    """60-bit integer fingerprint of a text."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def surrogate_key(*parts: Column | str, null_as: str | None = None) -> Column:
    """Surrogate key over the parts, in order."""
    return hash_key(key_text(list(parts), null_as))


def instant_text(ts: Column | str) -> Column:
    """Time-zone independent text of an instant: microseconds since the epoch."""
    return F.unix_micros(as_column(ts)).cast("string")
