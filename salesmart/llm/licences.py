"""Licence texts and notices in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
in whose copyright they name.  The canonical form leaves all that out; what
remains is compared as a whole, by its SHA-256, with the known texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.licence_texts import DIGESTS, KNOWN, SPELLINGS

COPYRIGHT_LINE = (
    r"(?im)(?:^[\x20\t/*#;-]*|(?<=licen[cs]e)[\x20\t]+)"
    r"(?:copyright(?!\s+(?:holders?|owners?|notices?|statements?|licen[cs]es?|laws?|permissions?|treaty|on|or|and)\b)"
    r"|\(c\)(?!\s+(?:you|under)\b)|©|all rights reserved)"
    r".*?(?=permission is hereby granted|permission to use|redistribution and use|$)"
)
"""Whose copyright it is, up to the end of the line or the grant; not sentences of a licence that a line break cuts there."""
SIGNS = r"(?i)licen[cs]e|permission|redistribution"
"""One of these stands in every known text."""


def canonical(text: Column) -> Column:
    """Lower-case words of a text with one space between them, without copyright lines."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    return plain


def known_digests(docs: DataFrame) -> DataFrame:
    """`licence` and `digest` of the known texts: a fixed list, so it may be sent to every task."""
    known = docs.sparkSession.createDataFrame([(name, text) for name, texts in KNOWN.items() for text in texts], "licence string, text string")
    digests = docs.sparkSession.createDataFrame([(name, d) for name, found in DIGESTS.items() for d in found], "licence string, digest string")
    return known.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).union(digests).distinct()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Known licences in `docs` (`id`, `text`): a row per document, licence and place.

    Returns `id`, `licence`, `scope` (`text` where the whole document is the
    licence, `line` for a line of it) and `line`, the line's number from 0, or
    -1.  Null, empty and unlicensed documents give no rows; repeated rows are
    reported each.
    """
    whole = F.struct(F.lit(-1).alias("line"), F.col("text").alias("part"))
    lines = F.transform(F.split("text", "\n", -1), lambda part, line: F.struct(line.alias("line"), part.alias("part")))
    signed = F.filter(F.concat(F.array(whole), lines), lambda x: x["part"].rlike(SIGNS))
    parts = docs.where(F.col("text").rlike(SIGNS)).select("id", F.inline(signed))
    found = parts.withColumn("digest", F.sha2(canonical(F.col("part")), 256)).join(F.broadcast(known_digests(docs)), "digest")
    return found.select("id", "licence", F.when(F.col("line") < 0, "text").otherwise("line").alias("scope"), "line")
