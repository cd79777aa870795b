"""Document fingerprints from the words that tell documents apart.

Words that most documents hold say nothing about a text, and words that no
other holds are mostly misspelt.  A fingerprint keeps the words between the two:
their sorted hashes are hashed together, once for all of them and once for each
of several random subsets of the lexicon.  An edit changes the subsets its
words fall into and leaves the others, so the share of equal subsets tells how
alike two texts are.  Larger subsets suit short texts, smaller ones long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import RunFolder

MOST_SHARE = 0.1
"""Words in a larger share of the documents are too common; an inverse document frequency of 2.3."""
LEAST_DOCUMENTS = 2
MOST_BROADCAST = 4_000_000
"""Words of a lexicon that every task can hold, about 100 MB; larger ones are joined by a shuffle."""
SUBSETS = 32
"""Lexicon subsets of each size."""
ENOUGH = 8
"""Subsets of one size with words in either text that make a comparison."""
THINNED = (0, 3, 6)
"""A subset holds one in 32 words of the lexicon, or of an eighth or a 64th of it: three sizes."""
ALONE = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
"""Thai, Japanese and Chinese characters: scripts without spaces between words."""
TERM = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{ALONE}]]]+|[{ALONE}]"
"""A run of letters and digits, or one character of a script without spaces."""


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case; null counts as empty."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))
    return F.transform(F.array_distinct(found), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, store: RunFolder, most_share: float = MOST_SHARE, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The words of `docs` (`terms`, an array of hashes) within the band, as the column `term`.

    Every row counts, repeated ones each time.  Few documents can leave the
    band empty; fingerprints then come from all words of a text.
    """
    most = docs.count() * most_share
    counts = docs.select(F.explode("terms").alias("term")).groupBy("term").count()
    return store(counts.where((F.col("count") >= least_documents) & (F.col("count") <= most)).select("term"), "lexicon")


def fingerprints(docs: DataFrame, words: DataFrame) -> DataFrame:
    """`id` and `fingerprint` (see `subset_hashes`) of `docs` (`id`, `terms`) under the lexicon `words`.

    A text without words of the lexicon is known by all its words, one without
    any words by none; both equal only their like.  Rows that agree in id and
    words give one row.
    """
    if words.count() <= MOST_BROADCAST:
        words = F.broadcast(words)
    # In a step of its own: beside the explode, Spark would hash all words again for each of them.
    every = docs.select("id", F.xxhash64(F.sort_array("terms")).alias("whole"), "terms")
    each = every.select("id", "whole", F.explode_outer("terms").alias("term"))
    marked = each.join(words.withColumn("known", F.lit(True)), "term", "left")
    # Half of a hash tells the words of one text apart, and half as much is shuffled.
    half = F.shiftright("term", 32).cast("int")
    held = marked.groupBy("id", "whole").agg(F.sort_array(F.collect_set(F.when(F.col("known"), half))).alias("held"))
    return held.select("id", subset_hashes(F.col("held"), F.col("whole")).alias("fingerprint"))


def divided(groups: Column, shift: int, bits: int) -> Column:
    """Each of some arrays of hashes cut into 2**bits arrays, by the bits of the hashes from `shift` on."""
    digit = lambda term: F.shiftrightunsigned(term, shift).bitwiseAND(F.lit((1 << bits) - 1))
    digits = F.sequence(F.lit(0), F.lit((1 << bits) - 1))
    return F.flatten(F.transform(groups, lambda group: F.transform(digits, lambda d: F.filter(group, lambda term: digit(term) == d))))


def subset_hashes(held: Column, whole: Column) -> Column:
    """16-bit hashes of the sorted 32-bit hashes `held`: of all, then of those in each subset, null where there are none.

    Without any, `whole` stands for the text.  The bits of a word's hash decide
    to which subsets it belongs, other ones for each size.
    """
    short = lambda value: F.shiftright(value, 48).cast("short")
    slots = F.array(short(F.when(F.size(held) > 0, F.xxhash64(held)).otherwise(whole)))
    bit = 0
    for thinned in THINNED:
        here = F.filter(held, lambda term: F.shiftrightunsigned(term, bit + 5).bitwiseAND(F.lit((1 << thinned) - 1)) == 0) if thinned else held
        subsets = F.array(here)
        for shift, bits in ((0, 2), (2, 2), (4, 1)):  # in steps, so that a word is not tested for all subsets
            subsets = divided(subsets, bit + shift, bits)
        slots = F.concat(slots, F.transform(subsets, lambda subset: F.when(F.size(subset) > 0, short(F.xxhash64(subset)))))
        bit += 5 + thinned
    return slots


def as_text(fingerprint: Column) -> Column:
    """Four hex digits for each hash of a fingerprint, dashes for none."""
    return F.array_join(F.transform(fingerprint, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h.cast("int").bitwiseAND(F.lit(0xFFFF))), 4, "0")), F.lit("----"))), "")


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among those that either has.

    The smallest subsets count of which enough have words: the fewer words share
    a hash, the closer the share comes to that of the words themselves.
    """
    pairs = F.arrays_zip(one.alias("a"), other.alias("b"))
    share = F.lit(None).cast("double")
    for level in reversed(range(len(THINNED) + 1)):
        part = F.slice(pairs, 2 + (level - 1) * SUBSETS, SUBSETS) if level else pairs
        either = F.filter(part, lambda p: p["a"].isNotNull() | p["b"].isNotNull())
        equal = F.filter(part, lambda p: p["a"] == p["b"])
        share = F.coalesce(share, F.when(F.size(either) >= (ENOUGH if level else 1), F.size(equal) / F.size(either)))
    return share
