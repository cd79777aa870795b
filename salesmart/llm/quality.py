"""Document quality by weak supervision.

Simple rules look at one text each and vote that it is sound or junk, or
abstain.  How far each vote can be trusted is estimated from how the rules
agree over the whole corpus, by expectation-maximisation, and a document is
judged by the resulting probability instead of having to pass every rule.

The corpus enters the estimate as counts of vote patterns.  There are at most
three to the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import hash_prefixes, split_words, stretch_hashes, text_blocks, window_hashes
from salesmart.sources.storage import RunFolder

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_letters"]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
USUAL_WORDS = 2000
"""Up to this length, a fifth of the words of a text should differ."""


def _repeated(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal in their group, and which an earlier one."""
    order = np.lexsort((values, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (values[order][1:] == values[order][:-1])
    later, any_equal = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:][same]] = True
    any_equal[order[1:][same]] = True
    any_equal[order[:-1][same]] = True
    return any_equal, later


def measure(text: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each row that the rules look at; a null text counts as empty."""
    words = split_words(text)
    data, bounds, rows = words.data, words.bounds, words.rows()
    n = len(words.counts)

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    spaces = (data == 32) | ((data >= 9) & (data <= 13))
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    sums = hash_prefixes(data)
    hashes = stretch_hashes(sums, words.start, words.end)

    windows = window_hashes(hashes, WINDOW_WORDS)
    whole = rows[: len(windows)] == rows[WINDOW_WORDS - 1 :][: len(windows)] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    repeated = at[_repeated(rows[at], windows[at])[0]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW_WORDS, -1)
    repeat_words = rows[np.cumsum(edges)[:-1] > 0]

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == 10)
    line_rows = np.searchsorted(bounds, starts, side="right") - 1
    worded = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, line_rows = starts[worded], ends[worded], line_rows[worded]
    again = _repeated(line_rows, stretch_hashes(sums, starts, ends))[1]

    return {
        "n_words": words.counts,
        "word_chars": per_row(~spaces & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_rows[again], minlength=n),
        "n_repeat_words": np.bincount(repeat_words, minlength=n),
        "n_lines": np.bincount(line_rows, minlength=n),
        "n_distinct": np.bincount(rows[~_repeated(rows, hashes)[1]], minlength=n),
        "n_upper": per_row(upper),
        "n_letters": per_row(upper | lower),
    }


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        found = measure(block.column("text"))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], ["id", *MEASURES]
        )


def vote(junk: Column, sound: Column) -> Column:
    """0 for junk, 2 for sound, 1 for an abstention."""
    return F.when(junk, 0).when(sound, 2).otherwise(1)


def votes() -> list[Column]:
    """What each rule says of the measures of a document."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    symbols, capitals = share("n_symbols", "n_words"), share("n_upper", "n_letters")
    repeats, variety = share("n_repeat_words", "n_words"), share("n_distinct", "n_words")
    lines, length = share("n_dup_lines", "n_lines"), share("word_chars", "n_words")
    never = F.lit(False)
    # Words come back the more, the longer a text is: the share that must be new falls with the root of the length.
    least_variety = 0.2 * F.sqrt(F.least(F.lit(1.0), USUAL_WORDS / F.greatest(F.col("n_words"), F.lit(1))))
    return [
        vote(F.col("n_words") < MIN_WORDS, never),
        vote(symbols > 0.25, never),
        vote((capitals > 0.5) & (F.col("n_letters") > 40), never),
        vote(repeats > MAX_REPEAT_PERCENT / 100, never),
        vote((variety < least_variety) & (F.col("n_words") >= MIN_WORDS), never),
        vote((lines > 0.5) & (F.col("n_lines") > 3), never),
        vote((length > 15) | (length < 2), never),
        vote(never, (symbols <= 0.25) & (capitals <= 0.5) & (repeats <= MAX_REPEAT_PERCENT / 100) & length.between(2, 15)),
    ]


def estimate_quality(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Probability that a document with each vote pattern is sound.

    For sound and for junk documents apart, every rule has its own chance of
    each vote.  The first guess trusts any vote for junk; each turn fits the
    chances to the present probabilities and the probabilities to the chances.
    """
    sound = np.where((patterns == 0).any(axis=1), 0.1, 0.95)
    for _ in range(turns):
        weights = np.stack([1 - sound, sound]) * counts
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.zeros(len(patterns))
        for rule in range(patterns.shape[1]):
            chance = np.stack([np.bincount(patterns[:, rule], weights=w, minlength=3) for w in weights]) + 0.1
            log += np.log(chance / chance.sum(axis=1, keepdims=True))[:, patterns[:, rule]]
        sound = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return sound


def judge_quality(docs: DataFrame, store: RunFolder, least: float = 0.5) -> DataFrame:
    """Measures, probability of being sound and verdict of every document.

    `docs` has the columns `id` and `text`.  Returns `id`, the counts named in
    `MEASURES`, `base_failed` (under 20 words, or over 30% of the words in
    repeated eight-word windows), `quality` and `kept`, which holds where the
    text did not fail and `quality` reaches `least`.

    A null, empty or wordless text fails.  Rows with repeated or null ids are
    judged each on its own text.  An empty table gives an empty result.
    """
    measured = docs.select("id", "text").mapInArrow(
        _measures, f"id {dict(docs.dtypes)['id']}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    pattern = sum((v * 3**k for k, v in enumerate(votes())), F.lit(0))
    measured = store(measured.withColumn("base_failed", base_failed).withColumn("pattern", pattern), "measures")
    rules = len(votes())
    seen = measured.groupBy("pattern").count().collect()
    codes = np.array([r["pattern"] for r in seen], np.int64)
    quality = estimate_quality(codes[:, None] // 3 ** np.arange(rules) % 3, np.array([r["count"] for r in seen], float))
    known = measured.sparkSession.createDataFrame(
        [(int(c), float(q)) for c, q in zip(codes, quality)], "pattern int, quality double"
    )
    return measured.join(F.broadcast(known), "pattern").select(
        "id", *MEASURES, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept")
    )
