"""Toxicity of texts from the spelling of their words.

A word is the bag of all its character n-grams.  Their vectors are averaged over
a few neighbouring words and go through a linear softmax with the classes clean
and toxic; vectors and softmax are trained together.  Unseen forms, compounds
and misspellings share n-grams with known words and so share their vectors.
These windows cover the whole text, and the most toxic one decides, so a score
does not fade with the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import lower_ascii, split_words, text_blocks

GRAM_SIZES = (3, 5, 7)
WINDOW_WORDS = 3
BUCKETS_LOG2 = 17
DIMENSIONS = 4
START_BIAS = 15.0
START_SPREAD = 6.0
"""Distance of the classes' mean logits in the first guess."""
MAX_ROWS_PER_CLASS = 2000
"""Labelled rows of either class that a model is fitted on, at most."""
MAX_TRAINING_CHARS = 50_000
"""Longest text that a model is fitted on; with the rows above, this bounds what the driver holds."""

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def gram_ranges(text: pa.Array) -> tuple[object, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Words of a text column, and for each n-gram size the bucket at every byte with the range of each word.

    A word's n-grams include the space on either side of it.
    """
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(pc.fill_null(text.cast(pa.large_string()), ""), empty, space)
    words = split_words(padded)
    data = np.concatenate([[np.uint8(32)], lower_ascii(words.data)])
    data[(data >= 9) & (data <= 13)] = 32

    def sizes():
        hashes, done = data.astype(np.uint64), 1
        for size in GRAM_SIZES:
            while done < size:
                hashes = hashes[:-1] * _STEP + data[done:]
                done += 1
            buckets = ((hashes ^ (hashes >> np.uint64(29))) * _STEP >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)
            yield buckets, words.start, np.maximum(words.end + 3 - size, words.start)

    return words, sizes()


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) of every window of rows whose words start at `first`, and each row's first window."""
    lengths = np.diff(first)
    counts = np.where(lengths > 0, np.maximum(lengths - WINDOW_WORDS + 1, 1), 0)
    heads = np.cumsum(counts) - counts
    start = np.arange(counts.sum()) + np.repeat(first[:-1] - heads, counts)
    return start, np.minimum(start + WINDOW_WORDS, np.repeat(first[1:], counts)), heads


class WordModel:
    """Average of n-gram vectors and a linear softmax over two classes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, DIMENSIONS)).astype(np.float32)
        self.weights = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.array([START_BIAS / 2, -START_BIAS / 2], np.float32)

    def fit(self, texts: list[list[str]], toxic: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.02) -> None:
        """Train on documents given as their words in order, in steps scaled by past gradients.

        A document teaches through its most toxic window.
        """
        words = sorted({w for t in texts for w in t})
        if not words or not toxic.any() or toxic.all():
            return
        number = {w: k for k, w in enumerate(words)}
        grams, owners = [], []
        _, sizes = gram_ranges(pa.array(words, pa.large_string()))
        for buckets, first, last in sizes:
            counts = last - first
            owners.append(np.repeat(np.arange(len(words)), counts))
            grams.append(buckets[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
        order = np.argsort(np.concatenate(owners), kind="stable")
        grams = np.concatenate(grams)[order]
        counts = np.bincount(np.concatenate(owners), minlength=len(words))
        starts = np.cumsum(counts) - counts
        docs = [np.array([number[w] for w in t], np.int64) for t in texts]
        self._start(grams, starts, counts, docs, toxic)
        rng = np.random.default_rng(11)
        balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
        past = [np.full(x.shape, 1e-2, np.float32) for x in (self.vectors, self.weights, self.bias)]
        for _ in range(epochs):
            shuffled = rng.permutation([k for k, d in enumerate(docs) if len(d)])
            worst = self._worst_windows(grams, starts, counts, docs)[0]
            for at in range(0, len(shuffled), batch):
                chosen = shuffled[at : at + batch]
                used = np.concatenate([worst[k] for k in chosen])
                n = counts[used]
                own = grams[np.repeat(starts[used] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                sizes = np.array([counts[worst[k]].sum() for k in chosen])
                hidden = np.add.reduceat(self.vectors[own], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                logits = hidden @ self.weights + self.bias
                chance = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
                slope = (chance - toxic[chosen]) * balance[chosen]
                slopes = np.stack([-slope, slope], axis=1).astype(np.float32)
                spread = np.repeat(slopes @ self.weights.T / sizes[:, None], sizes, axis=0)
                buckets, inverse = np.unique(own, return_inverse=True)
                change = np.stack(
                    [np.bincount(inverse, weights=spread[:, d], minlength=len(buckets)) for d in range(DIMENSIONS)], axis=1
                ).astype(np.float32)
                past[0][buckets] += change**2
                self.vectors[buckets] -= rate * change / np.sqrt(past[0][buckets])
                for value, total, step in ((self.weights, past[1], hidden.T @ slopes), (self.bias, past[2], slopes.sum(axis=0))):
                    total += step**2
                    value -= 0.2 * rate * step / np.sqrt(total)

    def _worst_windows(self, grams, starts, counts, docs) -> tuple[list[np.ndarray], np.ndarray]:
        """Words of the most toxic window of each document, and its logit without the bias."""
        table = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)
        sums = np.add.reduceat(table[grams], starts)
        found, logits = [], np.full(len(docs), -np.inf)
        for k, words in enumerate(docs):
            first, last, _ = windows(np.array([0, len(words)]))
            total, count = (np.concatenate([[0], np.cumsum(x[words])]) for x in (sums, counts))
            means = (total[last] - total[first]) / (count[last] - count[first])
            best = int(np.argmax(means)) if len(means) else 0
            found.append(words[best : best + WINDOW_WORDS])
            logits[k] = means[best] if len(means) else -np.inf
        return found, logits

    def _start(self, grams, starts, counts, docs, toxic) -> None:
        """First guess: lay the vectors along one direction by how much likelier their n-gram is in toxic texts."""
        seen = np.zeros((2, 1 << BUCKETS_LOG2))
        for words, label in zip(docs, toxic):
            words = np.unique(words)
            n = counts[words]
            own = grams[np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            seen[int(label), np.unique(own)] += 1
        shares = (seen + 1) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2)
        self.vectors[:, 0] += np.where(seen.sum(axis=0) > 0, np.log(shares[1] / shares[0]), 0)
        self.weights[0] = -0.5, 0.5
        logits = self._worst_windows(grams, starts, counts, docs)[1]
        filled = np.isfinite(logits)
        if not (filled & toxic).any() or not (filled & ~toxic).any():
            return
        low, high = np.median(logits[filled & ~toxic]), np.median(logits[filled & toxic])
        scale = START_SPREAD / max(high - low, 0.1)
        self.weights *= scale
        self.bias[:] = scale * (low + high) / 4, -scale * (low + high) / 4

    def scorer(self):
        """A function from a text column to the score of each row.

        The softmax is linear, so each vector enters a score through one number.
        """
        table = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)
        bias = float(self.bias[1] - self.bias[0])

        def score(text: pa.Array) -> np.ndarray:
            words, sizes = gram_ranges(text)
            total, count = np.zeros(len(words.start)), np.zeros(len(words.start))
            for buckets, first, last in sizes:
                sums = np.concatenate([[0.0], np.cumsum(table[buckets])])
                total += sums[np.minimum(last, len(buckets))] - sums[np.minimum(first, len(buckets))]
                count += last - first
            first, last, heads = windows(words.first)
            total, count = (np.concatenate([[0.0], np.cumsum(x)]) for x in (total, count))
            logits = (total[last] - total[first]) / np.maximum(count[last] - count[first], 1) + bias
            result, filled = np.zeros(len(text)), words.counts > 0
            if filled.any():
                result[filled] = 1 / (1 + np.exp(np.clip(-np.maximum.reduceat(logits, heads[filled]), -500, 500)))
            return result

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_ROWS_PER_CLASS, longest: int = MAX_TRAINING_CHARS) -> WordModel:
    """Fit a model on the texts of `docs` (`id`, `text`) that `labels` (`id`, `toxic`: 0 or 1) marks.

    Of either class, the `most` labelled ids with the least hashes are chosen
    from the labels alone; only their texts are looked up and go to the driver.
    Chosen rows without text, or with more than `longest` characters, teach
    nothing; without texts of both classes the model keeps its first guess,
    which is clean.
    """
    classes = [
        labels.where((F.col("toxic") == label) & F.col("id").isNotNull()).select("id", "toxic").orderBy(F.xxhash64("id"), "id").limit(most)
        for label in (0, 1)
    ]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))
    sample = docs.where(F.char_length("text") <= longest).join(chosen, "id").orderBy("toxic", F.xxhash64("id"), "id")
    found = sample.select("text", "toxic").toArrow()
    # Equal words share one object, which keeps the memory near that of the distinct words.
    same: dict[str, str] = {}
    texts = [[same.setdefault(w, w) for w in WORD.findall(text.as_py())] for text in found.column("text")]
    model = WordModel()
    model.fit(texts, found.column("toxic").to_numpy().astype(bool))
    return model


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """`id` and `score` (0 to 1) of every row of `docs` (`id`, `text`); texts without words score 0."""
    score = model.scorer()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(score(block.column("text")))], ["id", "score"])

    return docs.select("id", "text").mapInArrow(scores, f"id {dict(docs.dtypes)['id']}, score double")
