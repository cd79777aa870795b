"""Documents that hold passages of a benchmark, also in paraphrase.

Passages are compared in a latent space.  A randomised singular value
decomposition of the benchmark's TF-IDF passages gives its directions, as many
as it takes to keep a good part of every passage; word weights come from the
whole corpus.  Document passages whose cosine with a benchmark passage is high
are candidates.  A candidate counts if enough of the item's words follow in the
same order in the document, its answer included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import split_words, text_blocks

PASSAGE_WORDS = 48
STEP_WORDS = 16
WEIGHT_BUCKETS_LOG2 = 16
RANK = 256
"""Directions that a decomposition starts with."""
LEAST_KEPT = 0.5
"""Length of a benchmark passage, of 1, that the directions must keep; otherwise there are more of them."""
PASSAGES_AT_ONCE = 1000
LEAST_COSINE = 0.25
LEAST_ORDERED = 0.7
ANSWER_WORDS = 6
"""An item's answer is taken to be its last words."""
LEAST_ANSWER = 0.5


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket of words occurs, and the number of documents."""
    size = 1 << WEIGHT_BUCKETS_LOG2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(size, np.int64), 0
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"))
            keys = np.unique((words.rows() << WEIGHT_BUCKETS_LOG2) | weight_buckets(words.hashes()))
            seen += np.bincount(keys & (size - 1), minlength=size)
            rows += block.num_rows
        used = np.append(np.flatnonzero(seen), size)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.append(seen[used[:-1]], rows))], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in found.collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts[:size], int(counts[size])


def weight_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WEIGHT_BUCKETS_LOG2)).astype(np.int64)


def ordered_share(item: np.ndarray, text: np.ndarray) -> float:
    """Longest common subsequence of two word sequences, relative to the first, by bits of one integer."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    whole = (1 << len(item)) - 1
    row = whole
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & whole
    return (len(item) - row.bit_count()) / len(item) if len(item) else 0.0


def passages(first: int, last: int) -> list[tuple[int, int]]:
    """Overlapping stretches that cover the words [first, last)."""
    starts = range(first, max(first + 1, last - PASSAGE_WORDS + STEP_WORDS), STEP_WORDS)
    return [(s, min(s + PASSAGE_WORDS, last)) for s in starts]


def item_blocks(rows: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of about `PASSAGES_AT_ONCE` passages; an item is never divided."""
    block, size = [], 0
    for item_id, text in rows:
        n = len(passages(0, len(text.split())))
        if block and size + n > PASSAGES_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += n
    if block:
        yield block


def leading_directions(matrix: RDD, shape: tuple[int, int], rank: int, seed: int) -> np.ndarray:
    """Orthonormal columns that span the leading right singular vectors of a distributed sparse matrix.

    A row of `matrix` is its used columns, each once, and their values.
    """
    basis = np.random.default_rng(seed).normal(size=(shape[1], rank)).astype(np.float32)
    for _ in range(2):
        shared = matrix.context.broadcast(basis)

        def product(rows: Iterator[tuple[np.ndarray, np.ndarray]], shared=shared) -> Iterator[np.ndarray]:
            total = np.zeros(shared.value.shape, np.float32)
            for columns, values in rows:
                total[columns] += np.outer(values, values @ shared.value[columns])
            yield total

        basis = np.linalg.qr(matrix.mapPartitions(product).treeReduce(np.add))[0].astype(np.float32)
        shared.unpersist()
    return basis


class LatentIndex:
    """Benchmark passages in the space of their leading singular directions."""

    def __init__(self, context: SparkContext, items: list[tuple[int, str]], weights: np.ndarray, seed: int = 5):
        self.weights = weights
        words = split_words(pa.array([t for _, t in items], pa.large_string()))
        hashes = words.hashes()
        self.ids = [i for i, _ in items]
        self.texts = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.vocabulary = np.unique(hashes)
        parts = [(k, a, b) for k, (s, e) in enumerate(zip(words.first[:-1], words.first[1:])) if e > s for a, b in passages(s, e)]
        self.items = np.array([k for k, *_ in parts], np.int64)
        rows = []
        for _, a, b in parts:
            used, times = np.unique(hashes[a:b], return_counts=True)
            values = times * weights[weight_buckets(used)]
            rows.append((np.searchsorted(self.vocabulary, used), (values / np.linalg.norm(values)).astype(np.float32)))
        matrix = context.parallelize(rows, min(context.defaultParallelism, len(rows) // RANK + 1)).cache()
        shape = len(rows), len(self.vocabulary)
        rank = min(RANK, *shape)
        while True:
            self.basis = leading_directions(matrix, shape, rank, seed)
            vectors = np.array([values @ self.basis[columns] for columns, values in rows])
            kept = np.linalg.norm(vectors, axis=1, keepdims=True)
            if rank == min(shape) or kept.min() >= LEAST_KEPT:
                break
            rank = min(2 * rank, *shape)
        matrix.unpersist()
        # By the square, so that a copy of a passage has cosine 1 whatever part of it the directions keep.
        self.vectors = vectors / np.maximum(kept, 1e-3) ** 2
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.vocabulary >> np.uint64(42)).astype(np.int64)] = True

    def search(self, text: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """(row, item number, cosine, share of the item's words in order) for every leak in a text column."""
        words = split_words(text)
        hashes = words.hashes()
        weights = self.weights[weight_buckets(hashes)]
        known = self.filter[(hashes >> np.uint64(42)).astype(np.int64)]
        column = np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[known]), len(self.vocabulary) - 1)
        column[known] = np.where(self.vocabulary[at] == hashes[known], at, -1)
        counts = np.maximum((words.counts - PASSAGE_WORDS + STEP_WORDS - 1) // STEP_WORDS + 1, 1) * (words.counts > 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        start = words.first[rows] + STEP_WORDS * (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts))
        end = np.minimum(start + PASSAGE_WORDS, words.first[rows + 1])
        energy = np.concatenate([[0.0], np.cumsum(weights.astype(np.float64) ** 2)])
        shared = np.concatenate([[0.0], np.cumsum(np.where(known, weights, 0).astype(np.float64) ** 2)])
        # Words that the benchmark lacks add nothing to a cosine, so most passages need no projection.
        near = np.flatnonzero(shared[end] - shared[start] >= 0.8 * LEAST_COSINE**2 * (energy[end] - energy[start]))
        found: dict[tuple[int, int], tuple[float, float]] = {}
        at_once = max(1, 512 * RANK // self.basis.shape[1])
        for at in range(0, len(near), at_once):
            chosen = near[at : at + at_once]
            lengths = end[chosen] - start[chosen]
            members = np.repeat(start[chosen] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            owners = np.repeat(np.arange(len(chosen)), lengths)[column[members] >= 0]
            members = members[column[members] >= 0]
            vectors = np.zeros((len(chosen), self.basis.shape[1]), np.float32)
            if len(members):
                heads = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
                vectors[owners[heads]] = np.add.reduceat(weights[members, None] * self.basis[column[members]], heads, axis=0)
            norms = np.sqrt(energy[end[chosen]] - energy[start[chosen]])
            cosines = np.minimum(vectors @ self.vectors.T / np.maximum(norms, 1e-9)[:, None], 1)
            for k, part in np.argwhere(cosines >= LEAST_COSINE):
                row, item = int(rows[chosen[k]]), int(self.items[part])
                whole = self.texts[item]
                a = max(words.first[row], start[chosen[k]] - len(whole))
                b = min(words.first[row + 1], end[chosen[k]] + len(whole))
                share = ordered_share(whole, hashes[a:b])
                if share < LEAST_ORDERED or ordered_share(whole[-ANSWER_WORDS:], hashes[a:b]) < LEAST_ANSWER:
                    continue
                before = found.get((row, item), (0.0, 0.0))
                found[row, item] = max(before[0], float(cosines[k, part])), max(before[1], share)
        for (row, item), (cosine, share) in found.items():
            yield row, item, cosine, share


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents (`id`, `text`) and benchmark items (`item_id`, `text`) that they hold.

    Returns `id`, `item_id`, `cosine` of the best passage and `ordered`, the
    share of the item's words found in order.  Every document is compared with
    every item; a large benchmark is taken in blocks of items.

    Null, empty and wordless texts on either side match nothing.  Repeated
    rows are reported each.  Without documents or items the result is empty.
    """
    kind = dict(docs.dtypes)["id"]
    schema = f"id {kind}, item_id bigint, cosine double, ordered double"
    seen, total = document_frequencies(docs)
    # Squared, so that common words, which any two texts share, do not make passages look alike.
    weights = np.log((total + 1) / (seen + 1)).astype(np.float32) ** 2 + np.float32(0.01)
    rows = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    result = docs.sparkSession.createDataFrame([], schema)
    context = docs.sparkSession.sparkContext
    for items in item_blocks(map(tuple, rows)):
        index = context.broadcast(LatentIndex(context, items, weights))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, "text"):
                found = list(index.value.search(block.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id").take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([index.value.ids[f[1]] for f in found], pa.int64()),
                        pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64()),
                    ],
                    ["id", "item_id", "cosine", "ordered"],
                )

        result = result.union(docs.select("id", "text").mapInArrow(search, schema))
    return result
