"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors, in integers, so
that every split of the data gives the same codes.  A round does only the work
that can change an answer: a part whose entry stayed where it was keeps its
stored distance and looks at the entries that moved; other parts look at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vectors import finite, from_binary, longest, matrix, to_binary
from salesmart.sources.storage import RunFolder

PARTS = 4
ENTRIES = 256
"""Entries of a codebook; a part's code is one byte."""
ROUNDS = 4
SCALE = 1024
MOST = 1 << 26
"""Greatest magnitude of an integer component; distances then fit 64 bits for parts of up to 500 components."""
BLOCK_ROWS = 4096


@dataclass
class Codebooks:
    entries: np.ndarray
    """Integer components by part, entry and place in the part."""
    moved: np.ndarray
    """By part and entry: whether the last round changed it."""


def integers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Components as whole multiples of 1 / `scale`, rounded down."""
    return np.clip(np.floor(vectors * scale), -MOST, MOST).astype(np.int32)


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry."""
    if not len(entries):
        return np.zeros((len(rows), 0), np.int64)
    largest = float(max(np.abs(rows).max(initial=0), np.abs(entries).max()))
    if 4 * rows.shape[1] * largest**2 < 2**53:
        # All sums are whole numbers that doubles hold exactly.
        x, y = rows.astype(np.float64), entries.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)
    found = np.zeros((len(rows), len(entries)), np.int64)
    for k in range(rows.shape[1]):
        found += (rows[:, k, None].astype(np.int64) - entries[None, :, k]) ** 2
    return found


def nearest(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring `entry` and `distance` of one part up to date after the entries marked `moved` changed.

    Of entries at one distance, the one with the least number counts.
    """
    lost = moved[entry]
    if lost.any():
        every = distances(rows[lost], entries)
        entry[lost] = every.argmin(axis=1)
        distance[lost] = every.min(axis=1)
    changed, stayed = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(changed) and len(stayed):
        some = distances(rows[stayed], entries[changed])
        best = some.argmin(axis=1)
        other, to_other = changed[best], some[np.arange(len(stayed)), best]
        closer = (to_other < distance[stayed]) | ((to_other == distance[stayed]) & (other < entry[stayed]))
        entry[stayed[closer]] = other[closer]
        distance[stayed[closer]] = to_other[closer]


def encode_vectors(
    vectors: DataFrame, store: RunFolder, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Fit one codebook for each of `parts` equal parts on all `vectors` and give every vector its code.

    `vectors` has the columns `id`, `vector` (an array of numbers) and `label`,
    which is handed through; further columns are ignored.  The codebooks start
    from the `entries` (256 at most) vectors with the least ids.  Returns the
    rows `id`, `label`, `code` (one byte a part) and `error` (the squared
    distance to the entries, in steps of 1 / `scale`), and the codebooks'
    integer components by part, entry and place.

    Vectors that are null or hold nulls or non-finite numbers are left out.
    Shorter vectors are filled up with zeros to the longest, and that to a
    multiple of `parts`.  Components beyond 2**26 steps count as that.  Null
    ids come last; repeated rows and ids are coded each for itself.  With fewer
    vectors than `entries`, the codebooks have one entry for each; an empty
    table gives an empty result.

    Every round is stored, so a lost executor costs its tasks of that round.
    The driver holds the codebooks only.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    usable = vectors.where(finite(F.col("vector"))).select("id", "label", "vector")
    width = max(1, -(-longest(usable) // parts))
    kinds = dict(usable.dtypes)
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = integers(matrix(first["vector"].combine_chunks(), parts * width), scale) if first.num_rows else np.zeros((0, parts * width), np.int32)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)
    size = books.shape[1]
    books = Codebooks(books, np.ones((parts, size), bool))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Integer components, entries and distances of stored rows, or of new ones without either."""
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                if "vector" in block.schema.names:
                    x = integers(matrix(block.column("vector"), parts * width), scale)
                    yield block, x, np.zeros((len(x), parts), np.uint8), np.zeros((len(x), parts), np.int64)
                else:
                    x = from_binary(block.column("x"), np.int32, parts * width)
                    yield block, x, from_binary(block.column("code"), np.uint8, parts).copy(), from_binary(block.column("distance"), np.int64, parts).copy()

    def update(x: np.ndarray, code: np.ndarray, distance: np.ndarray, now: Codebooks) -> np.ndarray:
        places = x.reshape(-1, parts, width)
        for part in range(parts):
            entry, far = code[:, part].astype(np.int64), distance[:, part].copy()
            nearest(places[:, part], now.entries[part], now.moved[part], entry, far)
            code[:, part], distance[:, part] = entry, far
        return places

    names = ["id", "label", "x", "code", "distance", "entry", "sums"]
    schema = f"id {kinds['id']}, label {kinds['label']}, x binary, code binary, distance binary, entry int, sums array<bigint>"

    def one_round(now: Codebooks):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The rows with their new entries, then what the task's parts add up to at each entry."""
            total, kind = np.zeros((parts * size, width + 1), np.int64), None
            for block, x, code, distance in read(batches):
                places = update(x, code, distance, now)
                for part in range(parts):
                    at = code[:, part].astype(np.int64) + part * size
                    np.add.at(total, at, np.column_stack([places[:, part], np.ones(len(x), np.int64)]))
                n, kind = len(x), [block.column(c).type for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("label"), to_binary(x), to_binary(code), to_binary(distance),
                     pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], names,
                )
            used = np.flatnonzero(total[:, -1])
            if len(used):
                none = pa.nulls(len(used), pa.binary())
                sums = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * (width + 1), total[used].ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.nulls(len(used), k) for k in kind), none, none, none, pa.array(used, pa.int32()), sums], names
                )

        return assign

    def final(now: Codebooks):
        def code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, x, code, distance in read(batches):
                update(x, code, distance, now)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("label"), to_binary(code), pa.array(distance.sum(axis=1))], ["id", "label", "code", "error"]
                )

        return code_rows

    rows, before = usable, None
    for k in range(rounds):
        stored = store(rows.mapInArrow(one_round(books), schema), f"round-{k}")
        if before:
            store.release(before)
        before = f"round-{k}"
        sums = stored.where("entry is not null").groupBy("entry").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1))).alias("sums"))
        after = books.entries.reshape(parts * size, width).copy()
        for entry, total in sums.collect():
            after[entry] = np.array(total[:-1], np.int64) // total[-1]
        after = after.reshape(parts, size, width)
        books = Codebooks(after, (after != books.entries).any(axis=2))
        rows = stored.where("entry is null").select("id", "label", "x", "code", "distance")
    coded = rows.mapInArrow(final(books), f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")
    return coded, books.entries
