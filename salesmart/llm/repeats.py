"""Removal of passages that repeat earlier text, byte by byte.

A byte goes if any string of 100 bytes around it also starts earlier in the
corpus.  Equal strings hold the same 32-byte stretch of least hash, so that
hash brings all places of a string together: neighbouring strings with one
least hash make a piece.  Pieces are compared by digest first, and all copies
of a piece but the earliest go.  Only the places of these earliest copies are
gathered; every document finds its other copies by itself.  Text is only moved
for earliest copies, where different pieces have one least hash: a suffix array
over the distinct shared parts then puts equal strings next to each other and
the earliest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.suffix_groups import suffix_array
from salesmart.llm.words import hash_prefixes, mix, stretch_hashes, text_blocks, text_bytes
from salesmart.sources.storage import RunFolder

REPEAT_BYTES = 100
ANCHOR_BYTES = 32
FILTER_BITS_LOG2 = 28
"""Greatest size of the filters that keep unrepeated pieces at home, 32 MB; they grow with the hashes they hold up to it."""
BLOCK_BYTES = 1 << 18
"""Text whose pieces are found at once; the hashes of larger blocks do not stay in a processor's cache."""
CHUNK_BYTES = 1 << 20
NO_ID = -(1 << 63)
MOST_PIECES = 1000
"""Different pieces with one least hash that are compared in one place; of more, the single strings are compared."""


def pieces(text: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 100-byte strings with one least hash.

    Returns the hash, row, first start and last start of each run, at how many
    places its strings hold the hash (strings can only repeat within a run that
    has several), and a digest of its text.  Least hashes are all small numbers,
    so they are spread over the whole range again, as the filters need them.
    """
    data, bounds = text_bytes(text)
    n, reach = len(data), REPEAT_BYTES - ANCHOR_BYTES + 1
    if n < REPEAT_BYTES:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64, np.uint64))
    at = np.arange(n - ANCHOR_BYTES + 1)
    sums = hash_prefixes(data)
    least = stretch_hashes(sums, at, at + ANCHOR_BYTES)
    at, width = at.astype(np.int32), 1
    while width < reach:
        step = min(width, reach - width)
        at = np.where(least[:-step] <= least[step:], at[:-step], at[step:])
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.diff(bounds)
    inside = np.zeros(n + 1, np.int64)
    long = sizes >= REPEAT_BYTES
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - REPEAT_BYTES + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[: len(least)] > 0)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    value = least[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(starts)) - 1
    place = at[starts]
    moves = np.cumsum(np.append(0, place[1:] != place[:-1]))
    return (
        mix(value[begin]), rows[begin], starts[begin] - bounds[rows[begin]], starts[last] - bounds[rows[begin]],
        moves[last] - moves[begin] + 1, stretch_hashes(sums, starts[begin], starts[last] + REPEAT_BYTES),
    )


def repeated_strings(parts: list[bytes], order: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(part, first start, last start) of the strings in `parts` that also start earlier.

    Row k of `order` holds the document, row and byte at which part k starts.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    begins = ends - [len(p) for p in parts]
    counts = ends - begins - REPEAT_BYTES + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    hashes = stretch_hashes(hash_prefixes(data), starts, starts + REPEAT_BYTES)
    _, inverse, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = seen[inverse] > 1
    # Shared strings in a row make a stretch; stretches that many pieces have in common are sorted once.
    edge = np.flatnonzero(shared & ~(np.append(False, shared[:-1]) & np.append(False, owner[1:] == owner[:-1])))
    stop = np.flatnonzero(shared & ~(np.append(shared[1:], False) & np.append(owner[1:] == owner[:-1], False)))
    stretches: dict[bytes, list[tuple[int, int]]] = {}
    for a, b in zip(edge, stop):
        part = owner[a]
        offset = int(starts[a] - begins[part])
        stretches.setdefault(parts[part][offset : int(starts[b] - begins[part]) + REPEAT_BYTES], []).append((int(part), offset))
    if not stretches:
        return
    places = order.tolist()
    own = lambda part, offset: (places[part][0], places[part][1], places[part][2] + offset)
    earliest = {text: min(own(*f) for f in found) for text, found in stretches.items()}
    firsts = _first_places(earliest)
    for text, found in stretches.items():
        last = len(text) - REPEAT_BYTES
        for part, offset in found:
            here = own(part, offset)
            if text not in firsts:
                if here != earliest[text]:
                    yield part, offset, offset + last
                continue
            kept = firsts[text]
            again = (kept[:, :2] != here[:2]).any(axis=1) | (kept[:, 2] != here[2] + np.arange(len(kept)))
            change = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
            for a, b in zip(change[::2], change[1::2]):
                yield part, offset + int(a), offset + int(b) - 1


def _first_places(earliest: dict[bytes, tuple[int, int, int]]) -> dict[bytes, np.ndarray]:
    """Where each 100-byte string of the stretches first starts, for stretches that share strings with others.

    `earliest` holds the first place of each stretch as a whole.
    """
    all_lengths = np.array([len(s) for s in earliest])
    data = np.frombuffer(b"".join(earliest), np.uint8)
    counts = all_lengths - REPEAT_BYTES + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(all_lengths) - all_lengths - np.cumsum(counts) + counts, counts)
    _, inverse, seen = np.unique(stretch_hashes(hash_prefixes(data), starts, starts + REPEAT_BYTES), return_inverse=True, return_counts=True)
    mixed = np.bincount(owner[seen[inverse] > 1], minlength=len(counts)) > 0
    texts = [s for s, shared in zip(earliest, mixed) if shared]
    if not texts:
        return {}
    text, lengths = b"".join(texts), all_lengths[mixed]
    heads = np.cumsum(lengths) - lengths
    array = np.array(suffix_array(text), np.int64)
    stretch = np.searchsorted(heads, array, side="right") - 1
    offsets = array - heads[stretch]
    whole = offsets + REPEAT_BYTES <= lengths[stretch]
    array, stretch, offsets = array[whole], stretch[whole], offsets[whole]
    equal = stretch_hashes(hash_prefixes(np.frombuffer(text, np.uint8)), array, array + REPEAT_BYTES)
    group = np.append(0, np.cumsum(equal[1:] != equal[:-1]))
    where = np.array([earliest[t] for t in texts], np.int64)[stretch]
    where[:, 2] += offsets
    by_place = np.lexsort((where[:, 2], where[:, 1], where[:, 0], group))
    heads_of_groups = by_place[np.flatnonzero(np.append(True, np.diff(group[by_place]) > 0))]
    firsts = np.zeros((len(text), 3), np.int64)
    firsts[array] = where[heads_of_groups][group]
    return {t: firsts[h : h + len(t) - REPEAT_BYTES + 1] for t, h in zip(texts, heads)}


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed strings of a partition sorted by `least`, `string` and place.

    Pieces with one hash are looked at together.  Of single strings (without a
    `piece`), all but the first go, and those known to be `later`.
    """
    held: list[tuple] = []
    size = 0
    before = np.zeros((2, 0), np.int64)

    def removed(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (row, start, end)], ["row", "start", "end"])

    def result() -> pa.RecordBatch:
        order = np.array([h[1:4] for h in held], np.int64).reshape(-1, 3)
        found = np.array(list(repeated_strings([h[4] for h in held], order)) if held else [], np.int64).reshape(-1, 3)
        row, start = order[found[:, 0], 1], order[found[:, 0], 2]
        return removed(row, start + found[:, 1], start + found[:, 2] + REPEAT_BYTES)

    for batch in batches:
        single = batch.filter(pc.is_null(batch.column("piece")))
        if single.num_rows:
            keys = np.stack([single.column(c).to_numpy() for c in ("least", "string")])
            again = (np.diff(np.concatenate([before, keys], axis=1)) == 0).all(axis=0)
            again = np.append(np.zeros(len(keys[0]) - len(again), bool), again) | single.column("later").to_numpy(zero_copy_only=False)
            before = keys[:, -1:]
            start = single.column("start").to_numpy()[again]
            yield removed(single.column("row").to_numpy()[again], start, start + REPEAT_BYTES)
        whole = batch.filter(pc.is_valid(batch.column("piece")))
        for entry in zip(*(whole.column(c).to_pylist() for c in ("least", "id", "row", "start", "piece"))):
            if size > CHUNK_BYTES and entry[0] != held[-1][0]:
                yield result()
                held, size = [], 0
            held.append(entry)
            size += len(entry[4])
    yield result()


def _places(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One hash for each place, for `_filter`."""
    return mix(mix(row.astype(np.uint64)) + start.astype(np.uint64))


def _place_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _places(batch.column("row").to_numpy(), batch.column("start").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["least"])


def _first_copies(digest: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Index of the earliest entry of each digest; `place` gives document, row and start."""
    order = np.lexsort((*place[::-1], digest))
    return order[np.append(True, digest[order[1:]] != digest[order[:-1]])[: len(order)]]


def remove_repeats(docs: DataFrame, store: RunFolder) -> DataFrame:
    """Remove from every document the bytes that repeat earlier text.

    `docs` has the columns `id` (bigint) and `text`.  Documents come in the
    order of their ids, and strings are judged on the input, not on what is
    left of it.  Returns `id`, `n_bytes`, `n_removed`, `n_spans` (runs of
    removed bytes) and `kept`, the remaining bytes.

    Null texts are empty; texts under 100 bytes stay whole.  Rows with equal
    ids follow each other in the order they are read, rows without one come
    first.
    """
    # Stored, because the numbers depend on how Spark splits the input and several jobs refer to them.
    rows = store(docs.select(F.col("id").cast("bigint").alias("id"), "text").withColumn("row", F.monotonically_increasing_id()), "rows")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            least, _, _, _, places, _ = pieces(block.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(least, np.minimum(places, 2)).view(np.int64))], ["least"])

    repeated = _filter(rows.select("text").mapInArrow(hashes, "least bigint").groupBy("least").count().where("count > 1"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces that may repeat, each once a block, so that one which all documents hold stays rare."""
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            least, row, first, _, places, digest = pieces(block.column("text"))
            ids, numbers = (block.column(c).fill_null(NO_ID).to_numpy() for c in ("id", "row"))
            hit = np.flatnonzero(_holds(repeated.value, least))
            hit = hit[_first_copies(digest[hit], ids[row[hit]], numbers[row[hit]], first[hit])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[hit].view(np.int64)), pa.array(digest[hit].view(np.int64)), pa.array(ids[row[hit]]),
                 pa.array(numbers[row[hit]]), pa.array(first[hit], pa.int32()), pa.array(places[hit] > 1)],
                ["least", "digest", "id", "row", "start", "several"],
            )

    found = rows.mapInArrow(digests, "least bigint, digest bigint, id bigint, row bigint, start int, several boolean")
    each = found.groupBy("least", "digest").agg(F.min(F.struct("id", "row", "start")).alias("first"), F.bool_or("several").alias("several"))
    firsts = store(each.select("least", "first.row", "first.start", "several"), "firsts")

    kinds = firsts.groupBy("least").agg(F.count(F.lit(1)).alias("kinds"), F.bool_or("several").alias("several"))
    mixed, crowded = _filter(kinds.where("kinds > 1 or several")), _filter(kinds.where(F.col("kinds") > MOST_PIECES))
    earliest = _filter(firsts.select("row", "start").mapInArrow(_place_hashes, "least bigint"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Text of the earliest copies to compare, and the hash of every string in crowded ones."""
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            column = block.column("text")
            data, bounds = text_bytes(column)
            least, row, first, last, _, digest = pieces(column)
            ids, numbers = (block.column(c).fill_null(NO_ID).to_numpy() for c in ("id", "row"))
            hit = np.flatnonzero(_holds(mixed.value, least))
            hit = hit[_holds(earliest.value, _places(numbers[row[hit]], first[hit]))]
            hit = hit[_first_copies(digest[hit], ids[row[hit]], numbers[row[hit]], first[hit])]
            many = _holds(crowded.value, least[hit])

            alone, many = hit[~many], hit[many]
            whole, begin = data.tobytes(), bounds[row[alone]]
            texts = [whole[a:b] for a, b in zip(begin + first[alone], begin + last[alone] + REPEAT_BYTES)]

            counts = last[many] - first[many] + 1
            owner = np.repeat(many, counts)
            start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
            at = bounds[row[owner]] + start
            strings = stretch_hashes(hash_prefixes(data), at, at + REPEAT_BYTES) if len(at) else np.zeros(0, np.uint64)
            # A string that the block holds before goes at once; its own key keeps it out of large groups.
            later = np.ones(len(at), bool)
            later[_first_copies(strings, ids[row[owner]], numbers[row[owner]], start)] = False
            strings = np.where(later, _places(numbers[row[owner]], start), strings)

            every = np.concatenate([alone, owner])
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[every].view(np.int64)), pa.array(ids[row[every]]), pa.array(numbers[row[every]]),
                 pa.array(np.concatenate([first[alone], start])), pa.array(texts + [None] * len(owner), pa.binary()),
                 pa.array(np.concatenate([np.zeros(len(alone), np.int64), strings.view(np.int64)])),
                 pa.array(np.concatenate([np.zeros(len(alone), bool), later]))],
                ["least", "id", "row", "start", "piece", "string", "later"],
            )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.mapInArrow(compared, "least bigint, id bigint, row bigint, start bigint, piece binary, string bigint, later boolean")
    cuts = (
        texts.repartition(parts, "least", "string").sortWithinPartitions("least", "string", "id", "row", "start")
        .mapInArrow(_find, "row bigint, start bigint, end bigint")
    )
    stays = firsts.select("row", F.col("start").cast("bigint").alias("start"), F.lit(None).cast("bigint").alias("end"))
    by_row = store(stays.unionByName(cuts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("cuts")), "cuts")
    store.release("firsts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut what `cuts` lists, and all pieces that may repeat but for the earliest copies, listed without an end."""
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            column, cuts = block.column("text"), block.column("cuts")
            data, bounds = text_bytes(column)
            least, row, first, last, _, _ = pieces(column)
            listed = cuts.flatten()
            start, end = pc.struct_field(listed, "start").to_numpy(), pc.struct_field(listed, "end")
            shift, stays = bounds[pc.list_parent_indices(cuts).to_numpy()], end.is_null().to_numpy(zero_copy_only=False)
            begin = bounds[row] + first
            copy = _holds(repeated.value, least) & ~np.isin(begin, (shift + start)[stays])
            opened = np.concatenate([begin[copy], (shift + start)[~stays]])
            closed = np.concatenate([(bounds[row] + last + REPEAT_BYTES)[copy], shift[~stays] + end.drop_null().to_numpy()])
            size = len(data) + 1
            gone = np.cumsum(np.bincount(opened, minlength=size) - np.bincount(closed, minlength=size))[:-1] > 0
            edge = gone & ~np.append(False, gone[:-1])[: len(gone)]
            heads = bounds[:-1][bounds[:-1] < len(data)]
            edge[heads] = gone[heads]
            removed, spans = (np.append(0, np.cumsum(flags))[bounds] for flags in (gone, edge))
            buffers = [None, pa.py_buffer(bounds - removed), pa.py_buffer(data[~gone])]
            kept = pa.Array.from_buffers(pa.large_binary(), len(block), buffers).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *(pa.array(np.diff(c), pa.int64()) for c in (bounds, removed, spans)), kept],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.join(by_row, "row", "left").select("id", "text", "cuts").mapInArrow(
        remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def _filter(least: DataFrame) -> Broadcast:
    """A bitmap of the hashes in column `least`, for every worker; `_holds` can be true for others, too."""
    word = F.shiftrightunsigned("least", 64 - FILTER_BITS_LOG2 + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(least, {64 - FILTER_BITS_LOG2}) & 63 as int))")
    seen = least.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words, bits = seen["word"].to_numpy(), seen["bits"].to_numpy()
    # 2 MB at least, and 16 bits or more for each hash as long as the greatest size allows it.
    size = min(max((int(np.bitwise_count(bits.view(np.uint64)).sum()) // 4).bit_length(), 18), FILTER_BITS_LOG2 - 6)
    table = np.zeros(1 << size, np.int64)
    np.bitwise_or.at(table, words >> (FILTER_BITS_LOG2 - 6 - size), bits)
    return least.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _holds(table: np.ndarray, least: np.ndarray) -> np.ndarray:
    word = least >> np.uint64(65 - len(table).bit_length())
    bit = least >> np.uint64(64 - FILTER_BITS_LOG2) & np.uint64(63)
    return (table[word.astype(np.int64)] >> bit & np.uint64(1)).astype(bool)
