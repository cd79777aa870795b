"""Packing of tokenized documents into training sequences of one length.

Each partition is packed online in bounded space.  A fixed number of sequences
is open at a time.  What is left of a document after its full sequences goes
into the open one that it fills best; when none has room, the fullest is
topped up with the head of the document and emitted.  Leftovers are merged at
the end, so a partition's sequences hold no padding but what rounds the last
ones to a power of two, which is none.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.llm.words import text_blocks, text_bytes

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 32
END_ID = 0
CACHED_PIECES = 1_000_000
"""Stretches whose ids a task remembers, about 200 bytes each."""
BLOCK_BYTES = 1 << 22
"""Text encoded at once; the more, the fewer stretches are looked up again."""
_PART_SHIFT = 40

PIECE_SCHEMA = (
    "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


_WIDE_SPACES = [c for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_WIDE_SPACE_ENDS = np.array(sorted({int.from_bytes(c.encode()[-2:], "big") for c in _WIDE_SPACES}), np.uint16)

_CLASS = np.zeros(256, np.uint8)
"""Letters, digits and signs of ASCII; 0 for all else and for the apostrophe, which goes with the letters after it."""
for _c in map(chr, range(33, 127)):
    _CLASS[ord(_c)] = 0 if _c == "'" else 1 if _c.isalpha() else 2 if _c.isdigit() else 3


def stretch_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes may be cut for encoding.

    That is at each row, between a visible character and white space, and
    between letters, digits and signs.
    """
    kind, cuts = _CLASS[data], np.zeros(len(data), bool)
    space = (data == 32) | (data == 9) | (data == 10) | (data == 13)
    cuts[1:] = space[1:] & (data[:-1] > 32)
    at = np.flatnonzero(cuts)
    at = at[data[at - 1] >= 0x80]
    cuts[at[np.isin(data[at - 2].astype(np.uint16) << 8 | data[at - 1], _WIDE_SPACE_ENDS)]] = False
    cuts[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    cuts[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cuts)


class PieceEncoder:
    """Token ids of text columns, remembering the ids of single words.

    Byte-level vocabularies never join letters, digits and signs with each
    other, nor any of them with white space after it, so a text may be cut
    there and the parts encoded alone.  The vocabulary's own signs, such as
    the end of a text, have one id each wherever they are written out.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        signs = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.signs = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(signs, key=len, reverse=True))) if signs else None
        self.known: dict[bytes, bytes] = {}

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        known = self.known
        new = [p for p in parts if p not in known]
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = parts
        for part, encoding in zip(new, self.tokenizer.encode_batch([p.decode() for p in new], add_special_tokens=False)):
            known[part] = np.array(encoding.ids, "<u4").tobytes()
        return [known[p] for p in parts]

    def _sign_starts(self, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """`starts` with a stretch of its own for each sign of the vocabulary."""
        found = [m.span() for m in self.signs.finditer(memoryview(data))] if self.signs and len(data) else []
        for begin, end in found:
            if np.searchsorted(bounds, begin, side="right") == np.searchsorted(bounds, end, side="left"):  # within one row
                starts = starts[(starts <= begin) | (starts >= end)]
                starts = np.union1d(starts, [begin, end] if end < len(data) else [begin])
        return starts

    def __call__(self, text: pa.Array) -> list[np.ndarray]:
        """Ids of each row as little-endian unsigned 32-bit integers, with the end id; null counts as empty."""
        data, bounds = text_bytes(text)
        starts = self._sign_starts(data, bounds, stretch_starts(data, bounds))
        offsets = np.append(starts, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        distinct = parts.dictionary_encode()
        part = distinct.indices.to_numpy()
        found = self._ids(distinct.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        heads = np.cumsum(sizes) - sizes
        counts = sizes[part]
        ends = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(heads[part] - ends[:-1], counts) + np.arange(ends[-1])]
        edges = ends[np.searchsorted(starts, bounds)]
        end = np.array([END_ID], "<u4")
        return [np.concatenate([ids[a:b], end]) for a, b in zip(edges[:-1], edges[1:])]


@cache
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker, so that it reads the vocabulary once."""
    return PieceEncoder(path)


class SequencePacker:
    """Places documents, given by their token counts, into sequences.

    `add` and `finish` return pieces as (document, start, length, sequence,
    offset); pieces may come later than their document was added.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES):
        self.size, self.most = size, open_sequences
        self.open: list[list] = []  # [tokens used, [(document, start, length), ...]]
        self.emitted = 0

    def _emit(self, pieces: list[tuple]) -> list[tuple]:
        placed, offset = [], 0
        for document, start, length in pieces:
            placed.append((document, start, length, self.emitted, offset))
            offset += length
        self.emitted += 1
        return placed

    def add(self, document, tokens: int) -> list[tuple]:
        done, start = [], 0
        while tokens - start >= self.size:
            done += self._emit([(document, start, self.size)])
            start += self.size
        rest = tokens - start
        if not rest:
            return done
        fitting = [w for w in self.open if w[0] + rest <= self.size]
        if fitting:
            window = max(fitting, key=lambda w: w[0])
        elif len(self.open) < self.most:
            window = [0, []]
            self.open.append(window)
        else:
            window = max(self.open, key=lambda w: w[0])
            room = self.size - window[0]
            done += self._emit([*window[1], (document, start, room)])
            start, rest = start + room, rest - room
            window[:] = [0, []]
        window[0] += rest
        window[1].append((document, start, rest))
        if window[0] == self.size:
            self.open.remove(window)
            done += self._emit(window[1])
        return done

    def finish(self) -> list[tuple]:
        """Merge the open sequences; what fills no whole one is cut at powers of two."""
        pieces = [p for w in self.open for p in w[1]]
        left, done = sum(p[2] for p in pieces), []
        self.open = []
        while left:
            target = min(self.size, 1 << (left.bit_length() - 1))
            left -= target
            taken = []
            while target:
                document, start, length = pieces.pop(0)
                part = min(length, target)
                taken.append((document, start, part))
                target -= part
                if part < length:
                    pieces.insert(0, (document, start + part, length - part))
            done += self._emit(taken)
        return done


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Cut every document into pieces and lay them out in sequences of `size` tokens, a power of two.

    `docs` has the columns `id` (bigint) and `text`; `tokenizer` is the path of
    a byte-level vocabulary file that every worker can read.  A document is its token ids
    and an end id.  Returns per piece the document's `id`, `start` (its ids
    before the piece), `length`, `ids` (little-endian unsigned 32-bit),
    `doc_tokens`, `sequence_id` and `offset` in the sequence.

    A null or empty text is its end id alone.  Repeated rows are packed each
    for itself.  An empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = shared_encoder(tokenizer), SequencePacker(size, open_sequences)
        base = TaskContext.get().partitionId() << _PART_SHIFT

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([d[0] for d, *_ in pieces], pa.int64()),
                    pa.array([p[1] for p in pieces], pa.int64()),
                    pa.array([p[2] for p in pieces], pa.int64()),
                    pa.array([d[1][s : s + n].tobytes() for d, s, n, *_ in pieces], pa.binary()),
                    pa.array([len(d[1]) for d, *_ in pieces], pa.int64()),
                    pa.array([base + p[3] for p in pieces], pa.int64()),
                    pa.array([p[4] for p in pieces], pa.int64()),
                ],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        ready: list[tuple] = []
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            for doc_id, ids in zip(block.column("id").to_pylist(), encode(block.column("text"))):
                ready += packer.add((doc_id, ids), len(ids))
                if len(ready) >= 1000:
                    yield rows(ready)
                    ready = []
        # The worker outlives the task: what it keeps is missing to the tasks after it.
        encode.known.clear()
        yield rows(ready + packer.finish())

    return docs.select(docs["id"].cast("bigint").alias("id"), "text").mapInArrow(pack, PIECE_SCHEMA)
