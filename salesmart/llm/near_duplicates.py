"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  For every permutation both the
least and the greatest hash of the set are kept, so half the hash evaluations
give a signature of full length whose entries agree with a probability equal
to the sets' similarity.  Bands of four entries send similar documents to
common buckets; every link is then confirmed on the full sets.

Documents with equal sets are one class from the start, and a bucket first
compares its members with one centre only, which joins most copies in linear
work.  Buckets that still hold several groups are then compared in full, in
blocks of bounded size, so that no link between different texts is lost and no
group emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import mix, split_words, text_blocks, window_hashes
from salesmart.sources.storage import RunFolder

SHINGLE_WORDS = 5
PERMUTATIONS = 40
BAND_ROWS = 4


def row_shingles(text: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row.

    A row with fewer than `size` words is one shingle; a row without words has none.
    """
    words = split_words(text)
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    for first, last in zip(words.first[:-1], words.first[1:]):
        count = last - first
        if count >= size:
            yield np.unique(windows[first : last - size + 1])
        elif count:
            yield window_hashes(np.concatenate([hashes[first:last], np.full(1, count, np.uint64)]), int(count) + 1)
        else:
            yield np.zeros(0, np.uint64)


def signature_bands(sets: list[np.ndarray], permutations: int = PERMUTATIONS) -> np.ndarray:
    """Band values of non-empty sets, one row each: least and greatest hashes in groups of four."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((permutations, len(sets)), np.uint64)
    most = np.empty_like(least)
    for k, factor in enumerate(factors):
        permuted = values * factor
        permuted ^= permuted >> np.uint64(32)
        least[k] = np.minimum.reduceat(permuted, starts)
        most[k] = np.maximum.reduceat(permuted, starts)
    half = permutations // 2
    most = np.roll(most, 7, axis=0)
    bands = np.repeat(np.arange(half, dtype=np.uint64)[:, None], len(sets), axis=1)
    for part in (least[:half], least[half:], most[:half], most[half:]):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + part)
    return bands.T


def set_keys(sets: list[np.ndarray]) -> list[bytes]:
    """128-bit fingerprints of sets of hashes."""
    return [
        np.array([mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(_SECOND)).sum(dtype=np.uint64)]).tobytes() for s in sets
    ]


_SECOND = 0xD6E8FEB86659FD93


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        sets = list(row_shingles(block.column("text")))
        full = [s for s in sets if len(s)]
        bands = signature_bands(full).view(np.int64).tolist() if full else []
        keys, bands = iter(set_keys(full)), iter(bands)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        sets = list(row_shingles(block.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(set_keys(sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["set_key", "shingles"],
        )


SIGNATURE_SCHEMA = "id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
BLOCK_MEMBERS = 256
_NO_ID = (1 << 63) - 1


def reaches(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted sets."""
    if len(left) > len(right):
        left, right = right, left
    if 100 * len(left) < percent * len(right):
        return False
    place = np.minimum(np.searchsorted(right, left), len(right) - 1)
    shared = int(np.count_nonzero(right[place] == left))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _link_blocks(percent: int):
    def links(table: pa.Table) -> pa.Table:
        """Links that join the members of two blocks of a bucket, or of one block, to each other.

        A pair is compared in the first bucket that it shares, and only while
        no other link joins it.
        """
        band = table["band"][0].as_py()
        keys, joined = table["set_key"].to_pylist(), table["joined"].to_pylist()
        sides = table["side"].to_numpy()
        sets = [np.sort(x.values.to_numpy()) for x in table["shingles"]]
        bands = np.array([x.values.to_numpy() for x in table["bands"]])
        first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
        parent = list(range(len(keys)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        centre = [k for k, linked in enumerate(joined) if linked]
        for k in centre:
            parent[k] = centre[0]
        found = []
        for i in first:
            others = second if len(second) else first[first > i]
            others = others[~(bands[others, :band] == bands[i, :band]).any(axis=1)]
            for j in others:
                a, b = root(i), root(j)
                if a != b and reaches(sets[i], sets[j], percent):
                    parent[a] = b
                    found.append((int(i), int(j)))
        nodes = table["node"].combine_chunks()
        return pa.table({side: nodes.take(pa.array([f[k] for f in found], pa.int64())) for k, side in enumerate("ab")})

    return links


def similar_classes(docs: DataFrame, store: RunFolder, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    `docs` has the columns `id` (bigint) and `text`.  Two documents are linked
    when 100 * intersection >= percent * union of their sets of five-word
    shingles.  Returns a row per input row: `id`, `n_shingles` and
    `component_id`, the least id in the group.

    Null, empty and wordless texts have no shingles and stay alone; so do rows
    without an id, unless their text links them (a group's id ignores nulls).
    Repeated ids are separate documents that share their id.
    """
    read = docs.select(F.col("id").cast("bigint").alias("id"), "text")
    signatures = store(read.mapInArrow(_signatures, SIGNATURE_SCHEMA), "signatures")
    least_id = F.coalesce(F.min("id"), F.lit(_NO_ID)).alias("id")
    # Nodes order by id first, so the least node of a group holds the group's id.
    classes = store(
        signatures.where("n_shingles > 0").groupBy("set_key").agg(least_id, F.first("bands").alias("bands"))
        .select("set_key", F.struct("id", "set_key").alias("node"), "bands"),
        "classes",
    )
    member = classes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = store(
        member.groupBy("bucket").agg(
            F.count("*").alias("members"), F.min("node").alias("centre"), F.min("band").alias("band"),
            F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"),
        ).where("members > 1"),
        "buckets",
    )
    candidates = store(
        member.join(buckets.select("bucket", "centre"), "bucket").where("node != centre")
        .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(),
        "candidates",
    )
    wanted = store(candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node.*"), "wanted")
    ids = wanted.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("wanted_id"))
    sets = store(
        read.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .mapInArrow(_sets, "set_key binary, shingles array<bigint>")
        .join(wanted.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]),
        "sets",
    )
    shared = F.size(F.array_intersect("x", "y"))
    links = store(
        candidates.join(sets.select(F.col("set_key").alias("a_key"), F.col("shingles").alias("x")), F.col("a.set_key") == F.col("a_key"))
        .join(sets.select(F.col("set_key").alias("b_key"), F.col("shingles").alias("y")), F.col("b.set_key") == F.col("b_key"))
        .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"),
        "links",
    )
    rest = _compare_rest(classes, buckets, links, sets, store, percent)
    groups = connected_components(links.union(rest), store, "groups")
    # Copies share one key, so both sides are stored tables whose large partitions Spark can split.
    named = store(
        classes.select("set_key", "node").join(groups, "node", "left")
        .select("set_key", F.coalesce("component.id", "node.id").alias("least")),
        "named",
    )
    result = store(
        signatures.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select(
            "id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).when(F.col("least") != _NO_ID, F.col("least")).alias("component_id")
        ),
        "result",
    )
    store.release(*(store.written - {"result"}))
    return result


def _compare_rest(
    classes: DataFrame, buckets: DataFrame, links: DataFrame, sets: DataFrame, store: RunFolder, percent: int
) -> DataFrame:
    """Links inside buckets that have members which are not linked to the centre.

    A bucket's members are compared in pairs of blocks, each pair in a task of
    its own; a task returns fewer links than it has members.
    """
    # The same documents usually meet in several bands; the first such bucket is enough.
    once = buckets.where("members > 2").groupBy("members", "who").agg(F.min(F.struct("band", "bucket", "centre")).alias("x")).select("members", "x.*")
    member = classes.select("node", "bands", F.explode("bands").alias("bucket"))
    direct = links.select(F.col("a").alias("node"), F.col("b").alias("centre"), F.lit(True).alias("linked"))
    inside = store(
        member.join(once, "bucket").join(direct, ["node", "centre"], "left")
        .withColumn("joined", F.coalesce("linked", F.col("node") == F.col("centre"))),
        "inside",
    )
    undecided = inside.where("not joined").select("bucket").distinct()
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    placed = (
        inside.join(undecided, "bucket", "left_semi")
        .withColumn("mine", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "bucket", "band", "node", "node.set_key", "bands", "joined", F.least("mine", "other").alias("low"),
            F.greatest("mine", "other").alias("high"), F.when(F.col("mine") > F.col("other"), 1).otherwise(0).alias("side"),
        )
    )
    node = dict(classes.dtypes)["node"]
    return store(
        placed.join(sets, "set_key").groupBy("bucket", "low", "high").applyInArrow(_link_blocks(percent), f"a {node}, b {node}"),
        "rest",
    )
