"""Shards along a Hilbert curve through the documents' metadata.

Every dimension is cut into equally filled ranges, which makes each document a
cell of a small cube.  Documents are ordered by the place of their cell on a
Hilbert curve and the order is cut into shards, so each shard spans a narrow
range in all dimensions at once, and readers can skip shards by the least and
greatest values of any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.storage import RunFolder

BITS = 4


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a cell on the Hilbert curve through a cube with 2**bits cells a side."""
    x, top = list(point), 1 << (bits - 1)
    level = top
    while level > 1:
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= level - 1
            else:
                swap = (x[0] ^ x[i]) & (level - 1)
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = 0, top
    while level > 1:
        if x[-1] & level:
            flip ^= level - 1
        level >>= 1
    place = 0
    for bit in reversed(range(bits)):
        for value in x:
            place = place << 1 | ((value ^ flip) >> bit & 1)
    return place


def numbered_in_order(rows: DataFrame, by: list[str], store: RunFolder, name: str) -> DataFrame:
    """`rows` in the order of the columns `by`, stored with `part`, the number of their partition, and `row` in it."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *by).sortWithinPartitions(*by)
    # The id counts the rows of each partition from 0, below 33 bits; storing it settles the order.
    stored = store(ordered.withColumn("number", F.monotonically_increasing_id()), name)
    number = F.col("number")
    return stored.withColumns({"part": F.shiftright(number, 33), "row": number.bitwiseAND((1 << 33) - 1)}).drop("number")


def rows_before(sizes: DataFrame) -> DataFrame:
    """`part` and `before`, the sum of `n` over the parts in front of it; `sizes` has one row per partition."""
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))


def string_cuts(docs: DataFrame, column: str, ranges: int, store: RunFolder) -> list[str]:
    """Values that cut a string column into equally filled ranges.

    The whole strings are compared, so values that start alike are told apart.
    Each value is one row with its count, however many documents have it.
    """
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = numbered_in_order(counts, ["value"], store, f"values-{column}")
    before = rows_before(values.groupBy("part").agg(F.sum("n").alias("n")))
    here = F.sum("n").over(Window.partitionBy("part").orderBy("row"))
    total = values.agg(F.sum("n")).first()[0] or 0
    reached = values.withColumn("here", here).join(F.broadcast(before), "part").select("value", (F.col("before") + F.col("here")).alias("reached"))
    cuts = reached.agg(*(F.min(F.when(F.col("reached") * ranges >= k * total, F.col("value"))).alias(f"c{k}") for k in range(1, ranges))).first()
    return [c for c in cuts if c is not None]


def hilbert_shards(docs: DataFrame, dimensions: list[str], tie: str, shards: int, store: RunFolder, bits: int = BITS) -> DataFrame:
    """Assign every row of `docs` to one of `shards` runs along the curve.

    `dimensions` name numeric or string columns, `tie` the column that orders
    rows of one cell.  Returns the columns of `docs` with `shard` (from 0) and
    `slot`, the place in the shard from 0; they replace columns of those names.
    Shards differ by one row at most.

    Nulls count as the least value of their dimension.  Repeated rows take
    places next to each other.  With fewer rows than shards, some shards stay
    empty; an empty table gives an empty result.
    """
    kinds = dict(docs.dtypes)
    sides = [k / 2**bits for k in range(1, 2**bits)]
    numeric = [d for d in dimensions if kinds[d] != "string"]
    found = docs.agg(F.count(F.lit(1)), *(F.percentile_approx(F.col(d).cast("double"), sides, 1000) for d in numeric)).first()
    total, cuts = max(1, found[0]), dict(zip(numeric, found[1:]))
    cell = F.lit(0)
    for d in dimensions:
        value = F.col(d).cast("double") if d in cuts else F.col(d)
        edges = cuts[d] if d in cuts else string_cuts(docs, d, 2**bits, store)
        step = sum((F.coalesce(value > edge, F.lit(False)).cast("int") for edge in sorted(set(edges or []))), F.lit(0))
        cell = cell * 2**bits + step
    side = range(2**bits)
    cells = [()]
    for _ in dimensions:
        cells = [(*c, v) for c in cells for v in side]
    # The curve has 2 ** (bits * dimensions) cells, whatever the data.
    curve = docs.sparkSession.createDataFrame(
        [(number, hilbert_index(point, bits)) for number, point in enumerate(cells)], "cell int, place int"
    )
    # The row travels as one column, so that its names meet none of those used here.
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.struct(*kept).alias("doc"), F.col(tie).alias("tie"), cell.alias("cell")).join(F.broadcast(curve), "cell")
    stored = numbered_in_order(placed.select("doc", "place", "tie"), ["place", "tie"], store, "ordered")
    before = rows_before(stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    return (
        stored.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("row"))
        .withColumn("shard", F.expr(f"cast((at * {shards}) div {total} as int)"))
        .withColumn("slot", F.expr(f"at - cast((shard * {total} + {shards - 1}) div {shards} as bigint)"))
        .select("doc.*", "shard", "slot")
    )
