"""Type-2 history and point-in-time (as-of) joins that stay parallel on hot keys.

A plain `Window.partitionBy(key)` puts every row of a key in one task, so an
account holding a third of all events would be handled by a single task.  The
operators here partition by (key, time bucket) instead:

1. Within each bucket a window gives the answer for every row except the
   bucket's edge rows, which need a value from a neighbouring bucket.
2. A one-row-per-(key, bucket) summary is windowed per key, ordered by bucket,
   to carry that value across buckets.  Its size per key is bounded by the
   time span divided by the bucket width, not by the key's row count.

With at most one observation per (key, second), a bucket of B seconds holds at
most B rows per key, so no task sees more than that from one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import open_end

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / seconds).cast("long")


def latest_value_per_instant(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """One observation per (key, ts): the greatest value, NULL counting lowest."""
    return (
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, ts)
        .agg(F.max(value).alias(value))
    )


def flag_changes(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    flag: str = "is_new",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Flag each key's first row and every row whose value differs, NULL-safely, from the previous row.

    `df` must hold at most one row per (key, ts).
    """
    b = "__bucket"
    d = df.withColumn(b, time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, b).orderBy(ts)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumns(
        {
            "__prev": F.lag(value).over(w),
            "__rn": F.row_number().over(w),
            "__bucket_last": F.last(value).over(whole),
        }
    )
    per_key = Window.partitionBy(key).orderBy(b)
    firsts = d.where(F.col("__rn") == 1).withColumns(
        {
            "__prev": F.lag("__bucket_last").over(per_key),
            "__has_prev": F.lag(b).over(per_key).isNotNull(),
        }
    )
    firsts = firsts.withColumn(flag, ~F.col("__has_prev") | ~F.col(value).eqNullSafe(F.col("__prev")))
    rest = d.where(F.col("__rn") > 1).withColumn(flag, ~F.col(value).eqNullSafe(F.col("__prev")))
    keep = [*df.columns, flag]
    return firsts.select(*keep).unionByName(rest.select(*keep))


def next_start(
    df: DataFrame,
    key: str,
    start: str,
    out: str = "next_start",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach the start of the key's next row in time order, NULL for the last row.

    `df` must hold at most one row per (key, start) and no NULL start.
    """
    b = "__bucket"
    d = df.withColumn(b, time_bucket(start, bucket_seconds))
    w = Window.partitionBy(key, b).orderBy(start)
    d = d.withColumns(
        {
            out: F.lead(start).over(w),
            "__bucket_first": F.min(start).over(Window.partitionBy(key, b)),
        }
    )
    per_key = Window.partitionBy(key).orderBy(b)
    lasts = d.where(F.col(out).isNull()).withColumn(out, F.lead("__bucket_first").over(per_key))
    rest = d.where(F.col(out).isNotNull())
    keep = [*df.columns, out]
    return lasts.select(*keep).unionByName(rest.select(*keep))


def scd2_history(
    observations: DataFrame,
    key: str,
    ts: str,
    value: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Type-2 history of a tracked value per key.

    Each maximal run of equal values (NULL-safe, exact) in time order is one
    version, so a, a, b, NULL, a gives four versions.  Several values at one
    instant collapse to the greatest.  Returns key, value, start_date,
    end_date (the next version's start, else 9999-12-31) and is_current.
    """
    points = latest_value_per_instant(observations, key, ts, value)
    flagged = flag_changes(points, key, ts, value, "__is_new", bucket_seconds)
    starts = flagged.where("__is_new").select(key, value, F.col(ts).alias("start_date"))
    closed = next_start(starts, key, "start_date", "__next", bucket_seconds)
    return closed.select(
        key,
        value,
        "start_date",
        F.coalesce(F.col("__next"), open_end()).alias("end_date"),
        F.col("__next").isNull().alias("is_current"),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: tuple[str, str],
    ts: tuple[str, str],
    payload: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Left as-of join: attach to each left row the payload of the right row
    with the same key and the greatest right time at or before the left time.

    `by` and `ts` name the (left, right) key and time columns.  Left rows with
    a NULL key or time, or with no right row at or before them, get NULL
    payload.  The right side must hold at most one row per (key, time), and
    the payload names must not already be left columns.  Left rows are never
    dropped or repeated.
    """
    lby, rby = by
    lts, rts = ts
    b = "__bucket"
    m = "__match"
    eligible = F.col(lby).isNotNull() & F.col(lts).isNotNull()
    passed = left.where(~eligible).withColumn(m, F.lit(None))

    lrows = left.where(eligible).withColumns(
        {"__by": F.col(lby), "__t": F.col(lts), "__side": F.lit(1)}
    )
    rrows = right.where(F.col(rby).isNotNull() & F.col(rts).isNotNull()).select(
        F.col(rby).alias("__by"),
        F.col(rts).alias("__t"),
        F.lit(0).alias("__side"),
        F.struct(*payload).alias(m),
    )
    payload_type = rrows.schema[m].dataType
    passed = passed.withColumn(m, F.col(m).cast(payload_type))
    both = lrows.withColumn(m, F.lit(None).cast(payload_type)).unionByName(rrows, allowMissingColumns=True)
    both = both.withColumn(b, time_bucket("__t", bucket_seconds))

    running = (
        Window.partitionBy("__by", b)
        .orderBy("__t", "__side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = both.withColumn("__fill", F.last(m, ignorenulls=True).over(running)).where(F.col("__side") == 1)

    bucket_last = (
        rrows.withColumn(b, time_bucket("__t", bucket_seconds))
        .groupBy("__by", b)
        .agg(F.max_by(m, "__t").alias(m))
        .withColumn("__kind", F.lit(1))
    )
    needs = (
        filled.where(F.col("__fill").isNull())
        .select("__by", b)
        .distinct()
        .withColumn(m, F.lit(None).cast(payload_type))
        .withColumn("__kind", F.lit(0))
    )
    carry_window = (
        Window.partitionBy("__by")
        .orderBy(b, "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        needs.unionByName(bucket_last)
        .withColumn("__carry", F.last(m, ignorenulls=True).over(carry_window))
        .where(F.col("__kind") == 0)
        .select("__by", b, "__carry")
    )
    matched = (
        filled.join(carry, ["__by", b], "left")
        .withColumn(m, F.coalesce(F.col("__fill"), F.col("__carry")))
        .select(*left.columns, m)
    )
    out = matched.unionByName(passed.select(*left.columns, m))
    return out.select(*left.columns, *[F.col(m)[p].alias(p) for p in payload])


def max_before(df: DataFrame, order: str, value: str, out: str, bucket_micros: int = 60_000_000) -> DataFrame:
    """Attach the greatest `value` over rows whose `order` instant is strictly earlier (NULL if none).

    Rows are grouped into buckets of the order instant: a window inside each
    bucket covers earlier rows of the same bucket, and a one-row-per-bucket
    running maximum covers earlier buckets.  No task holds more than one
    bucket of rows.
    """
    o = F.unix_micros(F.col(order))
    d = df.withColumns({"__o": o, "__b": F.floor(o / bucket_micros).cast("long")})
    inside = Window.partitionBy("__b").orderBy("__o").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inside", F.max(value).over(inside))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        d.groupBy("__b")
        .agg(F.max(value).alias("__bucket_max"))
        .withColumn("__carry", F.max("__bucket_max").over(earlier))
        .select("__b", "__carry")
    )
    return (
        d.join(F.broadcast(carry), "__b", "left")
        .withColumn(out, F.greatest("__inside", "__carry"))
        .drop("__o", "__b", "__inside", "__carry")
    )
