"""Approximate revenue statistics with bounded error and bounded memory.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the
Greenwald-Khanna summary behind `percentile_approx`, and top products a
mergeable weighted Misra-Gries summary: each partition keeps at most k
products, the summaries are merged by a grouped sum and compacted once more.
An estimate never exceeds a product's true revenue and falls short of it by
at most the total weight divided by k + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from salesmart.operators.dimensional import attach_totals, one_per_key
from salesmart.plans.reports import with_customer_id

# Relative standard error of the HyperLogLog++ estimates; results stay within
# a few standard errors of the truth.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per Misra-Gries summary: revenue error at most total / (k + 1).
TOP_COUNTERS = 4_000


def approx_distinct_orders(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("approx_orders"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_distinct_buyers_by_country(fact: DataFrame, customer_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    places = one_per_key(location_dim.select("location_key", "country_name"), "location_key")
    buyers = with_customer_id(fact, customer_dim).join(places, "location_key", "left")
    return buyers.groupBy("country_name").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_buyers")
    )


def order_values(mart: DataFrame) -> DataFrame:
    """USD value per order; orders with no convertible row are left out."""
    return mart.groupBy("order_id").agg(F.sum("sales_usd_price").alias("value")).where(F.col("value").isNotNull())


def approx_order_value_quantiles(mart: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    values = order_values(mart)
    summary = values.agg(
        F.percentile_approx("value", list(quantiles), QUANTILE_ACCURACY).alias("qs"),
        F.count(F.lit(1)).alias("orders"),
    )
    return summary.select(
        F.posexplode("qs").alias("i", "order_value_usd"), "orders"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        "order_value_usd",
        "orders",
    )


SUMMARY = StructType([StructField("product_id", StringType()), StructField("weight", DoubleType())])


def misra_gries_summarizer(k: int):
    """Per-partition weighted Misra-Gries summary, for `mapInPandas`.

    The function is self-contained (it refers to no module of this package),
    so it ships to the Python workers by value.  Compaction subtracts the
    (k+1)-th largest weight and keeps what stays positive.
    """

    def compact(weights, limit):
        if len(weights) <= limit:
            return weights
        ordered = weights.sort_values(ascending=False)
        kept = ordered.iloc[:limit] - ordered.iloc[limit]
        return kept[kept > 0]

    def summarize(batches):
        import pandas

        totals = None
        for batch in batches:
            part = batch.groupby("product_id")["weight"].sum()
            totals = part if totals is None else totals.add(part, fill_value=0.0)
            if len(totals) > 4 * k:
                totals = compact(totals, k)
        if totals is not None and len(totals):
            totals = compact(totals, k)
            yield pandas.DataFrame({"product_id": totals.index.astype(str), "weight": totals.to_numpy()})

    return summarize


def heavy_hitters(items: DataFrame, k: int = TOP_COUNTERS) -> DataFrame:
    """Weighted Misra-Gries estimate per product for non-negative weights (product_id, weight)."""
    summaries = items.mapInPandas(misra_gries_summarizer(k), SUMMARY)
    merged = summaries.groupBy("product_id").agg(F.sum("weight").alias("weight"))
    cut = merged.orderBy(F.col("weight").desc()).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("weight")).otherwise(F.lit(0.0)).alias("cut")
    )
    return attach_totals(merged, cut).select("product_id", (F.col("weight") - F.col("cut")).alias("weight")).where(
        F.col("weight") > 0
    )


def approx_top_products(mart: DataFrame, share: float = 0.0075, k: int = TOP_COUNTERS) -> DataFrame:
    """Products whose estimated revenue is at least `share` of the total.

    Positive and negative revenue are summarized separately, so refunds do
    not break the one-sided error; the estimate is their difference.
    """
    rows = mart.where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "UNKNOWN") & F.col("sales_usd_price").isNotNull()
    ).select("product_id", F.col("sales_usd_price").alias("v"))
    positive = heavy_hitters(rows.where(F.col("v") > 0).select("product_id", F.col("v").alias("weight")), k)
    negative = heavy_hitters(rows.where(F.col("v") < 0).select("product_id", (-F.col("v")).alias("weight")), k)
    total = rows.agg(F.sum("v").alias("total"))
    est = (
        positive.join(negative.withColumnRenamed("weight", "neg"), "product_id", "left")
        .select("product_id", (F.col("weight") - F.coalesce(F.col("neg"), F.lit(0.0))).alias("est_revenue_usd"))
    )
    return attach_totals(est, total).where(F.col("est_revenue_usd") >= F.lit(share) * F.col("total")).select(
        "product_id", "est_revenue_usd"
    )

