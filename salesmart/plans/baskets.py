"""What shoppers put together and what they go on to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank, non_blank_trimmed
from salesmart.operators.graph import Store
from salesmart.plans.staging import CHECKOUT

ADD_TO_CART = "add_to_cart_action"
BLOCK_PRODUCTS = 256
"""Products of one order that are paired in one place."""


def products_bought_together(lines: DataFrame, store: Store, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance (lift).

    The products of a large order are dealt into blocks, and every pair of
    blocks is joined on its own key.  One huge order so spreads over many
    tasks, and no task sees more than the pairs of two blocks.
    """
    valid = lines.where(F.col("order_id").isNotNull() & ~is_blank("product_id"))
    items = store(valid.select("order_id", "product_id").distinct(), "order_products")
    total = items.select("order_id").distinct().count()
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))

    large = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    dealt = items.join(store(large, "large_orders"), "order_id", "left").select(
        "order_id", "product_id", F.coalesce("blocks", F.lit(1)).alias("blocks")
    ).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    first = dealt.select("order_id", F.col("product_id").alias("one"), F.col("own").alias("low"),
                         F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    second = dealt.select("order_id", F.col("product_id").alias("other"), F.col("own").alias("high"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("low"))
    met = first.join(second, ["order_id", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
    pairs = met.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    return (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def cart_conversion_by_product(events: DataFrame) -> DataFrame:
    """Per product, the shoppers who put it in a cart and those who ordered it then or later.

    The first aggregation keeps two times for each shopper and product, and
    Spark does most of it before the shuffle, so an account with a large share
    of all events arrives as a few rows per task.
    """
    account = non_blank_trimmed("user_id_db")
    device = F.when(F.col("device_id") != "", F.col("device_id"))
    shopper = F.when(account.isNotNull(), F.struct(F.lit(True).alias("signed_in"), account.alias("id"))).when(
        device.isNotNull(), F.struct(F.lit(False).alias("signed_in"), device.alias("id"))
    )
    steps = events.where(F.col("collection").isin(ADD_TO_CART, CHECKOUT) & F.col("time_stamp").isNotNull()).select(
        "collection", "time_stamp", shopper.alias("shopper"), F.explode("cart_products.product_id").alias("product_id")
    )
    time = lambda collection: F.when(F.col("collection") == collection, F.col("time_stamp"))
    each = (
        steps.where(F.col("shopper").isNotNull() & ~is_blank("product_id"))
        .groupBy("product_id", "shopper")
        .agg(F.min(time(ADD_TO_CART)).alias("added"), F.max(time(CHECKOUT)).alias("ordered"))
        .where("added is not null")
    )
    counts = each.groupBy("product_id").agg(F.count(F.lit(1)).alias("carted"), F.count_if(F.col("ordered") >= F.col("added")).alias("ordered"))
    return counts.withColumn("conversion", F.col("ordered") / F.col("carted"))
