"""Storefront visits of devices, and how customers come back week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank, normalize_id
from salesmart.operators.graph import Store
from salesmart.plans.baskets import ADD_TO_CART
from salesmart.plans.staging import CHECKOUT, completed_checkouts

VIEW_PRODUCT = "view_product_detail"
GAP_SECONDS = 1800
SPAN_SECONDS = 3600
"""Events of a device are put in order within spans of this length, so that a busy device spreads over many tasks."""


def _pauses_so_far(window: WindowSpec) -> Column:
    """How many rows up to this one follow a pause."""
    return F.count_if("paused").over(window.rowsBetween(Window.unboundedPreceding, 0))


def fact_visits(events: DataFrame, store: Store, gap: int = GAP_SECONDS, span: int = SPAN_SECONDS) -> DataFrame:
    """One row per visit: a device's events without a pause of more than `gap` seconds.

    Events are first joined to runs within each `span` of time, then the runs
    of a device to visits.  A device has at most a few runs for each span, so
    the second step stays small however many events it sent.  Rows with one
    `_id` are copies and count once; events without a device or time are left out.
    """
    known = events.where(F.col("time_stamp").isNotNull() & (F.col("device_id") != "")).select(
        "_id", "device_id", "time_stamp", "current_url", "collection", "order_id", F.floor(F.col("time_stamp") / span).alias("span")
    )
    # Copies, runs and their totals all need the rows of a device and span together: one shuffle serves them.
    once = known.repartition("device_id", "span").dropDuplicates(["device_id", "span", "_id"])
    in_span = Window.partitionBy("device_id", "span").orderBy("time_stamp")
    paused = once.withColumn("paused", F.col("time_stamp") - F.lag("time_stamp").over(in_span) > gap)
    order = F.when(F.col("collection") == CHECKOUT, normalize_id("order_id"))
    runs = store(
        paused.withColumn("run", _pauses_so_far(in_span)).groupBy("device_id", "span", "run").agg(
            F.min("time_stamp").alias("start"),
            F.max("time_stamp").alias("end"),
            F.min(F.struct("time_stamp", "_id", "current_url")).alias("landing"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("collection") == VIEW_PRODUCT).alias("product_views"),
            F.count_if(F.col("collection") == ADD_TO_CART).alias("cart_adds"),
            F.collect_set(order).alias("orders"),
        ),
        "runs",
    )
    of_device = Window.partitionBy("device_id").orderBy("start")
    numbers = runs.select("device_id", "start", "end").withColumn("paused", F.col("start") - F.lag("end").over(of_device) > gap)
    numbers = numbers.select("device_id", "start", _pauses_so_far(of_device).alias("visit"))
    of_visit = store(runs.join(numbers, ["device_id", "start"]), "visits")
    visits = of_visit.groupBy("device_id", "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("landing").alias("landing"),
        *(F.sum(c).alias(c) for c in ("event_count", "product_views", "cart_adds")),
    )
    # An order can be placed again in a later run of the same visit.
    orders = of_visit.select("device_id", "visit", F.explode("orders").alias("order")).distinct()
    counts = orders.groupBy("device_id", "visit").agg(F.count(F.lit(1)).alias("order_count"))
    return visits.join(counts, ["device_id", "visit"], "left").select(
        "device_id", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"),
        F.col("landing.current_url").alias("landing_url"), "event_count", "product_views", "cart_adds",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )


def customer_cohort_retention(events: DataFrame) -> DataFrame:
    """How many of the customers who first ordered in one week order again in each later week.

    Weeks start on Sunday, UTC.  An order counts once, at its earliest time,
    however often its checkout was exported.
    """
    checkouts = completed_checkouts(events).where(F.col("order_id").isNotNull() & F.col("time_stamp").isNotNull() & ~is_blank("user_id_db"))
    orders = checkouts.groupBy("user_id_db", normalize_id("order_id").alias("order_id")).agg(F.min("time_stamp").alias("placed"))
    day = F.floor(F.col("placed") / 86400)
    sunday = day - F.pmod(day + 4, F.lit(7))  # day 0 was a Thursday
    weekly = orders.groupBy("user_id_db", sunday.alias("week")).agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("week").over(Window.partitionBy("user_id_db"))  # one row per customer and week
    cohorts = weekly.withColumn("cohort", first).groupBy("cohort", ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("order_count")
    )
    # All customers of a cohort ordered in its first week.
    customers = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("customers", customers).select(
        F.date_from_unix_date(F.col("cohort").cast("int")).alias("cohort_week"), "weeks_later", "customers", "active_customers", "order_count",
        (F.col("active_customers") / F.col("customers")).alias("retention"),
    )
