"""Grouping shoppers and storefronts that are connected through shared attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank, utrim
from salesmart.operators.graph import attribute_components
from salesmart.plans.staging import CHECKOUT
from salesmart.sources.storage import RunFolder


def link_guest_checkouts(events: DataFrame, store: RunFolder) -> DataFrame:
    """Group checkout documents of one shopper: linked by account id, email or device, transitively.

    Emails match after trimming white space and lower-casing.  One row per
    document with its group (the least document id in it), the group's size
    and the number of distinct accounts in it.
    """
    checkouts = events.where(F.col("collection") == CHECKOUT).select(
        F.col("_id").alias("node"), "user_id_db", "email_address", "device_id"
    )
    email = F.lower(utrim("email_address"))
    links = reduce(
        DataFrame.unionByName,
        [
            checkouts.where(~is_blank("user_id_db")).select(
                "node", F.concat(F.lit("account:"), "user_id_db").alias("value")
            ),
            checkouts.where(email != "").select("node", F.concat(F.lit("email:"), email).alias("value")),
            checkouts.where(F.col("device_id").isNotNull() & (F.col("device_id") != "")).select(
                "node", F.concat(F.lit("device:"), "device_id").alias("value")
            ),
        ],
    )
    groups = attribute_components(checkouts.select("node"), links, store)
    # An account lies in one group whole, so any one of its documents tells which.
    accounts = (
        checkouts.where(~is_blank("user_id_db"))
        .groupBy("user_id_db")
        .agg(F.min("node").alias("node"))
        .join(groups, "node")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    totals = store(sizes.join(accounts, "label", "left"), "group-totals")
    return groups.join(totals, "label").select(
        F.col("node").alias("_id"),
        F.col("label").alias("group_id"),
        "group_size",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
    )


def store_domain_groups(stg_store: DataFrame, store: RunFolder) -> DataFrame:
    """Group stores connected through the storefront hosts they share.

    One row per store with its group (the least store id in it) and the
    numbers of stores and hosts in the group.
    """
    pairs = stg_store.select(F.col("store_id").alias("node"), F.col("domain").alias("value"))
    groups = attribute_components(pairs.select("node"), pairs, store)
    domains = pairs.join(groups, "node").groupBy("label").agg(F.count_distinct("value").alias("domain_count"))
    stores = groups.groupBy("label").agg(F.count(F.lit(1)).alias("store_count"))
    return groups.join(stores, "label").join(domains, "label").select(
        F.col("node").alias("store_id"), F.col("label").alias("group_id"), "store_count", "domain_count"
    )
