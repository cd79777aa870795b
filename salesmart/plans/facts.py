"""The order-product sales fact."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import utc_date
from salesmart.functions.keys import surrogate_key
from salesmart.functions.text import is_blank
from salesmart.operators.dimensional import (
    DEFAULT_ACTOR,
    UNKNOWN_KEY,
    add_audit_columns,
    lookup_key,
    one_per_key,
)
from salesmart.operators.history import DEFAULT_BUCKET_SECONDS, asof_join
from salesmart.sources.schemas import FACT_COLUMNS

AMOUNT_TYPE = DecimalType(20, 2)

# Columns a fact row takes from one of its lines when the lines disagree.
CARRIED = ["user_id_db", "store_id", "currency_code", "ip_address", "current_url"]


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables the fact is keyed against."""

    date: DataFrame
    currency: DataFrame
    customer: DataFrame
    product: DataFrame
    store: DataFrame
    location: DataFrame
    ip_addresses: DataFrame  # one row per IP address, see `ip_lookup`


def collapse_to_grain(lines: DataFrame) -> DataFrame:
    """Merge the lines of each (order_id, product_id) into one row.

    Earliest timestamp, summed quantity, mean of the known unit prices, and the
    sum of quantity times price over lines having both.  Carried attributes are
    the earliest non-NULL value by (timestamp, event, cart position), so the
    choice is reproducible.  Partial aggregation runs before the shuffle.

    With a column `erased`, one line of an erased account hides the customer
    and the IP address of the whole row.
    """
    valid = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    line_order = F.struct("order_timestamp", "event_id", "cart_index")
    carried = [F.min_by(c, F.when(F.col(c).isNotNull(), line_order)).alias(c) for c in CARRIED]
    hides = "erased" in lines.columns
    fact = valid.groupBy("order_id", "product_id").agg(
        F.min("order_timestamp").alias("order_timestamp"),
        F.sum("order_qty").alias("order_qty"),
        F.try_divide(F.sum("unit_price").cast("double"), F.count("unit_price")).alias("unit_price"),
        F.sum(F.col("order_qty") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("sales_amount"),
        *carried,
        *([F.bool_or("erased").alias("erased")] if hides else []),
    )
    if hides:
        fact = fact.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in ("user_id_db", "ip_address")}).drop("erased")
    return fact


FACT_KEY = ("fact_pk", "order_id", "product_id")
"""Identifies a fact row; the hash alone could be shared by two orders."""


def ip_lookup(stg_dim_location: DataFrame) -> DataFrame:
    """One lookup row per IP address; when the lookup answers twice, the least row is used."""
    return one_per_key(
        stg_dim_location.select("ip_address", "location_key", "country_name", "region_name", "city_name"),
        "ip_address",
    )


def attach_customer_version(
    fact: DataFrame, customer_dim: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Key of the customer version valid at the order time: start <= time < end; else -1.

    Guests (blank account ids) skip the as-of join altogether.
    """
    versions = customer_dim.where(F.col("customer_key") != UNKNOWN_KEY).select(
        "customer_id", "start_date", F.col("customer_key").alias("__ck"), F.col("end_date").alias("__end")
    )
    keyed = fact.withColumn("__cid", F.when(~is_blank("user_id_db"), F.col("user_id_db")))
    joined = asof_join(
        keyed, versions, ("__cid", "customer_id"), ("order_timestamp", "start_date"), ["__ck", "__end"], bucket_seconds
    )
    valid = F.when(F.col("order_timestamp") < F.col("__end"), F.col("__ck"))
    return joined.withColumn("customer_key", F.coalesce(valid, F.lit(UNKNOWN_KEY).cast("long"))).drop(
        "__cid", "__ck", "__end"
    )


def attach_product(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Key of the catalog product sold; -1 when the catalog lacks it."""
    products = product_dim.where(F.col("product_key") != UNKNOWN_KEY).select("product_id", "product_key").distinct()
    return lookup_key(fact, products, "product_id", "product_key")


def convert_to_usd(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Exchange rate of the row's currency and the USD measures; NULL without a rate."""
    rate = F.broadcast(rates.select(F.col("currency_code").alias("__rc"), "rate_to_usd"))
    return fact.join(rate, fact["currency_code"] == rate["__rc"], "left").drop("__rc").withColumns(
        {
            "unit_price_usd": F.col("unit_price") * F.col("rate_to_usd").cast("double"),
            "sales_usd_price": (F.col("sales_amount") * F.col("rate_to_usd")).cast("double"),
        }
    )


LOOKED_UP = ["product_key", "location_key", "rate_to_usd", "unit_price_usd", "sales_usd_price"]
"""Fact columns that follow from the catalog, the IP lookup and the exchange rates."""


def look_up_again(
    fact: DataFrame, product_dim: DataFrame, stg_dim_location: DataFrame, ip_addresses: DataFrame, rates: DataFrame
) -> DataFrame:
    """Stored fact rows with their `LOOKED_UP` columns taken from newer lookups; `changed` marks rows that differ.

    A location stays while the lookup still gives it for the address.  A row
    whose address was erased keeps its location as long as any address has it.
    """
    # One answer per address, and one per place for rows without an address, so that a single join serves both.
    given = stg_dim_location.groupBy(F.col("ip_address").alias("__ip")).agg(F.collect_set("location_key").alias("__places"))
    found = ip_addresses.select(F.col("ip_address").alias("__ip"), F.col("location_key").alias("__found"))
    known = given.join(found, "__ip", "left").withColumn("__place", F.lit(None).cast("bigint"))
    anywhere = stg_dim_location.select(F.col("location_key").alias("__place")).distinct()
    known = known.unionByName(anywhere.withColumn("__places", F.array("__place")), allowMissingColumns=True)
    rows = fact.withColumn("__before", F.struct(*LOOKED_UP)).drop("rate_to_usd")
    erased_place = F.when(F.col("ip_address").isNull(), F.col("location_key"))
    rows = rows.join(known, F.col("ip_address").eqNullSafe(F.col("__ip")) & erased_place.eqNullSafe(F.col("__place")), "left")
    stays = F.array_contains("__places", F.col("location_key"))
    place = F.when(stays, F.col("location_key")).otherwise(F.coalesce("__found", F.lit(UNKNOWN_KEY).cast("long")))
    rows = rows.withColumn("location_key", place).drop("__ip", "__place", "__places", "__found")
    rows = convert_to_usd(attach_product(rows, product_dim), rates)
    changed = ~F.struct(*LOOKED_UP).eqNullSafe(F.col("__before"))
    return rows.select(*fact.columns, changed.alias("changed"))


def build_fact_sales(
    lines: DataFrame,
    dims: Dimensions,
    rates: DataFrame,
    run_ts: Column | None = None,
    actor: str = DEFAULT_ACTOR,
    audit: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep: Callable[[DataFrame], DataFrame] = lambda merged: merged,
) -> DataFrame:
    """Order-product fact with six dimension keys (-1 when unmatched) and USD measures.

    The customer lookup reads the merged lines in several branches of its plan,
    each with other columns, so Spark would merge the lines once per branch.
    `keep` can store them in between.

    The calendar, currency and rate tables are bounded by the calendar span and
    the currency rule list, so they are broadcast.  Product, store and IP
    lookups are left to adaptive execution, which broadcasts them when their
    runtime size is small and otherwise shuffles and splits skewed keys.  They
    come first: keys are hashes, which do not compress in a shuffle.
    """
    fact = attach_customer_version(keep(collapse_to_grain(lines)), dims.customer, bucket_seconds)
    fact = lookup_key(fact, dims.ip_addresses, "ip_address", "location_key")
    fact = attach_product(fact, dims.product)
    days = F.broadcast(dims.date.select("full_date", "date_key"))
    fact = lookup_key(fact.withColumn("__day", utc_date("order_timestamp")), days, ("__day", "full_date"), "date_key")
    fact = lookup_key(fact, dims.store.select("store_id", "store_key"), "store_id", "store_key")
    fact = lookup_key(
        fact, F.broadcast(dims.currency.select("currency_code", "currency_key")), "currency_code", "currency_key"
    )
    fact = fact.withColumn("fact_pk", surrogate_key("product_id", "order_id"))
    out = convert_to_usd(fact, rates).select(*FACT_COLUMNS)
    return add_audit_columns(out, run_ts, actor) if audit else out
