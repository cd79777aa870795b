"""Staging relations: raw inputs cleaned to one row per business item.

None of these shuffles: the event staging is a filter, a join with the small
URL lookup, a lateral unnest and per-row expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.keys import surrogate_key
from salesmart.functions.money import DEFAULT_SHOP, parse_price, resolve_currency_code
from salesmart.functions.text import (
    coalesce_non_blank,
    is_blank,
    normalize_id,
    scrub_markers,
    url_host,
)

CHECKOUT = "checkout_success"

ORDER_LINE_COLUMNS = [
    "event_id",
    "cart_index",
    "order_id",
    "order_timestamp",
    "user_id_db",
    "email_address",
    "store_id",
    "currency",
    "ip_address",
    "current_url",
    "device_id",
    "user_agent",
    "resolution",
    "raw_price",
    "product_id",
    "order_qty",
    "product_price",
    "raw_product_currency",
    "product_currency",
    "unit_price",
    "currency_code",
]

# Staged-line columns the dimensions and the sales fact are built from.
CORE_LINE_COLUMNS = [
    "event_id",
    "cart_index",
    "order_id",
    "order_timestamp",
    "user_id_db",
    "email_address",
    "store_id",
    "ip_address",
    "current_url",
    "product_id",
    "order_qty",
    "unit_price",
    "currency_code",
]


def completed_checkouts(events: DataFrame, collection: str = CHECKOUT) -> DataFrame:
    """Events of completed orders; the type must match exactly, case and spaces included."""
    return events.where(F.col("collection") == collection)


def attach_url_currency(events: DataFrame, url_currency: DataFrame) -> DataFrame:
    """Add the curated currency symbol of the exact page URL, when there is one.

    The lookup is unique by URL, so the left join never repeats an event.  It
    is a small curated table, which Spark broadcasts from its file size.
    """
    lookup = url_currency.select(
        F.col("current_url").alias("__url"), F.col("product_currency").alias("url_currency")
    )
    return events.join(lookup, events["current_url"] == lookup["__url"], "left").drop("__url")


def explode_cart(events: DataFrame) -> DataFrame:
    """One row per cart item with its zero-based position; empty and NULL carts give no row."""
    return events.select("*", F.posexplode("cart_products").alias("cart_index", "item")).drop("cart_products")


def stage_order_lines(
    events: DataFrame,
    url_currency: DataFrame,
    shop: str = DEFAULT_SHOP,
    keep_export_ts: bool = False,
    strict_prices: bool = False,
) -> DataFrame:
    """Checkout events to cleaned cart lines.

    Order ids lose one trailing '.0', times become UTC timestamps, the currency
    symbol is the first non-blank of item, URL lookup and event, and the price
    text is parsed by locale rules.  Nothing else is trimmed or re-cased.
    """
    checkouts = completed_checkouts(events).drop("collection")
    with_lookup = attach_url_currency(checkouts, url_currency)
    items = explode_cart(with_lookup)
    symbol = coalesce_non_blank(F.col("item.currency"), F.col("url_currency"), F.col("currency"))
    lines = items.select(
        F.col("_id").alias("event_id"),
        F.col("cart_index").cast("int").alias("cart_index"),
        normalize_id("order_id").alias("order_id"),
        F.timestamp_seconds("time_stamp").alias("order_timestamp"),
        "user_id_db",
        "email_address",
        "store_id",
        "currency",
        F.col("ip").alias("ip_address"),
        "current_url",
        "device_id",
        "user_agent",
        "resolution",
        F.col("price").alias("raw_price"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.amount").alias("order_qty"),
        F.col("item.price").alias("product_price"),
        F.col("item.currency").alias("raw_product_currency"),
        symbol.alias("product_currency"),
        *(["export_ts"] if keep_export_ts else []),
    )
    lines = lines.withColumns(
        {
            "unit_price": parse_price("product_price", "product_currency", strict_prices),
            "currency_code": resolve_currency_code("product_currency", "current_url", shop),
        }
    )
    return lines.select(*ORDER_LINE_COLUMNS, *(["export_ts"] if keep_export_ts else []))


def parse_line_prices(lines: DataFrame) -> DataFrame:
    """The price-parsing view of the staged lines."""
    return lines.select("event_id", "cart_index", "product_price", "product_currency", "unit_price")


def resolve_line_currency(lines: DataFrame) -> DataFrame:
    """The currency-resolution view of the staged lines."""
    return lines.select(
        "event_id", "cart_index", "raw_product_currency", "current_url", "currency", "product_currency", "currency_code"
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Catalog rows that have a product id, renamed for the product dimension."""
    return products.where(F.col("candidate_product_id").isNotNull()).select(
        F.col("candidate_product_id").alias("product_id"),
        F.col("name").alias("product_name"),
        "sku",
        "category_name",
        "category",
        "product_type_value",
        "product_type",
        "type_id",
        "collection_id",
        "collection",
        "gender",
        "price",
        "min_price",
        "max_price",
        "attribute_set",
        "attribute_set_id",
        "store_code",
    )


GEOGRAPHY = ["country_code", "country_name", "region_name", "city_name"]


def location_key(country_code: str = "country_code", region: str = "region_name", city: str = "city_name"):
    """Key of a geography: code, region and city with NULL read as ''; the country name is not part of it."""
    return surrogate_key(country_code, region, city, null_as="")


def stage_ip_locations(ip_locations: DataFrame) -> DataFrame:
    """IP lookup rows with an address, error text nulled out, and the key of their geography."""
    scrubbed = ip_locations.where(~is_blank("ip")).select(
        F.col("ip").alias("ip_address"), *[scrub_markers(c).alias(c) for c in GEOGRAPHY]
    )
    return scrubbed.withColumn("location_key", location_key())


def stage_store_domains(lines: DataFrame) -> DataFrame:
    """Distinct (store, storefront host) pairs seen on checkout lines; padding in store ids is kept."""
    pairs = lines.where(~is_blank("store_id") & F.col("current_url").isNotNull()).select(
        "store_id", url_host("current_url").alias("domain")
    )
    return pairs.where(F.col("domain").isNotNull() & (F.col("domain") != "")).distinct()
