"""Declared schemas of the raw inputs.

Every raw table is read with an explicit schema so that a renamed or retyped
source column fails the scan instead of silently changing results, and so
that Parquet scans prune to the requested columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CART_ITEM = StructType(
    [
        StructField("product_id", StringType()),
        StructField("amount", LongType()),
        StructField("price", StringType()),
        StructField("currency", StringType()),
    ]
)

EVENTS = StructType(
    [
        StructField("_id", StringType()),
        StructField("collection", StringType()),
        StructField("order_id", StringType()),
        StructField("time_stamp", LongType()),
        StructField("user_id_db", StringType()),
        StructField("email_address", StringType()),
        StructField("store_id", StringType()),
        StructField("currency", StringType()),
        StructField("ip", StringType()),
        StructField("current_url", StringType()),
        StructField("device_id", StringType()),
        StructField("user_agent", StringType()),
        StructField("resolution", StringType()),
        StructField("price", StringType()),
        StructField("cart_products", ArrayType(CART_ITEM)),
        StructField("export_ts", TimestampType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("candidate_product_id", StringType()),
        StructField("category", StringType()),
        StructField("name", StringType()),
        StructField("sku", StringType()),
        StructField("category_name", StringType()),
        StructField("product_type", StringType()),
        StructField("product_type_value", LongType()),
        StructField("type_id", StringType()),
        StructField("collection_id", LongType()),
        StructField("collection", StringType()),
        StructField("gender", StringType()),
        StructField("attribute_set", StringType()),
        StructField("attribute_set_id", LongType()),
        StructField("store_code", StringType()),
        StructField("price", DoubleType()),
        StructField("min_price", DoubleType()),
        StructField("max_price", DoubleType()),
    ]
)

IP_LOCATIONS = StructType(
    [
        StructField("ip", StringType()),
        StructField("country_code", StringType()),
        StructField("country_name", StringType()),
        StructField("region_name", StringType()),
        StructField("city_name", StringType()),
    ]
)

URL_CURRENCY = StructType(
    [
        StructField("current_url", StringType()),
        StructField("product_currency", StringType()),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("currency_code", StringType()),
        StructField("rate_to_usd", DecimalType(12, 6)),
        StructField("rate_date", StringType()),
        StructField("source", StringType()),
    ]
)

# Schema of the sales fact as written, without the audit columns.
FACT_SALES = StructType(
    [
        StructField("fact_pk", LongType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("product_key", LongType()),
        StructField("customer_key", LongType()),
        StructField("date_key", LongType()),
        StructField("store_key", LongType()),
        StructField("currency_key", LongType()),
        StructField("location_key", LongType()),
        StructField("order_timestamp", TimestampType()),
        StructField("ip_address", StringType()),
        StructField("current_url", StringType()),
        StructField("currency_code", StringType()),
        StructField("order_qty", LongType()),
        StructField("unit_price", DoubleType()),
        StructField("sales_amount", DecimalType(20, 2)),
        StructField("rate_to_usd", DecimalType(12, 6)),
        StructField("unit_price_usd", DoubleType()),
        StructField("sales_usd_price", DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

AUDIT_COLUMNS = ["inserted_date", "inserted_by", "updated_date", "updated_by"]

# The nine-column contract of the location dimension, checked before it is written.
DIM_LOCATION = StructType(
    [
        StructField("location_key", LongType()),
        StructField("country_code", StringType()),
        StructField("country_name", StringType()),
        StructField("region_name", StringType()),
        StructField("city_name", StringType()),
        StructField("inserted_date", TimestampType()),
        StructField("inserted_by", StringType()),
        StructField("updated_date", TimestampType()),
        StructField("updated_by", StringType()),
    ]
)
