"""The flat, PII-free reporting mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dimensional import one_per_key

MART_COLUMNS = [
    "fact_pk",
    "order_id",
    "order_timestamp",
    "full_date",
    "year_number",
    "quarter_number",
    "month_number",
    "month_name",
    "day_name",
    "is_weekend",
    "product_id",
    "product_name",
    "category_name",
    "gender",
    "country_name",
    "city_name",
    "store_id",
    "currency_code",
    "currency_name",
    "order_qty",
    "unit_price",
    "sales_amount",
    "rate_to_usd",
    "sales_usd_price",
]


def product_labels(product_dim: DataFrame) -> DataFrame:
    """What the mart shows of a product; a product crawled from two storefronts gives one row."""
    columns = ["product_key", F.col("product_id").alias("__product_id"), "product_name", "category_name", "gender"]
    return one_per_key(product_dim.select(*columns), "product_key")


def place_labels(location_dim: DataFrame) -> DataFrame:
    """What the mart shows of a location; a country under two spellings gives one row."""
    return one_per_key(location_dim.select("location_key", "country_name", "city_name"), "location_key")


def build_sales_mart(
    fact: DataFrame,
    date_dim: DataFrame,
    products: DataFrame,
    places: DataFrame,
    store_dim: DataFrame,
    currency_dim: DataFrame,
) -> DataFrame:
    """Denormalise the fact through five left joins; no email, IP, customer or audit column.

    `products` and `places` are the labels of each key.  Many sales can share
    the unknown product or location; Spark splits their join when the labels
    are stored tables rather than aggregates of the same plan.
    """
    dates = F.broadcast(
        date_dim.select(
            "date_key",
            "full_date",
            "year_number",
            "quarter_number",
            "month_number",
            "month_name",
            "day_name",
            "is_weekend",
        )
    )
    stores = store_dim.select("store_key", "store_id")
    currencies = F.broadcast(currency_dim.select("currency_key", F.col("currency_code").alias("__cc"), "currency_name"))
    mart = (
        fact.drop("product_id")
        .join(dates, "date_key", "left")
        .join(products, "product_key", "left")
        .join(places, "location_key", "left")
        .join(stores, "store_key", "left")
        .join(currencies, "currency_key", "left")
        .withColumnRenamed("__product_id", "product_id")
    )
    return mart.select(*MART_COLUMNS)
