"""Dimension tables of the sales star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import (
    OPEN_END_SECONDS,
    UNKNOWN_START_SECONDS,
    calendar_attributes,
    parse_mdy,
    utc_date,
)
from salesmart.functions.keys import instant_text, surrogate_key
from salesmart.functions.money import UNDEFINED, currency_name
from salesmart.functions.text import is_blank
from salesmart.operators.dimensional import (
    DEFAULT_ACTOR,
    UNKNOWN_KEY,
    add_audit_columns,
    add_unknown_member,
    fill_defaults,
)
from salesmart.operators.history import DEFAULT_BUCKET_SECONDS, scd2_history
from salesmart.plans.staging import GEOGRAPHY

UNKNOWN = "UNKNOWN"


def date_spine(lines: DataFrame) -> DataFrame:
    """Every day of the UTC years in which `lines` have a sale.

    Years without a sale are left out, so one corrupt timestamp adds a year
    and not all the years up to it.
    """
    years = lines.select(F.year(utc_date("order_timestamp")).alias("year")).where("year IS NOT NULL").distinct()
    days = F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))
    return years.select(F.explode(days).alias("day"))


def dim_date(lines: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Calendar dimension: one row per day of the years with sales, with its integer key and calendar attributes."""
    attrs = calendar_attributes(F.col("day"))
    days = date_spine(lines).select(*[c.alias(n) for n, c in attrs.items()])
    return add_audit_columns(days, run_ts, actor)


def dim_currency(lines: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Only the currencies that occur on sales lines, with their English names."""
    codes = lines.where(~is_blank("currency_code")).select("currency_code").distinct()
    dim = codes.select(
        surrogate_key("currency_code").alias("currency_key"),
        "currency_code",
        currency_name("currency_code").alias("currency_name"),
    )
    return add_audit_columns(dim, run_ts, actor)


def dim_store(lines: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Distinct store ids of the sales lines, padding kept; no unknown member."""
    stores = lines.where(~is_blank("store_id")).select("store_id").distinct()
    dim = stores.select(surrogate_key("store_id").alias("store_key"), "store_id")
    return add_audit_columns(dim, run_ts, actor)


PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_name",
    "sku",
    "category_name",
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
    "crawl_site_code",
]


def dim_product(stg_products: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Keyed catalog rows plus the unknown product; repeated ids are kept as they are."""
    keyed = fill_defaults(stg_products, {"collection_id": -1, "attribute_set_id": -1}).select(
        surrogate_key("product_id").alias("product_key"),
        *[c for c in PRODUCT_COLUMNS[1:-1]],
        F.col("store_code").alias("crawl_site_code"),
    )
    unknown = {c: UNDEFINED for c, t in keyed.dtypes if t == "string"}
    unknown.update(
        {
            "product_key": UNKNOWN_KEY,
            "product_id": UNKNOWN,
            "product_name": "Unknown Product",
            "collection_id": -1,
            "attribute_set_id": -1,
            "product_type_value": None,
            "price": None,
            "min_price": None,
            "max_price": None,
        }
    )
    return add_audit_columns(add_unknown_member(keyed, unknown), run_ts, actor)


def dim_location(stg_dim_location: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Every distinct scrubbed geography of the IP lookup, sold to or not, plus the unknown member.

    The key ignores the country name and reads NULL as '', so two spellings of
    one country share a key; both rows are kept and the checks report them.
    """
    places = stg_dim_location.select("location_key", *GEOGRAPHY).distinct()
    unknown = {"location_key": UNKNOWN_KEY, **{c: UNDEFINED for c in GEOGRAPHY}}
    return add_audit_columns(add_unknown_member(places, unknown), run_ts, actor)


def dim_customer(
    lines: DataFrame,
    run_ts: Column | None = None,
    actor: str = DEFAULT_ACTOR,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Type-2 email history per signed-in account, plus the unknown customer."""
    observations = lines.where(~is_blank("user_id_db") & F.col("order_timestamp").isNotNull()).select(
        F.col("user_id_db").alias("customer_id"), "email_address", "order_timestamp"
    )
    history = scd2_history(observations, "customer_id", "order_timestamp", "email_address", bucket_seconds)
    dim = history.select(
        surrogate_key("customer_id", instant_text("start_date")).alias("customer_key"),
        "customer_id",
        "email_address",
        "start_date",
        "end_date",
        "is_current",
    )
    dim = add_unknown_member(
        dim,
        {
            "customer_key": UNKNOWN_KEY,
            "customer_id": UNKNOWN,
            "email_address": UNKNOWN,
            "start_date": F.timestamp_seconds(F.lit(UNKNOWN_START_SECONDS)),
            "end_date": F.timestamp_seconds(F.lit(OPEN_END_SECONDS)),
            "is_current": True,
        },
    )
    return add_audit_columns(dim, run_ts, actor)


def bridge_store_domain(
    stg_store: DataFrame, store_dim: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Many-to-many bridge from store keys to the hosts each store served."""
    bridge = stg_store.join(store_dim.select("store_id", "store_key"), "store_id", "inner").select(
        "store_key", "domain"
    )
    return add_audit_columns(bridge, run_ts, actor)


def fact_exchange_rate(
    rates: DataFrame,
    date_dim: DataFrame,
    currency_dim: DataFrame,
    run_ts: Column | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Keyed exchange rates linked to their date and currency rows; misses stay NULL, not -1."""
    keyed = rates.select(
        surrogate_key("currency_code", "rate_date").alias("exchange_rate_key"),
        parse_mdy("rate_date").alias("__day"),
        "currency_code",
        "rate_date",
        "rate_to_usd",
    )
    days = F.broadcast(date_dim.select(F.col("full_date").alias("__day"), "date_key"))
    currencies = F.broadcast(currency_dim.select("currency_code", "currency_key"))
    out = keyed.join(days, "__day", "left").join(currencies, "currency_code", "left")
    out = out.select(
        "exchange_rate_key", "date_key", "currency_key", "currency_code", "rate_date", "rate_to_usd"
    )
    return add_audit_columns(out, run_ts, actor)
