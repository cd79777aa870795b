"""Revenue and coverage reports over the reporting mart and the sales fact.

Revenue is always `sales_usd_price`: rows without a USD value add nothing and
are never zero-filled, so a group with no convertible row reports NULL.
Local amounts mix currencies and are only summed within one currency.
Every report is one aggregation whose partial step runs before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import utc_date
from salesmart.functions.text import url_host
from salesmart.operators.dimensional import UNKNOWN_KEY
from salesmart.operators.graph import Store

LOCAL_TOTAL_TYPE = DecimalType(30, 2)


def _revenue():
    return F.sum("sales_usd_price").alias("revenue_usd")


def _orders():
    return F.count_distinct("order_id").alias("order_count")


def total_revenue(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.sum("sales_usd_price").alias("total_revenue_usd"),
        F.count(F.lit(1)).alias("line_count"),
        F.count("sales_usd_price").alias("priced_line_count"),
    )


def total_orders(mart: DataFrame) -> DataFrame:
    """Exact distinct orders, not lines."""
    return mart.agg(F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("total_lines"))


def revenue_by_currency(mart: DataFrame) -> DataFrame:
    return mart.groupBy("currency_code").agg(
        _revenue(),
        F.sum("sales_amount").cast(LOCAL_TOTAL_TYPE).alias("revenue_local"),
        F.count(F.lit(1)).alias("line_count"),
        _orders(),
    )


def revenue_by_country(mart: DataFrame) -> DataFrame:
    return mart.groupBy("country_name").agg(_revenue(), _orders())


def revenue_by_day(mart: DataFrame) -> DataFrame:
    return mart.groupBy("full_date").agg(_revenue(), _orders(), F.count(F.lit(1)).alias("line_count"))


def revenue_by_month(mart: DataFrame) -> DataFrame:
    return mart.groupBy("year_number", "month_number").agg(
        F.min("month_name").alias("month_name"), _revenue(), _orders()
    ).select("year_number", "month_number", "month_name", "revenue_usd", "order_count")


def revenue_by_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category_name", "gender").agg(
        _revenue(), F.sum("order_qty").alias("units"), _orders()
    )


def revenue_by_weekday(mart: DataFrame) -> DataFrame:
    return mart.groupBy("day_name", "is_weekend").agg(
        _revenue(), _orders(), F.count_distinct("full_date").alias("day_count")
    )


def revenue_by_hour_of_day(mart: DataFrame) -> DataFrame:
    """Revenue and orders per UTC hour, whatever the session's time zone."""
    hour = F.floor(F.pmod(F.unix_seconds("order_timestamp"), F.lit(86400)) / 3600).cast("int")
    return mart.groupBy(hour.alias("hour_of_day")).agg(_revenue(), _orders())


def refund_report(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Sale and refund lines and amounts per currency and store; a refund has a negative quantity or price."""
    refund = F.coalesce(F.col("order_qty") < 0, F.lit(False)) | F.coalesce(F.col("unit_price") < 0, F.lit(False))
    amount = F.col("order_qty") * F.col("unit_price")
    totals = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("currency_code", "store_id")
        .agg(
            F.count_if(~refund).alias("sale_lines"),
            F.count_if(refund).alias("refund_lines"),
            F.sum(F.when(~refund, amount)).cast(LOCAL_TOTAL_TYPE).alias("sale_amount"),
            F.sum(F.when(refund, amount)).cast(LOCAL_TOTAL_TYPE).alias("refund_amount"),
        )
    )
    rate = F.broadcast(rates.select("currency_code", "rate_to_usd"))
    usd = {f"{kind}_usd": F.col(f"{kind}_amount").cast("double") * F.col("rate_to_usd").cast("double") for kind in ("sale", "refund")}
    return totals.join(rate, "currency_code", "left").withColumns(usd).drop("rate_to_usd")


DASHBOARD_GROUPS = {
    "revenue_by_currency": "currency_code",
    "revenue_by_country": "country_name",
    "revenue_by_day": "full_date",
    "top_products": "product_id",
    "total_orders": "order_id",
}


def dashboard(mart: DataFrame, store: Store, k: int = 10) -> DataFrame:
    """All six dashboard figures, one row per figure and label, from one scan of the mart.

    One aggregation over grouping sets sums the revenue in total and by each
    label.  Grouping by order as well turns the distinct count of orders into a
    count of rows.
    """
    labels = list(DASHBOARD_GROUPS.values())
    grouped = mart.select(*labels, "sales_usd_price").groupingSets([[], *([c] for c in labels)], *labels)
    # The grouping id has one bit for each label, which is 0 where the row is grouped by it.
    every = (1 << len(labels)) - 1
    figure = F.lit("total_revenue")
    for place, name in enumerate(DASHBOARD_GROUPS):
        figure = F.when(F.col("set") == every - (1 << (len(labels) - 1 - place)), name).otherwise(figure)
    sums = store(
        grouped.agg(F.grouping_id().alias("set"), F.sum("sales_usd_price").alias("value"))
        .select(figure.alias("figure"), F.coalesce(*(F.col(c).cast("string") for c in labels)).alias("label"), "value"),
        "dashboard_sums",
    )
    orders = sums.where("figure = 'total_orders'").agg(F.count("label").cast("double").alias("value"))
    top = sums.where("figure = 'top_products' and label <> 'UNKNOWN'").orderBy(F.col("value").desc_nulls_last(), "label").limit(k)
    return (
        sums.where("figure not in ('total_orders', 'top_products')").unionByName(top)
        .unionByName(orders.select(F.lit("total_orders").alias("figure"), F.lit(None).cast("string").alias("label"), "value"))
    )


def revenue_by_store(mart: DataFrame) -> DataFrame:
    return mart.groupBy("store_id").agg(_revenue(), _orders())


def revenue_by_domain(fact: DataFrame) -> DataFrame:
    return fact.withColumn("domain", url_host("current_url")).groupBy("domain").agg(_revenue(), _orders())


def top_products(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest USD revenue, leaving out the unknown product.

    Ranking needs a global order, but only over one row per product after the
    aggregation, so the sort is small.
    """
    per_product = (
        mart.where(F.col("product_id").isNotNull() & (F.col("product_id") != "UNKNOWN"))
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"), _revenue(), F.sum("order_qty").alias("units"))
    )
    ranked = per_product.orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("product_id"))
    return ranked.withColumn("rank", F.row_number().over(w)).select(
        "rank", "product_id", "product_name", "revenue_usd", "units"
    )


def average_order_value_by_country(mart: DataFrame) -> DataFrame:
    per_order = (
        mart.groupBy("country_name", "order_id")
        .agg(F.sum("sales_usd_price").alias("value"))
        .where(F.col("value").isNotNull())
    )
    return per_order.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("value").alias("avg_order_value_usd"),
        F.sum("value").alias("revenue_usd"),
    )


def with_customer_id(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Signed-in fact rows with the account id of their customer version."""
    versions = customer_dim.where(F.col("customer_key") != UNKNOWN_KEY).select("customer_key", "customer_id")
    return fact.where(F.col("customer_key") != UNKNOWN_KEY).join(versions, "customer_key", "inner")


def revenue_by_customer(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    return (
        with_customer_id(fact, customer_dim)
        .groupBy("customer_id")
        .agg(
            _revenue(),
            _orders(),
            F.count_distinct("customer_key").alias("version_count"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
    )


def customer_repeat_rate(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    per_customer = with_customer_id(fact, customer_dim).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).withColumn(
        "repeat_rate",
        F.when(F.col("customers") > 0, F.col("repeat_customers") / F.col("customers")),
    )


def missing_rate_exposure(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("rate_to_usd").isNull())
        .groupBy("currency_code")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            _orders(),
            F.sum("sales_amount").cast(LOCAL_TOTAL_TYPE).alias("local_amount"),
            F.count("sales_amount").alias("priced_lines"),
        )
    )


def uncatalogued_products(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("product_key") == UNKNOWN_KEY)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            _orders(),
            F.sum("order_qty").alias("units"),
            F.min("order_timestamp").alias("first_sold"),
            F.max("order_timestamp").alias("last_sold"),
        )
    )


def unlocated_sales_ips(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("location_key") == UNKNOWN_KEY)
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("fact_rows"), _orders(), F.max("order_timestamp").alias("last_seen"))
    )


def sales_in_period(fact: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows with start <= order_timestamp < end; rows without a time never qualify."""
    ts = F.col("order_timestamp")
    return fact.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def partition_profile(fact: DataFrame, day_col: str = "order_date") -> DataFrame:
    """Rows per UTC day partition; uses the stored partition column when the table has one."""
    day = F.col(day_col) if day_col in fact.columns else utc_date("order_timestamp")
    return fact.groupBy(day.alias("order_date")).agg(F.count(F.lit(1)).alias("row_count"))


def _unknown(c: str):
    return F.count_if(F.col(c) == UNKNOWN_KEY)


def coverage_report(fact: DataFrame, ip_lookup: DataFrame, outlier_qty: int = 100) -> DataFrame:
    """Counts of fact rows with missing measures, unknown members, empty geography or outlier quantities.

    Empty geography means the IP was found but the lookup row it matched has
    no country, region or city; `ip_lookup` must be the one row per IP the
    fact was keyed against.
    """
    geo = ip_lookup.select(
        F.col("ip_address").alias("__ip"),
        F.col("location_key").alias("__lk"),
        (
            (F.coalesce(F.col("country_name"), F.lit("")) == "")
            & (F.coalesce(F.col("region_name"), F.lit("")) == "")
            & (F.coalesce(F.col("city_name"), F.lit("")) == "")
        ).alias("__empty"),
    )
    joined = fact.join(geo, (fact["ip_address"] == geo["__ip"]) & (fact["location_key"] == geo["__lk"]), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("sales_usd_price").isNull()).alias("no_usd"),
        F.count_if(F.col("rate_to_usd").isNull()).alias("no_rate"),
        F.count_if(F.col("unit_price").isNull()).alias("no_price"),
        _unknown("customer_key").alias("unknown_customer"),
        _unknown("product_key").alias("unknown_product"),
        _unknown("location_key").alias("unknown_location"),
        F.count_if((F.col("location_key") != UNKNOWN_KEY) & F.coalesce(F.col("__empty"), F.lit(False))).alias(
            "empty_geography"
        ),
        F.count_if(F.col("order_qty") > outlier_qty).alias("outlier_quantity"),
        _unknown("date_key").alias("unknown_date"),
        _unknown("store_key").alias("unknown_store"),
        _unknown("currency_key").alias("unknown_currency"),
    )
