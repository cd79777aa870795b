"""Data audits: defects of the raw inputs and invariants of the built tables.

Each audit is a grouped aggregation (partial aggregation runs before the
shuffle), so hot keys are combined map-side instead of landing whole on one
task.  Per-key lists are only built where a key holds a bounded number of
values, such as the currencies of one order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import OPEN_END_SECONDS, utc_date
from salesmart.functions.text import is_blank, normalize_id, scrub_markers, url_host
from salesmart.operators.dimensional import UNKNOWN_KEY
from salesmart.operators.history import next_start
from salesmart.plans.staging import CHECKOUT, GEOGRAPHY

LOCAL_TOTAL = "decimal(30,2)"


def _keyed_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Order-product pairs found on several lines before the fact merges them."""
    return (
        _keyed_lines(lines)
        .groupBy("order_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("event_id", "cart_index").alias("cart_positions"),
            F.sum("order_qty").alias("total_qty"),
        )
        .where(F.col("line_count") >= 2)
    )


def mixed_currency_orders(lines: DataFrame) -> DataFrame:
    """Order-product pairs whose lines carry different currencies but are summed into one amount."""
    return (
        _keyed_lines(lines)
        .groupBy("order_id", "product_id")
        .agg(
            F.array_sort(F.collect_set("currency_code")).alias("currencies"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("currency_code").isNull()).alias("unresolved_lines"),
        )
        .where(F.size("currencies") >= 2)
    )


def unparsed_price_report(lines: DataFrame) -> DataFrame:
    """Lines per resolved symbol whose price text is missing or matches no locale rule."""
    missing = is_blank("product_price")
    return lines.groupBy("product_currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("unit_price").isNotNull()).alias("parsed"),
        F.count_if(~missing & F.col("unit_price").isNull()).alias("unparsed"),
        F.count_if(missing).alias("missing"),
    )


def unresolved_currency_report(lines: DataFrame) -> DataFrame:
    """Lines whose currency could not be resolved, by symbol and storefront host."""
    return (
        lines.where(F.col("currency_code").isNull())
        .groupBy("product_currency", url_host("current_url").alias("domain"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("event_id").alias("event_count"))
    )


def replayed_checkouts(events: DataFrame) -> DataFrame:
    """Orders whose checkout was exported more than once, as exact repeats or as replays."""
    checkouts = events.where(F.col("collection") == CHECKOUT).select(
        normalize_id("order_id").alias("order_id"), "_id", "time_stamp"
    )
    return (
        checkouts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_id").alias("document_count"),
            F.min("time_stamp").alias("first_time"),
            F.max("time_stamp").alias("last_time"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "order_id",
            "row_count",
            "document_count",
            (F.col("row_count") - F.col("document_count")).alias("exact_repeats"),
            "first_time",
            "last_time",
        )
    )


def late_arrival_report(lines_with_export: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """How late lines reach the export, per UTC order day; sizes the lookback of incremental loads."""
    delay_us = F.unix_micros("export_ts") - F.unix_micros("order_timestamp")
    late = delay_us > late_after_hours * 3600 * 1_000_000
    return (
        lines_with_export.where(F.col("order_timestamp").isNotNull())
        .groupBy(utc_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(late).alias("late_lines"),
            F.max(delay_us).alias("__max_us"),
        )
        .select(
            "order_date",
            "line_count",
            "late_lines",
            (F.col("late_lines") / F.col("line_count")).alias("late_share"),
            (F.col("__max_us") / 3_600_000_000).alias("max_delay_hours"),
        )
    )


def ip_lookup_quality(ip_locations: DataFrame) -> DataFrame:
    """Profile of the IP lookup's defects in one pass over its rows and one per address."""
    blank = is_blank("ip")
    junk = None
    for c in GEOGRAPHY:
        cond = scrub_markers(c).isNull() & F.col(c).isNotNull()
        junk = cond if junk is None else (junk | cond)
    scrubbed = [scrub_markers(c).alias(c) for c in GEOGRAPHY]
    empty = None
    for c in GEOGRAPHY:
        cond = F.coalesce(F.col(c), F.lit("")) == ""
        empty = cond if empty is None else (empty & cond)
    rows = ip_locations.select(F.col("ip"), blank.alias("blank"), junk.alias("junk"), *scrubbed)
    per_ip = (
        rows.where(~F.col("blank"))
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*GEOGRAPHY)).alias("variants"),
            F.count_if(empty).alias("empty_rows"),
        )
    )
    row_profile = rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("blank").alias("blank_ip_rows"),
        F.count_if("junk").alias("junk_rows"),
    )
    ip_profile = per_ip.agg(
        F.count_if(F.col("n") > 1).alias("repeated_ips"),
        F.count_if(F.col("variants") > 1).alias("conflicting_ips"),
        F.coalesce(F.sum("empty_rows"), F.lit(0)).alias("empty_geography_rows"),
    )
    return _side_by_side(row_profile, ip_profile)


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of two one-row aggregates as one row, without a join."""
    lcols, rcols = left.columns, right.columns
    tagged = left.select(F.lit(0).alias("__s"), F.struct(*lcols).alias("__l"), F.lit(None).alias("__r")).unionByName(
        right.select(F.lit(1).alias("__s"), F.lit(None).alias("__l"), F.struct(*rcols).alias("__r")),
        allowMissingColumns=True,
    )
    return tagged.agg(
        *[F.max(F.col("__l")[c]).alias(c) for c in lcols], *[F.max(F.col("__r")[c]).alias(c) for c in rcols]
    )


def location_key_collisions(dim_location: DataFrame) -> DataFrame:
    """Location keys shared by several location rows, such as a country under two spellings."""
    parts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("country_code", "region_name", "city_name")]
    return (
        dim_location.where(F.col("location_key") != UNKNOWN_KEY)
        .groupBy(*parts)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_set("country_name")).alias("country_names"),
        )
        .where(F.col("row_count") > 1)
    )


def customer_interval_audit(dim_customer: DataFrame) -> DataFrame:
    """Overlapping, gapped, empty or non-current version chains; one row per account and defect."""
    versions = dim_customer.where(F.col("customer_key") != UNKNOWN_KEY).select(
        "customer_id", "start_date", "end_date", "is_current"
    )
    chained = next_start(versions, "customer_id", "start_date", "next_start")
    open_end = F.timestamp_seconds(F.lit(OPEN_END_SECONDS))
    per_customer = chained.groupBy("customer_id").agg(
        F.count_if(F.col("next_start") < F.col("end_date")).alias("overlap"),
        F.count_if(F.col("next_start") > F.col("end_date")).alias("gap"),
        F.count_if(F.col("end_date") <= F.col("start_date")).alias("empty_interval"),
        F.count_if("is_current").alias("__current"),
        F.count_if(
            F.col("is_current") & (F.col("next_start").isNotNull() | (F.col("end_date") != open_end))
        ).alias("current_not_last"),
    )
    duplicates = (
        versions.groupBy("customer_id", "start_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("customer_id")
        .agg(F.sum(F.col("n") - 1).alias("count"))
        .select("customer_id", F.lit("duplicate_start").alias("defect"), "count")
    )
    defects = per_customer.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("overlap").alias("defect"), F.col("overlap").alias("count")),
                F.struct(F.lit("gap").alias("defect"), F.col("gap").alias("count")),
                F.struct(F.lit("empty_interval").alias("defect"), F.col("empty_interval").alias("count")),
                F.struct(
                    F.lit("no_current").alias("defect"),
                    F.when(F.col("__current") == 0, 1).otherwise(0).cast("long").alias("count"),
                ),
                F.struct(
                    F.lit("many_current").alias("defect"),
                    F.when(F.col("__current") > 1, F.col("__current")).otherwise(0).cast("long").alias("count"),
                ),
                F.struct(F.lit("current_not_last").alias("defect"), F.col("current_not_last").alias("count")),
            )
        ).alias("d"),
    ).select("customer_id", "d.defect", "d.count")
    return defects.where(F.col("count") > 0).unionByName(duplicates)


def _quantities(df: DataFrame, src: int) -> DataFrame:
    return df.select(
        F.lit(src).alias("src"),
        F.col("order_qty").alias("qty"),
        F.col("sales_amount").cast("decimal(38,2)").alias("amount"),
    )


def fact_conservation_audit(lines: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Quantity, local amount and row totals of staged lines, fact and mart, in one aggregation."""
    keyed = _keyed_lines(lines)
    stacked = (
        keyed.select(
            F.lit(0).alias("src"),
            F.col("order_qty").alias("qty"),
            (F.col("order_qty") * F.col("unit_price")).cast("decimal(38,2)").alias("amount"),
        )
        .unionByName(_quantities(fact, 1))
        .unionByName(_quantities(mart, 2))
    )

    def of(src: int, c):
        return F.when(F.col("src") == src, c)

    return stacked.agg(
        F.sum(of(0, F.col("qty"))).alias("line_qty"),
        F.sum(of(0, F.col("amount"))).cast(LOCAL_TOTAL).alias("line_amount"),
        F.count(of(1, F.lit(1))).alias("fact_rows"),
        F.sum(of(1, F.col("qty"))).alias("fact_qty"),
        F.sum(of(1, F.col("amount"))).cast(LOCAL_TOTAL).alias("fact_amount"),
        F.count(of(2, F.lit(1))).alias("mart_rows"),
        F.sum(of(2, F.col("qty"))).alias("mart_qty"),
        F.sum(of(2, F.col("amount"))).cast(LOCAL_TOTAL).alias("mart_amount"),
    )


def line_rules() -> list[tuple[str, object]]:
    """Rules a staged line must pass before it feeds the fact, as (reason, failing condition)."""
    return [
        ("order_id_null", F.col("order_id").isNull()),
        ("order_timestamp_null", F.col("order_timestamp").isNull()),
        ("product_id_null", is_blank("product_id")),
        ("quantity_not_positive", F.col("order_qty").isNull() | (F.col("order_qty") <= 0)),
        ("price_unparsed", ~is_blank("product_price") & F.col("unit_price").isNull()),
        ("price_missing", is_blank("product_price")),
        ("currency_unresolved", F.col("currency_code").isNull()),
    ]


def line_failures(lines: DataFrame) -> DataFrame:
    """Lines with the list of rules each one fails (empty when it passes)."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in line_rules()])
    return lines.withColumn("failed_rules", F.filter(reasons, lambda r: r.isNotNull()))


def quarantine_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged lines into (lines passing every rule, one row per failing line and reason)."""
    checked = line_failures(lines)
    good = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = checked.where(F.size("failed_rules") > 0).select(
        "event_id", "cart_index", "order_id", "product_id", F.explode("failed_rules").alias("reason")
    )
    return good, quarantined


def fact_load_drift(stored: DataFrame, full: DataFrame) -> DataFrame:
    """Rows of the fact on which a stored table and a full build disagree.

    `drift` tells whether the stored side misses the row, has it in excess or
    holds other values.
    """
    key, compared = ["order_id", "product_id"], ["order_timestamp", "order_qty", "sales_amount"]
    side = lambda fact, name: fact.select(*key, F.struct(*compared).alias(name))
    both = side(stored, "stored").join(side(full, "full"), key, "full")
    drift = F.when(F.col("stored").isNull(), "missing").when(F.col("full").isNull(), "extra").when(~F.col("stored").eqNullSafe(F.col("full")), "changed")
    return both.withColumn("drift", drift).where("drift is not null").select(
        *key,
        utc_date(F.when(F.col("full").isNull(), F.col("stored.order_timestamp")).otherwise(F.col("full.order_timestamp"))).alias("order_date"),
        "drift",
        F.col("stored.order_qty").alias("stored_qty"),
        F.col("full.order_qty").alias("full_qty"),
        F.col("stored.sales_amount").alias("stored_amount"),
        F.col("full.sales_amount").alias("full_amount"),
    )


def prices_against_catalog(lines: DataFrame, products: DataFrame, rates: DataFrame, factor: float = 3.0) -> DataFrame:
    """How far prices paid lie from catalog prices, per currency code and symbol.

    A symbol or price format that is read wrongly shows as a ratio far from 1.
    Lines are counted by product and price first, so the exact median looks at
    the different prices in the shop, not at every sale.
    """
    price = F.col("price")
    usable = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < float("inf"))
    catalog = products.where(usable).groupBy("product_id").agg(F.min("price").alias("catalog_price"))
    paid = lines.where("unit_price > 0").groupBy("currency_code", "product_currency", "product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    known = rates.where("rate_to_usd > 0").select("currency_code", "rate_to_usd")
    ratio = F.col("unit_price").cast("double") * F.col("rate_to_usd").cast("double") / F.col("catalog_price")
    compared = paid.join(F.broadcast(known), "currency_code").join(catalog, "product_id").withColumn("ratio", ratio)
    lines_where = lambda far: F.sum(F.when(far, F.col("n")).otherwise(0))
    return compared.groupBy("currency_code", "product_currency").agg(
        F.sum("n").alias("line_count"),
        F.percentile("ratio", 0.5, F.col("n")).alias("median_ratio"),
        lines_where(F.col("ratio") < 1 / factor).alias("low_lines"),
        lines_where(F.col("ratio") > factor).alias("high_lines"),
    )
