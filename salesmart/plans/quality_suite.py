"""The warehouse's 58 data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.quality import (
    Check,
    check_compound_unique,
    check_range,
    check_relationship,
    check_single_current,
    check_unique,
    expression,
    length,
    not_null,
    summarize,
    union_violations,
)

WAREHOUSE_TABLES = (
    "stg_order_lines",
    "stg_products",
    "stg_dim_location",
    "dim_date",
    "dim_currency",
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_location",
    "bridge_store_domain",
    "fact_exchange_rate",
    "fact_sales_order_detail",
)

NOT_NULL = {
    "stg_order_lines": ["order_id", "order_timestamp", "product_id", "cart_index"],
    "stg_products": ["product_id"],
    "stg_dim_location": ["ip_address", "location_key"],
    "dim_product": ["product_key", "product_id"],
    "dim_currency": ["currency_key", "currency_code", "currency_name"],
    "fact_sales_order_detail": [
        "fact_pk",
        "order_id",
        "customer_key",
        "date_key",
        "product_key",
        "store_key",
        "currency_key",
        "location_key",
    ],
    "fact_exchange_rate": ["exchange_rate_key", "currency_key", "rate_to_usd"],
    "dim_store": ["store_key", "store_id"],
    "dim_location": ["location_key"],
    "dim_date": ["date_key"],
    "dim_customer": ["customer_key", "customer_id"],
    "bridge_store_domain": ["store_key", "domain"],
}

UNIQUE = {
    "stg_dim_location": ["ip_address"],
    "dim_product": ["product_key", "product_id"],
    "dim_currency": ["currency_key", "currency_code"],
    "fact_sales_order_detail": ["fact_pk"],
    "fact_exchange_rate": ["exchange_rate_key"],
    "dim_store": ["store_key", "store_id"],
    "dim_location": ["location_key"],
    "dim_date": ["date_key"],
    "dim_customer": ["customer_key"],
}

# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("stg_dim_location", "location_key", "dim_location", "location_key"),
    ("fact_sales_order_detail", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales_order_detail", "date_key", "dim_date", "date_key"),
    ("fact_sales_order_detail", "product_key", "dim_product", "product_key"),
    ("fact_sales_order_detail", "store_key", "dim_store", "store_key"),
    ("fact_sales_order_detail", "currency_key", "dim_currency", "currency_key"),
    ("fact_sales_order_detail", "location_key", "dim_location", "location_key"),
    ("fact_exchange_rate", "currency_key", "dim_currency", "currency_key"),
    ("bridge_store_domain", "store_key", "dim_store", "store_key"),
)

# Hand-written range rules: (rule name, table, column, lowest, highest, lowest included).
RANGE_RULES = (
    ("dim_date.day_of_week", "dim_date", "day_of_week", 1, 7, True),
    ("dim_date.month_number", "dim_date", "month_number", 1, 12, True),
    ("dim_date.quarter_number", "dim_date", "quarter_number", 1, 4, True),
    ("fact_exchange_rate.rate_to_usd", "fact_exchange_rate", "rate_to_usd", 0, None, False),
    ("fact_sales_order_detail.order_qty", "fact_sales_order_detail", "order_qty", 0, None, False),
)

SINGLE_CURRENT = "dim_customer.single_current"


def warehouse_checks(t: dict[str, DataFrame]) -> list[Check]:
    checks: list[Check] = []
    for table, cols in NOT_NULL.items():
        checks += [not_null(table, c) for c in cols]
    for table, cols in UNIQUE.items():
        checks += [Check(f"unique_{table}_{c}", table, "unique", c, violations=check_unique(t[table], c)) for c in cols]
    for child, col, parent, field in RELATIONSHIPS:
        checks.append(
            Check(
                f"relationships_{child}_{col}__{parent}",
                child,
                "relationship",
                col,
                violations=check_relationship(t[child], col, t[parent], field),
            )
        )
    checks.append(
        expression("dim_product", "min_price_le_max_price",
                   (F.col("product_key") == -1) | (F.col("min_price") <= F.col("max_price")))
    )
    checks.append(expression("dim_customer", "end_after_start", F.col("end_date") > F.col("start_date")))
    checks.append(length("dim_currency", "currency_code", 3))
    checks.append(
        Check(
            "compound_unique_dim_location_country_region_city",
            "dim_location",
            "compound_unique",
            "country_name,region_name,city_name",
            violations=check_compound_unique(t["dim_location"], ["country_name", "region_name", "city_name"]),
        )
    )
    checks.append(
        Check(
            "assert_dim_customer_single_current_version",
            "dim_customer",
            "single_current",
            "customer_id",
            violations=check_single_current(t["dim_customer"], "customer_id"),
        )
    )
    checks.append(Check("data_quality_core", "warehouse", "range", None, violations=range_violations(t)))
    return checks


def range_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the hand-written range rules, labelled with the rule."""
    named = {
        name: check_range(t[table], col, lo, hi, lo_inclusive=inclusive)
        for name, table, col, lo, hi, inclusive in RANGE_RULES
    }
    ref = {
        "dim_date.day_of_week": F.col("date_key"),
        "dim_date.month_number": F.col("date_key"),
        "dim_date.quarter_number": F.col("date_key"),
        "fact_exchange_rate.rate_to_usd": F.col("currency_code"),
        "fact_sales_order_detail.order_qty": F.concat_ws("|", F.col("order_id"), F.col("product_id")),
    }
    return union_violations(named, ref)


def list_quality_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Every row breaking a hand-written range rule or the single-current-version rule."""
    current = check_single_current(t["dim_customer"], "customer_id").select(
        F.lit(SINGLE_CURRENT).alias("test_name"), F.col("customer_id").cast("string").alias("row_ref")
    )
    return range_violations(t).unionByName(current)


def run_quality_suite(t: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count and pass flag."""
    return summarize(warehouse_checks(t), t)

