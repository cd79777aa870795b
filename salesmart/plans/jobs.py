"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

The folder holds one table per raw input (`tracking_events`,
`product_catalog`, `ip_locations`, `currency_url_map`, `exchange_rates`).
Each job builds what it needs from the raw inputs and returns a DataFrame;
jobs that store tables write them below `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import approx as AP
from salesmart.plans import audits as A
from salesmart.plans import baskets as K
from salesmart.plans import build as B
from salesmart.plans import groups as G
from salesmart.plans import insights as I
from salesmart.plans import quality_suite as Q
from salesmart.plans import reports as R
from salesmart.plans import staging as S
from salesmart.plans import visits as V
from salesmart.operators.privacy import mask_table
from salesmart.plans.pseudonyms import pseudonymize
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.daytable import DayPartitionedTable
from salesmart.sources.readers import RawSources
from salesmart.sources.schemas import AUDIT_COLUMNS, DIM_LOCATION
from salesmart.sources.storage import RunFolder, check_contract, new_run_dir, publish_view

UTC = dt.timezone.utc


def prepare_session(spark: SparkSession) -> None:
    """Jobs run on UTC so that timestamps render as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse(spark: SparkSession, source_dir: str, materialize: bool = True) -> Warehouse:
    """The warehouse over the raw inputs in `source_dir`; shared relations are stored in a new run folder."""
    prepare_session(spark)
    store = RunFolder(spark, "warehouse", compression="zstd") if materialize else None
    return Warehouse(spark, RawSources.from_dir(spark, source_dir), materialize=store)


def written_fact(spark: SparkSession, wh: Warehouse, name: str = "fact_sales_order_detail") -> DayPartitionedTable:
    """Write the warehouse's fact as a day-partitioned table in a new run folder."""
    table = DayPartitionedTable(spark, f"{new_run_dir(spark, name)}/{name}")
    table.overwrite(wh.fact_sales_order_detail)
    return table


def without_day(df: DataFrame) -> DataFrame:
    """The fact without its stored partition column."""
    return df.drop("order_date")


# staging ----------------------------------------------------------------------


def stage_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout events as cleaned cart lines, published as the `stg_order_lines` view."""
    return publish_view(warehouse(spark, source_dir).stg_order_lines, "stg_order_lines")


def parse_line_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart item price text next to the decimal local price the five locale rules give it."""
    return S.parse_line_prices(warehouse(spark, source_dir).stg_order_lines)


def resolve_line_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's currency symbol (item, URL lookup, event) and the ISO code the rules give it."""
    return S.resolve_line_currency(warehouse(spark, source_dir).stg_order_lines)


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows with a product id, renamed for the product dimension; published as `stg_products`."""
    return publish_view(warehouse(spark, source_dir).stg_products, "stg_products")


def stage_ip_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """IP lookup rows with an address, error text nulled out and the geography keyed; published as `stg_dim_location`."""
    return publish_view(warehouse(spark, source_dir).stg_dim_location, "stg_dim_location")


def stage_store_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (store id, storefront host) pairs of the checkout lines; published as `stg_store`."""
    return publish_view(warehouse(spark, source_dir).stg_store, "stg_store")


# dimensions -------------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table in full to a new run folder and return it read back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering the whole years in which sales occur."""
    return _written(spark, warehouse(spark, source_dir).dim_date, "dim_date")


def build_dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies that occur on sales lines, keyed and named; written in full."""
    return _written(spark, warehouse(spark, source_dir).dim_currency, "dim_currency")


def build_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ids of the sales lines, keyed, padding kept; written in full."""
    return _written(spark, warehouse(spark, source_dir).dim_store, "dim_store")


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed catalog rows plus the unknown product; written in full."""
    return _written(spark, warehouse(spark, source_dir).dim_product, "dim_product")


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct scrubbed geography plus the unknown member; the schema contract is checked before the write."""
    return _written(spark, check_contract(warehouse(spark, source_dir).dim_location, DIM_LOCATION), "dim_location")


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 email history per signed-in account plus the unknown customer; written in full."""
    return _written(spark, warehouse(spark, source_dir).dim_customer, "dim_customer")


def build_bridge_store_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store keys to the storefront hosts each store served; written in full."""
    return _written(spark, warehouse(spark, source_dir).bridge_store_domain, "bridge_store_domain")


def build_fact_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange rates keyed and linked to their date and currency rows; written in full."""
    return _written(spark, warehouse(spark, source_dir).fact_exchange_rate, "fact_exchange_rate")


# fact and mart ----------------------------------------------------------------


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, written partitioned by UTC day and read back."""
    wh = warehouse(spark, source_dir)
    return without_day(written_fact(spark, wh).read())


def build_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat PII-free reporting table, one row per fact row; written in full."""
    wh = warehouse(spark, source_dir)
    return _written(spark, wh.mart_sales_report, "mart_sales_report")


# reports ----------------------------------------------------------------------


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total USD revenue of the mart, with all and priced line counts."""
    return R.total_revenue(warehouse(spark, source_dir).mart_sales_report)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct orders and lines of the mart."""
    return R.total_orders(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD and local revenue, lines and orders per original currency."""
    return R.revenue_by_currency(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and orders per customer country located by IP."""
    return R.revenue_by_country(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily USD revenue, orders and lines."""
    return R.revenue_by_day(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and orders per calendar month."""
    return R.revenue_by_month(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue, units and orders per product category and gender."""
    return R.revenue_by_category(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue, orders and selling days per day of the week."""
    return R.revenue_by_weekday(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and orders per store."""
    return R.revenue_by_store(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and orders per storefront host of the order page."""
    return R.revenue_by_domain(warehouse(spark, source_dir).fact_sales_order_detail)


def revenue_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and orders per UTC hour of the order time."""
    return R.revenue_by_hour_of_day(warehouse(spark, source_dir).mart_sales_report)


def refund_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds apart from sales, per currency and store."""
    wh = warehouse(spark, source_dir)
    return R.refund_report(wh.stg_order_lines, wh.sources.exchange_rates)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return K.products_bought_together(warehouse(spark, source_dir).stg_order_lines, RunFolder(spark, "baskets"))


def cart_conversion_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers per product who put it in the cart, and who then ordered it."""
    return K.cart_conversion_by_product(warehouse(spark, source_dir).sources.events)


def report_stored_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard figures from the mart of a stored warehouse."""
    stored, _ = _built(spark, source_dir)
    return R.dashboard(stored.read("mart_sales_report"), RunFolder(spark, "dashboard"))


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest USD revenue, unknown product left out."""
    return R.top_products(warehouse(spark, source_dir).mart_sales_report, k)


def average_order_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean USD order value, orders and revenue per customer country."""
    return R.average_order_value_by_country(warehouse(spark, source_dir).mart_sales_report)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime USD revenue, orders, versions and first and last order per signed-in customer."""
    wh = warehouse(spark, source_dir)
    return R.revenue_by_customer(wh.fact_sales_order_detail, wh.dim_customer)


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many signed-in customers ordered more than once."""
    wh = warehouse(spark, source_dir)
    return R.customer_repeat_rate(wh.fact_sales_order_detail, wh.dim_customer)


def missing_rate_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local revenue that cannot be converted, per currency without a rate."""
    return R.missing_rate_exposure(warehouse(spark, source_dir).fact_sales_order_detail)


def uncatalogued_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold but absent from the catalog, with how often and when."""
    return R.uncatalogued_products(warehouse(spark, source_dir).fact_sales_order_detail)


def unlocated_sales_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    """IP addresses of sales the lookup cannot place, for refreshing the lookup."""
    return R.unlocated_sales_ips(warehouse(spark, source_dir).fact_sales_order_detail)


def coverage_report(spark: SparkSession, source_dir: str, outlier_qty: int = 100) -> DataFrame:
    """Fact rows with missing measures, unknown members, empty geography or outlier quantities."""
    wh = warehouse(spark, source_dir)
    return R.coverage_report(wh.fact_sales_order_detail, wh.ip_addresses, outlier_qty)


DEFAULT_PERIOD = (dt.datetime(2020, 4, 1, tzinfo=UTC), dt.datetime(2020, 5, 1, tzinfo=UTC))


def sales_in_period(
    spark: SparkSession,
    source_dir: str,
    start: dt.datetime = DEFAULT_PERIOD[0],
    end: dt.datetime = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Fact rows of a time range, reading only the day partitions that overlap it."""
    wh = warehouse(spark, source_dir)
    table = written_fact(spark, wh)
    return without_day(read_period(table, start, end)).drop(*AUDIT_COLUMNS)


def read_period(table: DayPartitionedTable, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of [start, end) from the day partitions overlapping the range only."""
    snap = table.snapshot()
    first = start.astimezone(UTC).date()
    last = (end - dt.timedelta(microseconds=1)).astimezone(UTC).date()
    days = [d for d in snap.days if d is not None and first <= d <= last]
    return R.sales_in_period(table.read(days, snap), start, end)


def partition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day partition of the fact as written."""
    wh = warehouse(spark, source_dir)
    return R.partition_profile(written_fact(spark, wh).read())


# audits -----------------------------------------------------------------------


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-product pairs found on several checkout lines before the fact merges them."""
    return A.repeated_order_lines(warehouse(spark, source_dir).stg_order_lines)


def mixed_currency_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-product pairs whose lines carry different currencies but are summed together."""
    return A.mixed_currency_orders(warehouse(spark, source_dir).stg_order_lines)


def unparsed_price_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed, unparsed and missing prices per resolved currency symbol."""
    return A.unparsed_price_report(warehouse(spark, source_dir).stg_order_lines)


def unresolved_currency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines without an ISO code, per symbol and storefront host."""
    return A.unresolved_currency_report(warehouse(spark, source_dir).stg_order_lines)


def replayed_checkouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose checkout was exported more than once, as exact copies or replays."""
    return A.replayed_checkouts(warehouse(spark, source_dir).sources.events)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late lines reach the export per order day, to size load lookbacks."""
    wh = warehouse(spark, source_dir)
    return A.late_arrival_report(S.stage_order_lines(wh.sources.events, wh.sources.url_currency, keep_export_ts=True))


def ip_lookup_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank, junk, repeated, conflicting and empty rows of the IP lookup."""
    return A.ip_lookup_quality(warehouse(spark, source_dir).sources.ip_locations)


def location_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location keys shared by several geography rows."""
    return A.location_key_collisions(warehouse(spark, source_dir).dim_location)


def customer_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping, gapped, empty or non-current customer version chains."""
    return A.customer_interval_audit(warehouse(spark, source_dir).dim_customer)


def fact_conservation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, amount and row totals of lines, fact and mart, side by side."""
    wh = warehouse(spark, source_dir)
    return A.fact_conservation_audit(wh.stg_order_lines, wh.fact_sales_order_detail, wh.mart_sales_report)


def quarantine_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine failing lines to a side table and build the fact from the lines that pass."""
    wh = warehouse(spark, source_dir)
    store = RunFolder(spark, "quarantine", compression="zstd")
    # Stored, because both tables and the dimensions read the staged lines.
    lines = store(wh.stg_order_lines, "stg_order_lines")
    wh.use(stg_order_lines=lines, core_lines=lines)
    good, quarantined = A.quarantine_invalid_lines(lines)
    valid = store(good, "valid_order_lines")
    table = DayPartitionedTable(spark, store.table_path("fact_sales_order_detail"))
    table.overwrite(wh.fact_for(valid))
    return store(quarantined, "quarantined_order_lines")


# whole build and checks -------------------------------------------------------


def _built(spark: SparkSession, source_dir: str):
    """Build and store the warehouse in a new run folder."""
    wh = warehouse(spark, source_dir)
    out = new_run_dir(spark, "warehouse-build")
    counts = B.build_warehouse(wh, out)
    return B.StoredWarehouse(spark, out), counts


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store every table, run the checks, and report the rows written per table."""
    return _built(spark, source_dir)[1]


def _stored_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every warehouse table, built, stored and read back, by name."""
    wh = warehouse(spark, source_dir)
    out = new_run_dir(spark, "warehouse-build")
    B.build_warehouse(wh, out, run_checks=False)
    stored = B.StoredWarehouse(spark, out)
    tables = {name: stored.read(name) for name in Q.WAREHOUSE_TABLES if name not in B.STAGING_VIEWS}
    tables.update(
        stg_order_lines=stored.read("stg_order_lines"),
        stg_products=wh.stg_products,
        stg_dim_location=wh.stg_dim_location,
        stg_store=wh.stg_store,
    )
    return tables


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 58 warehouse checks: violations and pass flag per check."""
    return Q.run_quality_suite(_stored_tables(spark, source_dir))


def list_quality_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the hand-written range rules or the single-current-version rule."""
    return Q.list_quality_violations(_stored_tables(spark, source_dir))


# privacy ----------------------------------------------------------------------


def mask_pii_columns(spark: SparkSession, source_dir: str, grants: frozenset[str] = frozenset()) -> DataFrame:
    """The sales fact as a reader without the PII grant sees it: the IP address hidden, all else unchanged.

    Masking runs after every join that needs the real address.  The other
    tagged tables are published under `<table>_for_reader` with the same policy.
    """
    wh = warehouse(spark, source_dir)
    readable = {
        "stg_order_lines": wh.stg_order_lines,
        "stg_dim_location": wh.stg_dim_location,
        "dim_customer": wh.dim_customer.drop(*AUDIT_COLUMNS),
    }
    for name, df in readable.items():
        publish_view(mask_table(df, name, grants), f"{name}_for_reader")
    fact = wh.fact_sales_order_detail.drop(*AUDIT_COLUMNS)
    return mask_table(fact, "fact_sales_order_detail", grants)


def erase_customer_data(spark: SparkSession, source_dir: str, accounts: tuple[str, ...] = ("5000001",)) -> DataFrame:
    """Erase accounts from a stored warehouse and return its sales fact, with the erased rows marked."""
    stored, _ = _built(spark, source_dir)
    B.erase_customers(stored, accounts)
    erased = B.erased_orders(stored.read("stg_order_lines")).withColumn("erased", F.lit(True))
    return stored.read(B.FACT).join(erased, ["order_id", "product_id"], "left").select(
        "order_id", "product_id", "customer_key", "ip_address", "order_qty", "sales_amount",
        F.coalesce("erased", F.lit(False)).alias("erased"),
    )


def pseudonymize_raw_data(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Store a copy of all raw inputs with pseudonyms for personal data, and return its events.

    Copies made with one secret share their pseudonyms.  Without a secret, a
    random one is used and forgotten.
    """
    prepare_session(spark)
    out = new_run_dir(spark, "pseudonymized")
    pseudonymize(RawSources.from_dir(spark, source_dir), secret or secrets.token_bytes(32)).write(out)
    return RawSources.from_dir(spark, out).events.select(
        "_id", "collection", "order_id", "time_stamp", "user_id_db", "email_address", "ip", "device_id"
    )


# approximate statistics -------------------------------------------------------


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct orders, with the exact row count."""
    return AP.approx_distinct_orders(warehouse(spark, source_dir).mart_sales_report)


def approx_distinct_buyers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct signed-in buyers per country."""
    wh = warehouse(spark, source_dir)
    return AP.approx_distinct_buyers_by_country(wh.fact_sales_order_detail, wh.dim_customer, wh.dim_location)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of USD order value from a quantile summary."""
    return AP.approx_order_value_quantiles(warehouse(spark, source_dir).mart_sales_report)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products above a revenue share, from mergeable Misra-Gries summaries."""
    return AP.approx_top_products(warehouse(spark, source_dir).mart_sales_report)


# connected groups -------------------------------------------------------------


def link_guest_checkouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout documents grouped by shared account, email or device, transitively."""
    wh = warehouse(spark, source_dir)
    return G.link_guest_checkouts(wh.sources.events, RunFolder(spark, "checkout-groups"))


def store_domain_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores grouped through the storefront hosts they share."""
    wh = warehouse(spark, source_dir)
    return G.store_domain_groups(wh.stg_store, RunFolder(spark, "store-groups"))


# learned views ----------------------------------------------------------------


def infer_missing_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted ISO code for lines the currency rules leave unresolved."""
    return I.infer_missing_currency(warehouse(spark, source_dir).stg_order_lines)


def predict_unlocated_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted country for sales the IP lookup cannot place."""
    wh = warehouse(spark, source_dir)
    # Stored, because every level of the model reads the sales again.
    columns = ["order_id", "product_id", "store_key", "location_key", "currency_code", "current_url"]
    fact = RunFolder(spark, "countries")(wh.fact_sales_order_detail.select(*columns), "fact")
    return I.predict_unlocated_country(fact, wh.dim_store, wh.dim_location)


def forecast_daily_revenue(spark: SparkSession, source_dir: str, horizon: int = 14) -> DataFrame:
    """Daily USD revenue forecast for the days after the data ends."""
    wh = warehouse(spark, source_dir)
    # Stored, because every fit reads the series again.
    daily = RunFolder(spark, "forecast")(R.revenue_by_day(wh.mart_sales_report), "daily")
    return I.forecast_daily_revenue(spark, daily, horizon)


def detect_quantity_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose quantity is far above what is typical for the product and store."""
    # Stored, because every baseline reads the sales again.
    columns = ["fact_pk", "order_id", "product_id", "store_key", "order_qty"]
    fact = RunFolder(spark, "outliers")(warehouse(spark, source_dir).fact_sales_order_detail.select(*columns), "fact")
    return I.detect_quantity_outliers(fact)


def build_fact_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storefront visits from all tracked events, written in full."""
    prepare_session(spark)
    visits = V.fact_visits(RawSources.from_dir(spark, source_dir).events, RunFolder(spark, "visits"))
    return _written(spark, visits, "fact_visits")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new customers who order again in later weeks."""
    prepare_session(spark)
    return V.customer_cohort_retention(RawSources.from_dir(spark, source_dir).events)


def audit_prices_against_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices paid against catalog prices, per currency code and symbol."""
    wh = warehouse(spark, source_dir)
    return A.prices_against_catalog(wh.stg_order_lines, S.stage_products(wh.sources.products), wh.sources.exchange_rates)
