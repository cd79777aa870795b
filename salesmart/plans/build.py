"""The full warehouse build: stage, write dimensions, facts and mart, then check.

A build into a folder that holds a warehouse refreshes it: everything but the
fact is replaced, and the fact is merged by key.  Readers see the tables of the
last finished build until the new ones are complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dimensional import UNKNOWN_KEY
from salesmart.operators.privacy import account_digest, hide_accounts
from salesmart.plans.facts import LOOKED_UP, look_up_again
from salesmart.plans.loads import GRAIN, refresh_fact
from salesmart.plans.quality_suite import run_quality_suite
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.daytable import DayPartitionedTable, Snapshot
from salesmart.sources.readers import RawSources
from salesmart.sources.schemas import DIM_LOCATION
from salesmart.sources.storage import RunFolder, check_contract, publish_view

# Dimensions are written before the facts that key against them, the mart last.
DIMENSION_ORDER = (
    "dim_date",
    "dim_currency",
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_location",
    "bridge_store_domain",
)
STAGING_VIEWS = {
    "stg_order_lines": "stg_order_lines",
    "stg_products": "stg_products",
    "stg_dim_location": "stg_dim_location",
    "stg_store": "stg_store",
}


FACT = "fact_sales_order_detail"


class StoredWarehouse:
    """Tables of a warehouse written under one folder.

    The fact is a versioned table.  Every other table lies in the folder of the
    run that wrote it, and `_tables` names the folders that belong to a version
    of the fact.  Publishing that version therefore switches readers to all new
    tables at once; a run stopped before leaves the old ones in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex[:16]
        self._written: list[str] = []

    def fact_table(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/{FACT}")

    def folders(self) -> dict[str, str]:
        """The run folder of every published table but the fact."""
        published = self.fact_table().published()
        if published is None:
            return {}
        tables = self.spark.read.parquet(f"{self.root}/_tables").join(published, "attempt")
        return {r.table: r.run for r in tables.groupBy("table").agg(F.max_by("run", "version").alias("run")).collect()}

    def read(self, table: str) -> DataFrame:
        """A published table."""
        if table == FACT:
            return self.fact_table().read().drop("order_date")
        return self.spark.read.parquet(f"{self.root}/{self.folders()[table]}/{table}")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Store a new state of a table, which readers see after `publish`."""
        path = f"{self.root}/{self._run}/{table}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        self._written.append(table)
        return self.spark.read.parquet(path)

    def publish(self, fact: Snapshot) -> None:
        """Switch readers to the prepared version of the fact and to all tables this run has written."""
        rows = [(fact.attempt, name, self._run) for name in self._written]
        tables = self.spark.createDataFrame(rows, "attempt string, table string, run string")
        tables.coalesce(1).write.mode("append").parquet(f"{self.root}/_tables")
        self.fact_table().publish(fact)

    def respect_erasures(self, wh: Warehouse) -> Warehouse:
        """Keep the personal data of erased accounts out of what `wh` builds or loads."""
        return wh.use(erased=self.read("erased_accounts")) if "erased_accounts" in self.folders() else wh


def build_warehouse(
    wh: Warehouse, out_dir: str, run_checks: bool = True, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """Build every table from the raw inputs into `out_dir` and return rows written per table.

    Staging relations are published as views; the staged lines, read by five
    later builds, are stored once.  Each dimension is written and read back
    before the facts key against it, so the fact plan scans small stored
    tables instead of re-deriving them, and the location dimension's schema
    contract is checked before it is written.  The fact is stored partitioned
    by UTC day and clustered by currency and product within each day.  The
    quality suite runs over the stored tables and its results are stored too.

    Over a warehouse stored earlier, the fact is refreshed as `refresh_fact`
    does with `lookback`; all else is replaced.
    """
    spark = wh.spark
    store = StoredWarehouse(spark, out_dir)
    store.respect_erasures(wh)
    lines = store.write(wh.stg_order_lines, "stg_order_lines")
    wh.use(stg_order_lines=lines, core_lines=lines, dimension_lines=lines)
    for name in STAGING_VIEWS:
        publish_view(getattr(wh, name), name)

    stored: dict[str, DataFrame] = {"stg_order_lines": lines}
    for name in DIMENSION_ORDER:
        df = getattr(wh, name)
        if name == "dim_location":
            check_contract(df, DIM_LOCATION)
        stored[name] = store.write(df, name)
        wh.use(**{name: stored[name]})

    stored["fact_exchange_rate"] = store.write(wh.fact_exchange_rate, "fact_exchange_rate")
    fact_table = store.fact_table()
    version = refresh_fact(wh, fact_table, lookback=lookback, publish=False)
    stored[FACT] = fact_table.read(snapshot=version).drop("order_date")
    stored["mart_sales_report"] = store.write(wh.mart_for(stored[FACT]), "mart_sales_report")

    checked = {
        **stored,
        "stg_products": wh.stg_products,
        "stg_dim_location": wh.stg_dim_location,
        "stg_store": wh.stg_store,
    }
    if run_checks:
        store.write(run_quality_suite(checked), "quality_results")
    store.publish(version)

    order = ["stg_order_lines", "stg_products", "stg_dim_location", "stg_store", *DIMENSION_ORDER,
             "fact_exchange_rate", FACT, "mart_sales_report"]
    counts = [
        checked[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in order
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_lookups(store: StoredWarehouse, lookups: RawSources, scratch: RunFolder) -> None:
    """Bring a stored warehouse up to date after the catalog, the IP lookup or the exchange rates change.

    The product and location dimensions, the exchange rates and the mart are
    replaced.  Fact rows get what follows from the lookups anew, from their own
    stored columns: events are never read, and days without a changed row keep
    their files.  Readers switch to all new tables at once.
    """
    wh = Warehouse(store.spark, lookups, materialize=scratch)
    wh.use(**{name: store.read(name) for name in ("dim_date", "dim_currency", "dim_store")})
    check_contract(wh.dim_location, DIM_LOCATION)
    for name in ("dim_product", "dim_location", "fact_exchange_rate"):
        wh.use(**{name: store.write(getattr(wh, name), name)})

    table = store.fact_table()
    renewed = look_up_again(table.read(), wh.dim_product, wh.stg_dim_location, wh.ip_addresses, lookups.exchange_rates)
    version = table.prepare_changes(renewed)
    store.write(wh.mart_for(table.read(snapshot=version)), "mart_sales_report")
    store.publish(version)


def lookup_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a refreshed fact; `changed` marks those whose looked-up columns differ from the fact before."""
    old = before.select(*GRAIN, F.struct(*LOOKED_UP).alias("__before"))
    return after.join(old, GRAIN, "left").select(
        *GRAIN, "order_qty", "sales_amount", *LOOKED_UP,
        (~F.struct(*LOOKED_UP).eqNullSafe(F.col("__before"))).alias("changed"),
    )


def erase_customers(store: StoredWarehouse, accounts: Iterable[str]) -> None:
    """Erase the personal data of some accounts from a stored warehouse; their sales stay in every total.

    Staged lines of the accounts lose account id, email and IP address, the
    customer dimension loses their versions, and fact rows with such a line get
    the unknown customer and no IP address.  Only the days of these rows are
    rewritten.  Digests of the accounts are stored, so that later builds, and
    loads of a warehouse given to `respect_erasures`, keep the data out.  These
    cannot locate the sales any more and count them under the unknown location.

    Readers switch to the erased tables at once.  Files of earlier versions
    still hold the data until the folder's retention removes them.
    """
    spark = store.spark
    wanted = spark.createDataFrame([(a,) for a in accounts], "account string")
    wanted = wanted.select(account_digest("account").alias("account_digest")).where("account_digest is not null")
    earlier = [store.read("erased_accounts")] if "erased_accounts" in store.folders() else []
    erased = store.write(reduce(DataFrame.unionByName, earlier, wanted).distinct().coalesce(1), "erased_accounts")

    lines = store.write(hide_accounts(store.read("stg_order_lines"), erased), "stg_order_lines")
    customers = store.read("dim_customer")
    store.write(customers.join(erased, account_digest("customer_id") == erased["account_digest"], "left_anti"), "dim_customer")

    table = store.fact_table()
    fact = table.read()
    shown = (F.col("customer_key") != UNKNOWN_KEY) | F.col("ip_address").isNotNull()
    rows = fact.join(erased_orders(lines).withColumn("__theirs", F.lit(True)), GRAIN, "left")
    rows = rows.withColumn("changed", F.col("__theirs").isNotNull() & shown)
    hidden = {"customer_key": F.lit(UNKNOWN_KEY).cast("bigint"), "ip_address": F.lit(None).cast("string")}
    rows = rows.withColumns({c: F.when(F.col("changed"), v).otherwise(F.col(c)) for c, v in hidden.items()})
    store.publish(table.prepare_changes(rows.select(*fact.columns, "changed")))


def erased_orders(lines: DataFrame) -> DataFrame:
    """Order and product of every fact row that an erased account has a line in."""
    return lines.where("erased").select(*GRAIN).distinct()
