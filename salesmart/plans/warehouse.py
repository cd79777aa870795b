"""The whole sales warehouse, from raw inputs to the reporting mart."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.functions.money import DEFAULT_SHOP
from salesmart.operators.dimensional import DEFAULT_ACTOR
from salesmart.operators.history import DEFAULT_BUCKET_SECONDS
from salesmart.operators.privacy import hide_accounts
from salesmart.plans import dimensions as D
from salesmart.plans import staging as S
from salesmart.plans.facts import Dimensions, build_fact_sales, ip_lookup
from salesmart.plans.mart import build_sales_mart, place_labels, product_labels
from salesmart.sources.readers import RawSources


class Warehouse:
    """Lazily defined warehouse tables over a set of raw inputs.

    Each attribute is a DataFrame plan; nothing runs until an action.  With
    `materialize` set, the relations many others read (the staged lines, the
    lines merged per fact row and the customer history) are written once and
    read back, so later builds scan stored data instead of re-deriving it in
    every branch of their plans.  So are the lookups with one row per key: Spark splits the join
    of a hot key only when neither side is an aggregate of the same plan.  Tables can also be overridden, for example by stored copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: RawSources,
        run_ts: Column | None = None,
        actor: str = DEFAULT_ACTOR,
        shop: str = DEFAULT_SHOP,
        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
        dimension_events: DataFrame | None = None,
        materialize: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.sources = sources
        self.run_ts = run_ts
        self.actor = actor
        self.shop = shop
        self.bucket_seconds = bucket_seconds
        self._dimension_events = dimension_events
        self._materialize = materialize
        self._merges = count(1)
        self.erased: DataFrame | None = None
        """Digests of accounts whose personal data stays out (see `operators.privacy`)."""

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self._materialize(df, name) if self._materialize else df

    # staging ------------------------------------------------------------------

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return self._staged(self.sources.events)

    def _staged(self, events: DataFrame) -> DataFrame:
        lines = S.stage_order_lines(events, self.sources.url_currency, self.shop)
        return lines if self.erased is None else hide_accounts(lines, self.erased)

    def _core(self, lines: DataFrame) -> DataFrame:
        return lines.select(*S.CORE_LINE_COLUMNS, *(["erased"] if "erased" in lines.columns else []))

    @cached_property
    def core_lines(self) -> DataFrame:
        """The staged-line columns the dimensions and the fact read, stored once when materializing."""
        return self._keep(self._core(self.stg_order_lines), "core_lines")

    @cached_property
    def dimension_lines(self) -> DataFrame:
        """Lines the dimensions are built from; all events unless told otherwise."""
        if self._dimension_events is None:
            return self.core_lines
        return self._keep(self._core(self._staged(self._dimension_events)), "dimension_lines")

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stage_products(self.sources.products)

    @cached_property
    def stg_dim_location(self) -> DataFrame:
        return S.stage_ip_locations(self.sources.ip_locations)

    @cached_property
    def ip_addresses(self) -> DataFrame:
        """The IP lookup with one row per address."""
        return self._keep(ip_lookup(self.stg_dim_location), "ip_addresses")

    @cached_property
    def stg_store(self) -> DataFrame:
        return S.stage_store_domains(self.dimension_lines)

    # dimensions ---------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.core_lines, self.run_ts, self.actor)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return D.dim_currency(self.dimension_lines, self.run_ts, self.actor)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(
            D.dim_customer(self.dimension_lines, self.run_ts, self.actor, self.bucket_seconds), "dim_customer"
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return D.dim_product(self.stg_products, self.run_ts, self.actor)

    @cached_property
    def dim_store(self) -> DataFrame:
        return D.dim_store(self.dimension_lines, self.run_ts, self.actor)

    @cached_property
    def dim_location(self) -> DataFrame:
        return D.dim_location(self.stg_dim_location, self.run_ts, self.actor)

    @cached_property
    def bridge_store_domain(self) -> DataFrame:
        return D.bridge_store_domain(self.stg_store, self.dim_store, self.run_ts, self.actor)

    @cached_property
    def fact_exchange_rate(self) -> DataFrame:
        return D.fact_exchange_rate(
            self.sources.exchange_rates, self.dim_date, self.dim_currency, self.run_ts, self.actor
        )

    # facts and mart -----------------------------------------------------------

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(
            date=self.dim_date,
            currency=self.dim_currency,
            customer=self.dim_customer,
            product=self.dim_product,
            store=self.dim_store,
            location=self.dim_location,
            ip_addresses=self.ip_addresses,
        )

    def fact_for(self, lines: DataFrame, audit: bool = True) -> DataFrame:
        """Fact rows of some staged lines, keyed against this warehouse's dimensions."""
        return build_fact_sales(
            lines,
            self.dimensions,
            self.sources.exchange_rates,
            self.run_ts,
            self.actor,
            audit=audit,
            bucket_seconds=self.bucket_seconds,
            keep=lambda merged: self._keep(merged, f"merged_lines_{next(self._merges)}"),
        )

    @cached_property
    def fact_sales_order_detail(self) -> DataFrame:
        return self.fact_for(self.core_lines)

    @cached_property
    def product_labels(self) -> DataFrame:
        return self._keep(product_labels(self.dim_product), "product_labels")

    @cached_property
    def place_labels(self) -> DataFrame:
        return self._keep(place_labels(self.dim_location), "place_labels")

    def mart_for(self, fact: DataFrame) -> DataFrame:
        return build_sales_mart(
            fact, self.dim_date, self.product_labels, self.place_labels, self.dim_store, self.dim_currency
        )

    @cached_property
    def mart_sales_report(self) -> DataFrame:
        return self.mart_for(self.fact_sales_order_detail)

    def use(self, **tables: DataFrame) -> "Warehouse":
        """Replace some tables, typically by their stored copies."""
        for name, df in tables.items():
            self.__dict__[name] = df
        return self
