"""Scans of the raw inputs and of the curated lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.sources import schemas


def read_source(spark: SparkSession, path: str, schema: StructType, format: str = "parquet") -> DataFrame:
    """Read one raw table with a declared schema; Parquet, JSON lines, ORC or CSV."""
    reader = spark.read.schema(schema).format(format)
    if format == "csv":
        reader = reader.option("header", True).option("encoding", "UTF-8")
    return reader.load(path)


def read_events(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Storefront tracking events with their nested carts."""
    return read_source(spark, path, schemas.EVENTS, format)


def read_products(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Crawled product catalog pages."""
    return read_source(spark, path, schemas.PRODUCTS, format)


def read_ip_locations(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """IP address to geography lookup answers."""
    return read_source(spark, path, schemas.IP_LOCATIONS, format)


def read_seed(spark: SparkSession, path: str, schema: StructType, format: str = "csv") -> DataFrame:
    """A small curated lookup.

    CSV seeds carry a header and may start with a UTF-8 byte order mark and
    quote fields holding commas; leading spaces inside values are kept,
    because a symbol such as ' din.' is stored that way on purpose.
    """
    reader = spark.read.schema(schema).format(format)
    if format == "csv":
        reader = (
            reader.option("header", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    return reader.load(path)


@dataclass(frozen=True)
class RawSources:
    """The five raw inputs of the sales warehouse."""

    events: DataFrame
    products: DataFrame
    ip_locations: DataFrame
    url_currency: DataFrame
    exchange_rates: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, format: str = "parquet") -> "RawSources":
        """Read `<source_dir>/<table>.<format>` for each raw table."""
        base = source_dir.rstrip("/")
        return cls(
            events=read_events(spark, f"{base}/tracking_events.{format}", format),
            products=read_products(spark, f"{base}/product_catalog.{format}", format),
            ip_locations=read_ip_locations(spark, f"{base}/ip_locations.{format}", format),
            url_currency=read_seed(spark, f"{base}/currency_url_map.{format}", schemas.URL_CURRENCY, format),
            exchange_rates=read_seed(spark, f"{base}/exchange_rates.{format}", schemas.EXCHANGE_RATES, format),
        )

    def write(self, out_dir: str, format: str = "parquet") -> None:
        """Store the inputs where `from_dir` finds them; existing tables are never replaced."""
        tables = {
            "tracking_events": self.events,
            "product_catalog": self.products,
            "ip_locations": self.ip_locations,
            "currency_url_map": self.url_currency,
            "exchange_rates": self.exchange_rates,
        }
        for name, df in tables.items():
            df.write.mode("errorifexists").format(format).save(f"{out_dir.rstrip('/')}/{name}.{format}")

    def with_events(self, events: DataFrame) -> "RawSources":
        """The same lookups with another slice of the event stream."""
        return RawSources(events, self.products, self.ip_locations, self.url_currency, self.exchange_rates)
