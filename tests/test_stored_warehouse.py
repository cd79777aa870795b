"""A stored warehouse that is refreshed, reported on and relieved of personal data."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from salesmart.plans import build, jobs
from salesmart.plans import reports as R
from salesmart.plans.audits import fact_load_drift
from salesmart.plans.facts import look_up_again
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.readers import RawSources
from salesmart.sources.schemas import AUDIT_COLUMNS
from salesmart.sources.storage import RunFolder, new_run_dir
from tests.helpers import assert_same_rows, spark_rows

CUTOFF = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    jobs.prepare_session(spark)
    return RawSources.from_dir(spark, small_dir)


@pytest.fixture
def out(spark):
    return new_run_dir(spark, "test-warehouse")


def warehouse(spark, sources, condition="true"):
    return Warehouse(spark, sources.with_events(sources.events.where(condition)), materialize=RunFolder(spark, "test"))


@pytest.mark.parametrize("first", ["false", "true"], ids=["nothing stored yet", "nothing new"])
def test_refresh_equals_a_full_build(spark, sources, out, first):
    build.build_warehouse(warehouse(spark, sources, first), out, run_checks=False)
    build.build_warehouse(warehouse(spark, sources), out, run_checks=False)
    mart = build.StoredWarehouse(spark, out).read("mart_sales_report")
    full = warehouse(spark, sources).mart_sales_report
    assert mart.columns == full.columns and mart.count() > 0
    assert_same_rows(spark_rows(mart), spark_rows(full), label=first)


def test_readers_keep_the_old_tables_until_a_build_is_complete(spark, sources, out, monkeypatch):
    early = f"export_ts < timestamp '{CUTOFF:%Y-%m-%d} 00:00:00'"
    build.build_warehouse(warehouse(spark, sources, early), out, run_checks=False)
    stored = build.StoredWarehouse(spark, out)
    names = ("stg_order_lines", "dim_customer", build.FACT, "mart_sales_report")
    before = {name: stored.read(name).count() for name in names}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(build, "run_quality_suite", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            build.build_warehouse(warehouse(spark, sources), out)
    assert {name: build.StoredWarehouse(spark, out).read(name).count() for name in names} == before
    build.build_warehouse(warehouse(spark, sources), out)
    after = build.StoredWarehouse(spark, out)
    assert after.read(build.FACT).count() == after.read("mart_sales_report").count() > before[build.FACT]
    assert after.read("quality_results").count() == 58
    drift = fact_load_drift(after.read(build.FACT), warehouse(spark, sources).fact_sales_order_detail).persist()
    total = lambda fact: fact.agg(F.sum("order_qty")).first()[0]
    gap = drift.agg(F.sum(F.coalesce("full_qty", F.lit(0)) - F.coalesce("stored_qty", F.lit(0)))).first()[0]
    assert gap == total(warehouse(spark, sources).fact_sales_order_detail) - total(after.read(build.FACT))


def test_drift_names_every_difference(spark):
    schema = "order_id string, product_id string, order_timestamp timestamp, order_qty bigint, sales_amount decimal(20,2)"
    stored = spark.createDataFrame([("1", "a", CUTOFF, 1, None), ("2", "a", CUTOFF, 2, None), ("3", "a", None, 3, None)], schema)
    full = spark.createDataFrame([("1", "a", CUTOFF, 1, None), ("2", "a", CUTOFF, None, None), ("4", "a", CUTOFF, 4, None)], schema)
    assert {tuple(r)[:6] for r in fact_load_drift(stored, full).collect()} == {
        ("2", "a", CUTOFF.date(), "changed", 2, None), ("3", "a", None, "extra", 3, None), ("4", "a", CUTOFF.date(), "missing", None, 4)
    }


def test_dashboard_equals_the_single_reports(spark, sources):
    mart = RunFolder(spark, "test")(warehouse(spark, sources).mart_sales_report, "mart")
    text = lambda label: None if label is None else str(label)
    expected = [("total_revenue", None, R.total_revenue(mart).first()[0]), ("total_orders", None, float(R.total_orders(mart).first()[0]))]
    for name, report in (("revenue_by_currency", R.revenue_by_currency), ("revenue_by_country", R.revenue_by_country), ("revenue_by_day", R.revenue_by_day)):
        expected += [(name, text(r[0]), r.revenue_usd) for r in report(mart).collect()]
    expected += [("top_products", r.product_id, r.revenue_usd) for r in R.top_products(mart).collect()]
    scans = []

    class Watched(RunFolder):
        def __call__(self, df, name):
            scans.append(df._jdf.queryExecution().executedPlan().toString().count("FileScan"))
            return super().__call__(df, name)

    assert_same_rows(spark_rows(R.dashboard(mart, Watched(spark, "test"))), expected, digits=2)
    assert scans == [1]


def test_new_lookups_reach_the_stored_fact(spark, sources, out):
    partial = replace(
        sources, exchange_rates=sources.exchange_rates.where("currency_code != 'EUR'"),
        products=sources.products.where("candidate_product_id not like '%0'"),
        ip_locations=sources.ip_locations.where("ip not like '%0'"),
    )
    build.build_warehouse(warehouse(spark, partial), out, run_checks=False)
    stored = build.StoredWarehouse(spark, out)
    no_events = sources.with_events(sources.events.select(F.raise_error(F.lit("events were read")).alias("_id")))
    full = warehouse(spark, sources)
    for first in (True, False):
        before = stored.read(build.FACT)
        build.refresh_lookups(build.StoredWarehouse(spark, out), no_events, RunFolder(spark, "test"))
        changed = build.lookup_changes(before, stored.read(build.FACT)).where("changed")
        assert changed.isEmpty() != first
        columns = [c for c in full.fact_sales_order_detail.columns if c not in AUDIT_COLUMNS]
        assert_same_rows(spark_rows(stored.read(build.FACT), columns), spark_rows(full.fact_sales_order_detail, columns))
        assert_same_rows(spark_rows(stored.read("mart_sales_report")), spark_rows(full.mart_sales_report))
    files = stored.fact_table().snapshot()
    assert files.attempt not in files.days.values()


def test_lookup_refresh_keeps_valid_and_erased_places(spark):
    fact = spark.createDataFrame(
        [("kept", "1.1.1.1", 20), ("moved", "1.1.1.1", 30), ("erased", None, 40), ("erased, gone", None, 50), ("guest", None, -1), ("new", "2.2.2.2", -1)],
        "product_id string, ip_address string, location_key bigint",
    ).selectExpr("*", "-1L as product_key", "'EUR' as currency_code", "2.0D as unit_price", "cast(3 as decimal(20,2)) as sales_amount",
                 "cast(null as decimal(12,6)) as rate_to_usd", "cast(null as double) as unit_price_usd", "cast(null as double) as sales_usd_price")
    answers = spark.createDataFrame([("1.1.1.1", 10), ("1.1.1.1", 20), ("2.2.2.2", 40), ("2.2.2.2", 40)], "ip_address string, location_key bigint")
    one = answers.groupBy("ip_address").agg(F.min("location_key").alias("location_key"))
    products = spark.createDataFrame([("new", 7), ("new", 7)], "product_id string, product_key bigint")
    rates = spark.createDataFrame([("EUR", 2)], "currency_code string, rate_to_usd int").selectExpr("currency_code", "cast(rate_to_usd as decimal(12,6)) as rate_to_usd")
    rows = look_up_again(fact, products, answers, one, rates).collect()
    assert {r.product_id: r.location_key for r in rows} == {"kept": 20, "moved": 10, "erased": 40, "erased, gone": -1, "guest": -1, "new": 40}
    assert len(rows) == 6 and all(r.changed and r.unit_price_usd == 4 and r.sales_usd_price == 6 for r in rows)
    assert {r.product_id for r in rows if r.product_key == 7} == {"new"}


def test_fact_build_merges_lines_once(spark, sources):
    fact = warehouse(spark, sources).fact_sales_order_detail
    assert "min_by" not in fact._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_stages_events_once(spark, small_dir, monkeypatch):
    readers = []

    class Watched(RunFolder):
        def __call__(self, df, name):
            readers.extend([name] if any("tracking_events" in f for f in df.inputFiles()) else [])
            return super().__call__(df, name)

    monkeypatch.setattr(jobs, "RunFolder", Watched)
    jobs.quarantine_invalid_lines(spark, small_dir)
    assert readers == ["stg_order_lines"]


def test_hot_keys_are_split_between_tasks(spark, sources):
    """Unknown products and places, and one shared address, do not end in one task."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    wh = warehouse(spark, sources)
    fact = RunFolder(spark, "test")(wh.fact_sales_order_detail, "fact")
    hot = fact.withColumns({"product_key": F.lit(-1).cast("bigint"), "location_key": F.lit(-1).cast("bigint")})
    assert not wh.place_labels.isEmpty() and not wh.product_labels.isEmpty()
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        mart = wh.mart_for(hot)
        assert len(mart.collect()) == fact.count()
        plan = mart._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
