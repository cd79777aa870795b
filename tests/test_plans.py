"""Physical plans: what Catalyst is expected to do with the builds."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from salesmart.plans import insights, jobs
from salesmart.plans.staging import CORE_LINE_COLUMNS
from salesmart.sources.readers import RawSources
from salesmart.sources.schemas import EVENTS, EXCHANGE_RATES, IP_LOCATIONS, PRODUCTS, URL_CURRENCY


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_shuffle_and_prunes_the_scan(spark, small_dir):
    wh = jobs.warehouse(spark, small_dir, materialize=False)
    plan = plan_text(wh.stg_order_lines.select(*CORE_LINE_COLUMNS))
    assert "Exchange hashpartitioning" not in plan
    assert "user_agent" not in plan and "resolution" not in plan
    assert "EqualTo(collection,checkout_success)" in plan


def test_fact_plan_has_no_python_and_no_nested_loop_join(spark, small_dir):
    plan = plan_text(jobs.warehouse(spark, small_dir).fact_sales_order_detail)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_period_read_prunes_day_partitions(spark, small_dir):
    wh = jobs.warehouse(spark, small_dir)
    table = jobs.written_fact(spark, wh)
    start = dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2020, 4, 3, tzinfo=dt.timezone.utc)
    df = jobs.read_period(table, start, end)
    plan = plan_text(df)
    assert "PartitionFilters: [order_date" in plan and "IN (2020-04-01,2020-04-02)" in plan
    days = {r.order_date for r in df.select("order_date").distinct().collect()}
    assert days <= {dt.date(2020, 4, 1), dt.date(2020, 4, 2)}


@pytest.mark.parametrize("job, table", [
    ("forecast_daily_revenue", "daily"),
    ("detect_quantity_outliers", "fact"),
    ("predict_unlocated_country", "fact"),
])
def test_jobs_store_what_they_read_many_times(spark, tmp_path, monkeypatch, job, table):
    none = [spark.createDataFrame([], s) for s in (EVENTS, PRODUCTS, IP_LOCATIONS, URL_CURRENCY, EXCHANGE_RATES)]
    RawSources(*none).write(str(tmp_path))
    given = []
    learn = getattr(insights, job)
    monkeypatch.setattr(insights, job, lambda *args: given.extend(a for a in args if isinstance(a, DataFrame)) or learn(*args))
    getattr(jobs, job)(spark, str(tmp_path))
    assert {f.split("/")[-2] for f in given[0].inputFiles()} == {table}
