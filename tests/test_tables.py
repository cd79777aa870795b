"""The versioned day-partitioned table, upserts and the quality checks, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from salesmart.operators.quality import (
    check_compound_unique,
    check_expression,
    check_length,
    check_range,
    check_relationship,
    check_single_current,
    check_unique,
)
from salesmart.sources.daytable import DayPartitionedTable
from salesmart.sources.storage import SchemaContractError, check_contract, new_run_dir
from salesmart.sources.schemas import DIM_LOCATION

UTC = dt.timezone.utc
SCHEMA = "fact_pk long, order_timestamp timestamp, currency_key long, product_key long, qty long"


def ts(day, hour=0):
    return dt.datetime(2020, 4, day, hour, tzinfo=UTC)


@pytest.fixture
def table(spark):
    return DayPartitionedTable(spark, f"{new_run_dir(spark, 'test-table')}/t")


def rows_of(table):
    return sorted((r.fact_pk, r.qty, r.order_date) for r in table.read().collect())


def test_changed_rows_are_computed_once_and_other_days_stay(spark, table):
    table.overwrite(spark.createDataFrame([(1, ts(1), 1, 1, 10), (2, ts(1), 1, 1, 20), (3, ts(2), 1, 1, 30), (4, None, 1, 1, 40)], SCHEMA))
    before, seen = table.snapshot(), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def grown(qty):
        seen.add(1)
        return qty + 1 if qty in (20, 40) else qty

    new = table.read().withColumn("new", grown("qty"))
    rows = new.withColumn("changed", F.col("new") != F.col("qty")).withColumn("qty", F.col("new")).drop("new")
    table.publish(table.prepare_changes(rows))
    assert seen.value == 4
    day = dt.date(2020, 4, 1)
    assert sorted((r.fact_pk, r.qty) for r in table.read().collect()) == [(1, 10), (2, 21), (3, 30), (4, 41)]
    assert {d for d, a in table.snapshot().days.items() if a != before.days[d]} == {day, None}


def test_checks_catch_seeded_defects(spark):
    dim = spark.createDataFrame(
        [(1, "EUR", "a", "x", None), (1, "EURO", "a", "x", None), (2, None, None, None, None)],
        "k long, code string, country string, city string, region string",
    )
    fact = spark.createDataFrame([(1,), (3,), (None,)], "k long")
    assert check_unique(dim, "k").count() == 1
    assert check_relationship(fact, "k", dim, "k").count() == 1
    assert check_length(dim, "code", 3).count() == 1
    assert check_compound_unique(dim, ["country", "region", "city"]).count() == 1
    assert check_expression(dim, F.col("k") < 2).count() == 1
    assert check_range(dim, "k", 1, 1).count() == 1
    current = spark.createDataFrame([("c", True), ("c", True), ("d", True), ("d", False)], "id string, is_current boolean")
    assert [r.id for r in check_single_current(current, "id").collect()] == ["c"]


def test_location_contract_blocks_wrong_schema(spark):
    wrong = spark.createDataFrame([(1, "x")], "location_key long, country_code string")
    with pytest.raises(SchemaContractError):
        check_contract(wrong, DIM_LOCATION)
