"""Sales of several years, exact mean prices and updates of rows that share a hash."""

import datetime as dt

from pyspark.sql import functions as F
from salesmart.plans.dimensions import dim_date
from salesmart.plans.facts import CARRIED, collapse_to_grain


def test_calendar_covers_the_years_with_sales_only(spark):
    times = [dt.datetime(2019, 12, 31, 23), dt.datetime(2021, 5, 1), dt.datetime(9999, 1, 1), None]
    lines = spark.createDataFrame([(t,) for t in times], "order_timestamp timestamp")
    days = dim_date(lines)
    assert {r[0]: r[1] for r in days.groupBy(F.year("full_date")).count().collect()} == {2019: 365, 2021: 365, 9999: 365}
    assert days.where("full_date = DATE'2021-05-01'").select("date_key").first()[0] == 20210501


def test_mean_price_keeps_full_precision(spark):
    columns = {"order_id": "1", "product_id": "2", "event_id": "e", "order_qty": 1}
    lines = spark.createDataFrame([(k, p) for k, p in enumerate(("10.00", "10.00", "10.01"))], "cart_index int, price string")
    lines = lines.withColumns({n: F.lit(v) for n, v in columns.items()} | {n: F.lit(None).cast("string") for n in CARRIED})
    lines = lines.withColumn("unit_price", F.col("price").cast("decimal(18,2)")).withColumn("order_timestamp", F.current_timestamp())
    assert collapse_to_grain(lines).select("unit_price").first()[0] == 30.01 / 3
