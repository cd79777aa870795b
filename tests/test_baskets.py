"""Baskets, carts, refunds and hours against plain Python on the odd tables and on made-up rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.functions.text import UNICODE_WHITESPACE
from salesmart.plans import baskets, jobs
from salesmart.plans import reports as R
from salesmart.sources.storage import RunFolder


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    return jobs.warehouse(spark, odd_dir)


def filled(text):
    return bool(text and text.strip(UNICODE_WHITESPACE))


def pairs_of(rows):
    orders = defaultdict(set)
    for order, product in rows:
        if order is not None and filled(product):
            orders[order].add(product)
    single = Counter(p for products in orders.values() for p in products)
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products, key=str.encode), 2))
    return {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b]))) for (a, b), n in together.items()}


def found_pairs(df):
    rows = df.collect()
    found = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in rows}
    assert len(found) == len(rows)
    return found


def test_products_bought_together(spark, odd_dir, wh):
    rows = [tuple(r) for r in wh.stg_order_lines.select("order_id", "product_id").collect()]
    assert found_pairs(jobs.products_bought_together(spark, odd_dir)) == pairs_of(rows)


def test_large_orders_are_paired_in_blocks(spark):
    rows = [("1", f"p{k}") for k in range(60)] + [("2", f"p{k}") for k in range(0, 60, 7)] + [("3", "p1"), (None, "p2"), ("3", " "), ("3", "p1")]
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    assert found_pairs(baskets.products_bought_together(lines, RunFolder(spark, "test"), block=8)) == pairs_of(rows)
    assert baskets.products_bought_together(lines.limit(0), RunFolder(spark, "test")).isEmpty()


def test_cart_conversion(spark, odd_dir, wh):
    added, ordered = {}, defaultdict(list)
    for e in wh.sources.events.collect():
        account = (e.user_id_db or "").strip(UNICODE_WHITESPACE)
        shopper = ("account", account) if account else ("device", e.device_id) if e.device_id else None
        if shopper and e.time_stamp is not None:
            for item in e.cart_products or []:
                key = (item.product_id, shopper)
                if not filled(item.product_id):
                    continue
                if e.collection == "add_to_cart_action":
                    added[key] = min(added.get(key, e.time_stamp), e.time_stamp)
                elif e.collection == "checkout_success":
                    ordered[key].append(e.time_stamp)
    carted = Counter(p for p, _ in added)
    bought = Counter(p for (p, s), t in added.items() if any(o >= t for o in ordered[p, s]))
    found = jobs.cart_conversion_by_product(spark, odd_dir).collect()
    assert {r.product_id: (r.carted, r.ordered) for r in found} == {p: (n, bought[p]) for p, n in carted.items()} and carted
    assert all(r.conversion == pytest.approx(r.ordered / r.carted) for r in found)


def test_refunds(spark, odd_dir, wh):
    expected = defaultdict(lambda: [0, 0, None, None])
    for r in wh.stg_order_lines.where("order_id is not null and product_id is not null").collect():
        kind = int((r.order_qty is not None and r.order_qty < 0) or (r.unit_price is not None and r.unit_price < 0))
        row = expected[r.currency_code, r.store_id]
        row[kind] += 1
        if r.order_qty is not None and r.unit_price is not None:
            row[2 + kind] = (row[2 + kind] or 0) + r.order_qty * r.unit_price
    found = jobs.refund_report(spark, odd_dir).collect()
    assert {(r.currency_code, r.store_id): [r.sale_lines, r.refund_lines, r.sale_amount, r.refund_amount] for r in found} == dict(expected)
    rates = {r.currency_code: float(r.rate_to_usd) for r in wh.sources.exchange_rates.collect()}
    for r in found:
        rate = rates.get(r.currency_code)
        for amount, usd in ((r.sale_amount, r.sale_usd), (r.refund_amount, r.refund_usd)):
            assert usd == (None if rate is None or amount is None else pytest.approx(float(amount) * rate))


def test_hours_do_not_follow_the_session_zone(spark):
    utc = lambda h, m, s: dt.datetime(2020, 4, 1, h, m, s, tzinfo=dt.timezone.utc)
    rows = [(utc(13, 59, 59), "a", 1.0), (utc(14, 0, 0), "a", 2.0), (utc(14, 5, 0), "b", None), (None, "c", None)]
    mart = spark.createDataFrame(rows, "order_timestamp timestamp, order_id string, sales_usd_price double")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = {tuple(r) for r in R.revenue_by_hour_of_day(mart).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {(13, 1.0, 1), (14, 2.0, 2), (None, None, 1)}
