"""Visits, cohorts and the price audit against plain Python on the odd tables and on made-up rows."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from salesmart.functions.text import UNICODE_WHITESPACE
from salesmart.plans import jobs, visits
from salesmart.sources.readers import RawSources
from salesmart.sources.storage import RunFolder

EVENT = "_id string, device_id string, time_stamp bigint, current_url string, collection string, order_id string"


def order_number(text):
    return text[:-2] if text and text.endswith(".0") else text


def expected_visits(rows, gap):
    devices, found = defaultdict(list), []
    for r in {r["_id"]: r for r in rows if r["time_stamp"] is not None and r["device_id"]}.values():
        devices[r["device_id"]].append(r)
    for device, events in devices.items():
        events.sort(key=lambda r: (r["time_stamp"], r["_id"]))
        groups = [[events[0]]]
        for before, r in zip(events, events[1:]):
            if r["time_stamp"] - before["time_stamp"] > gap:
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            kinds = [r["collection"] for r in g]
            orders = {order_number(r["order_id"]) for r in g if r["collection"] == "checkout_success"} - {None}
            found.append((device, g[0]["time_stamp"], g[-1]["time_stamp"], g[0]["current_url"], len(g),
                          kinds.count("view_product_detail"), kinds.count("add_to_cart_action"), len(orders)))
    return sorted(found)


def found_visits(df):
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    return sorted((r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in df.collect())


def test_visits_of_the_odd_tables(spark, odd_dir):
    events = [r.asDict() for r in RawSources.from_dir(spark, odd_dir).events.collect()]
    assert found_visits(jobs.build_fact_visits(spark, odd_dir)) == expected_visits(events, visits.GAP_SECONDS)


@pytest.mark.parametrize("span", [7, 100, 10_000])
def test_visits_do_not_depend_on_the_spans(spark, span):
    times = [0, 5, 15, 16, 26, 37, 37, 99, 100, 101, 109, 119, 130, 300, -4, None]
    rows = [(f"{k:02}", "a" if k % 5 else "b", t, f"u{k}", "checkout_success", f"{k // 3}{'.0' * (k % 2)}") for k, t in enumerate(times)]
    rows += [rows[3], ("x", None, 1, "u", "c", None), ("y", "", 1, "u", "c", None)]
    events = spark.createDataFrame(rows, EVENT)
    expected = expected_visits([r.asDict() for r in events.collect()], 10)
    assert found_visits(visits.fact_visits(events, RunFolder(spark, "test"), gap=10, span=span)) == expected and len(expected) > 5
    assert visits.fact_visits(events.limit(0), RunFolder(spark, "test")).isEmpty()


def test_cohorts(spark, medium_dir):
    placed = {}
    for r in RawSources.from_dir(spark, medium_dir).events.where("collection = 'checkout_success'").collect():
        if r.order_id is not None and r.time_stamp is not None and (r.user_id_db or "").strip(UNICODE_WHITESPACE):
            key = r.user_id_db, order_number(r.order_id)
            placed[key] = min(placed.get(key, r.time_stamp), r.time_stamp)
    weeks = defaultdict(list)
    for (customer, _), t in placed.items():
        day = dt.datetime.fromtimestamp(t, dt.timezone.utc).date()
        weeks[customer].append(day - dt.timedelta(days=(day.weekday() + 1) % 7))
    expected, sizes = defaultdict(lambda: [set(), 0]), defaultdict(int)
    for customer, days in weeks.items():
        sizes[min(days)] += 1
        for day in days:
            entry = expected[min(days), (day - min(days)).days // 7]
            entry[0].add(customer)
            entry[1] += 1
    found = {(r.cohort_week, r.weeks_later): tuple(r)[2:] for r in jobs.customer_cohort_retention(spark, medium_dir).collect()}
    assert found == {(w, n): (sizes[w], len(c), o, len(c) / sizes[w]) for (w, n), (c, o) in expected.items()} and len(found) > 20


def test_prices_against_the_catalog(spark, odd_dir):
    wh = jobs.warehouse(spark, odd_dir)
    catalog, rates = {}, {r.currency_code: r.rate_to_usd for r in wh.sources.exchange_rates.collect() if r.rate_to_usd}
    for r in wh.sources.products.collect():
        if r.candidate_product_id is not None and r.price is not None and math.isfinite(r.price) and r.price > 0:
            catalog[r.candidate_product_id] = min(catalog.get(r.candidate_product_id, r.price), r.price)
    ratios = defaultdict(list)
    for r in wh.stg_order_lines.collect():
        if r.unit_price is not None and r.unit_price > 0 and r.currency_code in rates and r.product_id in catalog:
            ratios[r.currency_code, r.product_currency].append(float(r.unit_price) * float(rates[r.currency_code]) / catalog[r.product_id])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.audit_prices_against_catalog(spark, odd_dir).collect()}
    assert found == {
        k: (len(x), pytest.approx(statistics.median(x)), sum(v < 1 / 3 for v in x), sum(v > 3 for v in x)) for k, x in ratios.items()
    } and found
