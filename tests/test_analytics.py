"""Warehouse-level properties, sketches, groups and learned views on the smallest table set."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators.graph import attribute_components
from salesmart.plans import approx, insights, jobs
from salesmart.plans import reports as R
from salesmart.plans.audits import line_failures, quarantine_invalid_lines
from salesmart.sources.schemas import FACT_COLUMNS
from salesmart.sources.storage import RunFolder


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


def test_mart_keeps_one_row_per_fact_row_and_conserves_totals(wh):
    fact, mart = wh.fact_sales_order_detail, wh.mart_sales_report
    f = fact.agg(F.count(F.lit(1)), F.sum("order_qty"), F.sum("sales_amount")).collect()[0]
    m = mart.agg(F.count(F.lit(1)), F.sum("order_qty"), F.sum("sales_amount")).collect()[0]
    assert tuple(f) == tuple(m)
    lines = wh.stg_order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    assert lines.agg(F.sum("order_qty")).collect()[0][0] == f[1]
    assert fact.groupBy("fact_pk").count().where("count > 1").isEmpty()


def test_build_warehouse_reports_rows_per_table(spark, small_dir, wh):
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir).collect()}
    assert counts["fact_sales_order_detail"] == counts["mart_sales_report"] == wh.fact_sales_order_detail.count()
    assert counts["dim_date"] == 366
    assert counts["stg_order_lines"] == wh.stg_order_lines.count()


def test_quality_suite_has_58_checks(spark, small_dir):
    suite = jobs.run_quality_suite(spark, small_dir).collect()
    assert len(suite) == 58
    by_name = {r.check_name: r for r in suite}
    assert by_name["unique_fact_sales_order_detail_fact_pk"].passed
    assert by_name["relationships_fact_sales_order_detail_customer_key__dim_customer"].passed


def test_sketches_stay_within_their_bounds(wh):
    mart = wh.mart_sales_report
    exact_orders = mart.agg(F.count_distinct("order_id")).collect()[0][0]
    approx_orders = approx.approx_distinct_orders(mart).collect()[0].approx_orders
    assert abs(approx_orders - exact_orders) <= 0.02 * exact_orders

    values = sorted(r.value for r in approx.order_values(mart).collect())
    n = len(values)
    for row in approx.approx_order_value_quantiles(mart).collect():
        assert row.orders == n
        rank = values.index(row.order_value_usd) + 1
        target = -(-row.quantile * n // 1)
        assert abs(rank - target) <= 0.01 * n + 1

    rows = mart.where(F.col("product_id").isNotNull() & (F.col("product_id") != "UNKNOWN"))
    exact = {r.product_id: r.v for r in rows.groupBy("product_id").agg(F.sum("sales_usd_price").alias("v")).collect()
             if r.v is not None}
    total = sum(exact.values())
    est = {r.product_id: r.est_revenue_usd for r in approx.approx_top_products(mart).collect()}
    assert {p for p, v in exact.items() if v >= 0.01 * total} <= set(est)
    assert all(exact[p] >= 0.005 * total for p in est)
    assert all(abs(est[p] - exact[p]) <= 0.001 * total for p in est)


def test_small_heavy_hitter_summary_bounds_error(spark):
    # Made-up weights: one heavy product and many light ones, across partitions.
    rows = [("heavy", 1000.0)] + [(f"p{i}", 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "product_id string, weight double").repartition(4)
    est = {r.product_id: r.weight for r in approx.heavy_hitters(df, k=50).collect()}
    total = sum(w for _, w in rows)
    assert 1000.0 - total / 51 <= est["heavy"] <= 1000.0


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_checkout_groups_match_union_find(spark, small_dir, wh):
    got = {r._id: (r.group_id, r.group_size) for r in jobs.link_guest_checkouts(spark, small_dir).collect()}
    ev = wh.sources.events.where(F.col("collection") == "checkout_success").collect()
    pairs, nodes = [], set()
    for e in ev:
        nodes.add(e._id)
        if e.user_id_db is not None and e.user_id_db.strip():
            pairs.append((e._id, "account:" + e.user_id_db))
        if e.email_address is not None and e.email_address.strip():
            pairs.append((e._id, "email:" + e.email_address.strip().lower()))
        if e.device_id:
            pairs.append((e._id, "device:" + e.device_id))
    find = union_find_groups(pairs)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    assert set(got) == nodes
    for group in members.values():
        least = min(group)
        for n in group:
            assert got[n] == (least, len(group))


class CountingFolder(RunFolder):
    """Counts the rows it stores."""

    rows = 0

    def __call__(self, df, name):
        stored = super().__call__(df, name)
        self.rows += stored.count()
        return stored


def test_long_chains_do_not_store_every_record_in_every_round(spark):
    chain = [(f"r{i:03}", f"v{i + j}") for i in range(64) for j in (0, 1)]
    rest = [(f"s{i:04}", "v0") for i in range(1000)]
    links = spark.createDataFrame(chain + rest + [("alone", "own")], "node string, value string")
    store = CountingFolder(spark, "chains")
    got = attribute_components(links.select("node"), links, store).collect()
    assert {(r.node, r.label) for r in got} == {(n, "r000") for n, _ in chain + rest} | {("alone", "alone")}
    assert len(got) == 1065
    assert store.rows < 5 * len(got)


def test_learned_currency_reaches_holdout_accuracy(wh):
    assert insights.currency_holdout_accuracy(wh.stg_order_lines) >= 0.95


def test_unresolved_lines_get_a_known_code(wh):
    labels = {r[0] for r in wh.stg_order_lines.select("currency_code").distinct().collect() if r[0]}
    preds = insights.infer_missing_currency(wh.stg_order_lines).collect()
    unresolved = wh.stg_order_lines.where(F.col("currency_code").isNull()).count()
    assert len(preds) == unresolved
    assert all(p.predicted_code in labels for p in preds)


def test_forecast_covers_fourteen_days(spark, wh):
    daily = R.revenue_by_day(wh.mart_sales_report)
    out = insights.forecast_daily_revenue(spark, daily).collect()
    assert len(out) == 14 and all(r.lower_usd <= r.forecast_revenue_usd <= r.upper_usd for r in out)


def test_masking_hides_only_tagged_columns(spark, small_dir, wh):
    masked = jobs.mask_pii_columns(spark, small_dir)
    assert masked.columns == FACT_COLUMNS
    assert masked.where(F.col("ip_address").isNotNull()).isEmpty()
    for view, col in [("dim_customer_for_reader", "email_address"), ("stg_order_lines_for_reader", "email_address"),
                      ("stg_order_lines_for_reader", "ip_address"), ("stg_dim_location_for_reader", "ip_address")]:
        assert spark.table(view).where(F.col(col).isNotNull()).isEmpty()
    granted = jobs.mask_pii_columns(spark, small_dir, grants=frozenset({"pii"}))
    assert not granted.where(F.col("ip_address").isNotNull()).isEmpty()
    assert not spark.table("dim_customer_for_reader").where(F.col("email_address").isNotNull()).isEmpty()


def test_quarantine_splits_lines(wh):
    good, bad = quarantine_invalid_lines(wh.stg_order_lines)
    checked = line_failures(wh.stg_order_lines)
    failing = checked.where(F.size("failed_rules") > 0)
    assert good.count() + failing.count() == wh.stg_order_lines.count()
    assert bad.count() == failing.agg(F.sum(F.size("failed_rules"))).collect()[0][0]
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "order_id_null", "order_timestamp_null", "product_id_null", "quantity_not_positive",
        "price_unparsed", "price_missing", "currency_unresolved",
    }
