"""Every query with a DuckDB restatement returns the same rows as DuckDB running it."""

import pytest

from salesmart.plans import jobs
from salesmart.plans.duckdb_sql import BY_QUERY
from tests.helpers import assert_same_rows, duck_rows, spark_rows

AUDIT = {"inserted_date", "inserted_by", "updated_date", "updated_by"}


def _compare(spark, con, source_dir, name):
    df = getattr(jobs, name)(spark, source_dir)
    columns = [c for c in df.columns if c not in AUDIT]
    expected = duck_rows(con, BY_QUERY[name], columns)
    assert_same_rows(spark_rows(df, columns), expected, label=name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_duckdb_sql(spark, duck_small, small_dir, name):
    _compare(spark, duck_small, small_dir, name)


@pytest.mark.parametrize("name", ["stage_order_lines", "build_fact_sales", "build_sales_mart", "stage_ip_locations"])
def test_matches_duckdb_sql_on_odd_rows(spark, duck_odd, odd_dir, name):
    _compare(spark, duck_odd, odd_dir, name)
