"""Data-quality checks.

A check returns the rows that violate it, so an empty result means it passes.
`summarize` turns a set of checks into one row per check with its violation
count; checks of the same kind on one table share a single pass over it.
Only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.storage import schema_differences


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with how often."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("__parent")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == keys["__parent"], "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where an invariant is false; a NULL result passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose value does not have exactly n characters."""
    return df.where(F.length(col) != n)


def check_compound_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated combinations of the columns; rows where all of them are NULL are skipped."""
    return df.dropna("all", subset=cols).groupBy(*cols).count().where(F.col("count") > 1)


def check_single_current(dim: DataFrame, key: str, flag: str = "is_current") -> DataFrame:
    """Keys with more than one current version."""
    return dim.where(F.col(flag)).groupBy(key).count().where(F.col("count") > 1)


def check_range(
    df: DataFrame, col: str, lo=None, hi=None, lo_inclusive: bool = True, hi_inclusive: bool = True
) -> DataFrame:
    """Rows whose value is NULL or outside the range."""
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if lo_inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if hi_inclusive else (c < hi))
    return df.where(~F.coalesce(ok, F.lit(False)))


def check_contract(df: DataFrame, contract: StructType) -> list[str]:
    """Missing, extra or mistyped columns against a schema contract."""
    return schema_differences(df, contract)


@dataclass(frozen=True)
class Check:
    """One named check over one table.

    `kind` is not_null, unique, relationship, expression, length,
    compound_unique, single_current or range.  Row-level kinds (not_null,
    expression, length, range) carry a `failing` condition and are counted
    together per table; the others carry their own `violations` relation.
    """

    name: str
    table: str
    kind: str
    column: str | None = None
    failing: Column | None = None
    violations: DataFrame | None = None


def not_null(table: str, df_col: str) -> Check:
    return Check(f"not_null_{table}_{df_col}", table, "not_null", df_col, failing=F.col(df_col).isNull())


def expression(table: str, name: str, predicate: Column) -> Check:
    return Check(f"expression_is_true_{table}_{name}", table, "expression", None,
                 failing=~F.coalesce(predicate, F.lit(True)))


def length(table: str, col: str, n: int) -> Check:
    return Check(f"value_lengths_{table}_{col}", table, "length", col, failing=F.length(col) != n)


def in_range(name: str, table: str, col: str, lo=None, hi=None, lo_inclusive=True) -> Check:
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if lo_inclusive else (c > lo))
    if hi is not None:
        ok = ok & (c <= hi)
    return Check(name, table, "range", col, failing=~F.coalesce(ok, F.lit(False)))


def summarize(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name, table_name, check_type, column_name, violations, passed."""
    parts: list[DataFrame] = []
    row_level: dict[str, list[Check]] = {}
    for c in checks:
        if c.failing is not None:
            row_level.setdefault(c.table, []).append(c)
    for table, group in row_level.items():
        counts = tables[table].agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(group)])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.name).alias("check_name"),
                            F.lit(c.table).alias("table_name"),
                            F.lit(c.kind).alias("check_type"),
                            F.lit(c.column).cast("string").alias("column_name"),
                            F.col(f"c{i}").cast("long").alias("violations"),
                        )
                        for i, c in enumerate(group)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    for c in checks:
        if c.violations is not None:
            parts.append(
                c.violations.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.kind).alias("check_type"),
                    F.lit(c.column).cast("string").alias("column_name"),
                    "violations",
                )
            )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("violations") == 0)


def union_violations(named: dict[str, DataFrame], ref: dict[str, Column]) -> DataFrame:
    """One row per offending row of several checks, labelled with the check's name."""
    parts = [
        df.select(F.lit(name).alias("test_name"), ref[name].cast("string").alias("row_ref"))
        for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)
