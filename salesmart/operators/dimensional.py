"""Generic dimension-building operators."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACTOR = "salesmart"
UNKNOWN_KEY = -1


def add_audit_columns(df: DataFrame, run_ts: Column | None = None, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Stamp when and by whom a table row was written."""
    ts = run_ts if run_ts is not None else F.current_timestamp()
    return df.withColumns(
        {
            "inserted_date": ts.cast("timestamp"),
            "inserted_by": F.lit(actor),
            "updated_date": ts.cast("timestamp"),
            "updated_by": F.lit(actor),
        }
    )


def constant_row(template: DataFrame, values: dict[str, Any | Column]) -> DataFrame:
    """One row with the template's schema; columns not in `values` are NULL."""
    spark = template.sparkSession
    cols = []
    for field in template.schema.fields:
        v = values.get(field.name)
        c = v if isinstance(v, Column) else F.lit(v)
        cols.append(c.cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols)


def add_unknown_member(dim: DataFrame, values: dict[str, Any | Column]) -> DataFrame:
    """Append the typed row that unmatched facts point to, keyed -1."""
    return dim.unionByName(constant_row(dim, values))


def fill_defaults(df: DataFrame, defaults: dict[str, Any]) -> DataFrame:
    """Replace NULLs of some columns by a default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, deterministically: the smallest row in column order.

    Used where several dimension rows share a key and any one of them may
    supply the attributes; taking the least row keeps results reproducible.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    picked = df.groupBy(key).agg(F.min(F.struct(*others)).alias("__row"))
    return picked.select(key, *[F.col("__row")[c].alias(c) for c in others])


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: tuple[str, str] | str,
    key: str,
    out: str | None = None,
    default: int | None = UNKNOWN_KEY,
) -> DataFrame:
    """Left equi-join that swaps a natural key for a dimension's surrogate key.

    `on` is the fact column and the dimension column, or one name for both.
    The dimension side must be unique on its column; an unmatched fact row
    gets `default` (or NULL when `default` is None).
    """
    fact_col, dim_col = (on, on) if isinstance(on, str) else on
    out = out or key
    right = dim.select(F.col(dim_col).alias("__lookup"), F.col(key).alias("__key"))
    joined = fact.join(right, fact[fact_col] == right["__lookup"], "left").drop("__lookup")
    value = F.col("__key") if default is None else F.coalesce(F.col("__key"), F.lit(default).cast("long"))
    return joined.withColumn(out, value).drop("__key")


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (such as a grand total) to every row.

    The aggregate has exactly one row, so it is broadcast and joined on a
    constant; no row is repeated.
    """
    one = totals.withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one), "__one").drop("__one")
