"""Small, fully distributed learners built from grouped counts and sums."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class BackoffClassifier:
    """Most frequent label per combination of features, falling back to coarser combinations.

    Training is one grouped count per feature combination; each table holds
    one row per seen combination, so prediction is a chain of equi-joins on
    small tables.  Ties go to the smallest label.
    """

    levels: list[list[str]]
    label: str
    tables: list[DataFrame] | None = None
    default: str | None = None

    def fit(self, rows: DataFrame) -> "BackoffClassifier":
        labelled = rows.where(F.col(self.label).isNotNull())
        self.tables = []
        for i, cols in enumerate(self.levels):
            counts = labelled.where(_all_present(cols)).groupBy(*cols, self.label).agg(F.count(F.lit(1)).alias("n"))
            w = Window.partitionBy(*cols).orderBy(F.col("n").desc(), F.col(self.label))
            best = counts.withColumn("__r", F.row_number().over(w)).where("__r = 1")
            self.tables.append(best.select(*cols, F.col(self.label).alias(f"__p{i}")))
        top = labelled.groupBy(self.label).count().orderBy(F.col("count").desc(), F.col(self.label)).limit(1).collect()
        self.default = top[0][0] if top else None
        return self

    def predict(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        scored = rows
        for i, (cols, table) in enumerate(zip(self.levels, self.tables or [])):
            scored = scored.join(table, cols, "left")
        guesses = [F.col(f"__p{i}") for i in range(len(self.levels))] + [F.lit(self.default)]
        return scored.withColumn(out, F.coalesce(*guesses)).drop(*[f"__p{i}" for i in range(len(self.levels))])


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def in_holdout(key: Column, share_pct: int = 20) -> Column:
    """A fixed pseudo-random share of rows, chosen by a hash of their key."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < share_pct


def accuracy(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    row = predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).collect()[0]
    return row.a if row.a is not None else float("nan")


def least_squares(df: DataFrame, features: list[str], target: str) -> np.ndarray:
    """Ordinary least squares from the aggregated normal equations (one pass, k x k on the driver)."""
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(features)
            for j, b in enumerate(features) if j >= i]
    sums += [F.sum(F.col(a) * F.col(target)).alias(f"xy_{i}") for i, a in enumerate(features)]
    row = df.agg(*sums).collect()[0].asDict()
    k = len(features)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]
