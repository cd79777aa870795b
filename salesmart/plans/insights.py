"""Learned views of the sales data: missing currencies and countries, forecasts and outliers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import url_host
from salesmart.operators.dimensional import UNKNOWN_KEY, attach_totals, one_per_key
from salesmart.operators.learning import BackoffClassifier, accuracy, in_holdout, least_squares

CURRENCY_LEVELS = [["domain", "product_currency"], ["domain"], ["product_currency", "store_id"], ["product_currency"], ["store_id"]]
COUNTRY_LEVELS = [["domain", "currency_code", "store_id"], ["domain", "currency_code"], ["domain"], ["currency_code"], ["store_id"]]


def _currency_features(lines: DataFrame) -> DataFrame:
    return lines.withColumn("domain", F.lower(url_host("current_url")))


def currency_model(lines: DataFrame, holdout: bool = True) -> BackoffClassifier:
    """Learn currency codes from resolved lines, without the hold-out share when asked."""
    train = _currency_features(lines).where(F.col("currency_code").isNotNull())
    if holdout:
        train = train.where(~in_holdout(F.col("event_id")))
    return BackoffClassifier(CURRENCY_LEVELS, "currency_code").fit(train)


def infer_missing_currency(lines: DataFrame) -> DataFrame:
    """Predicted ISO code for each line whose currency the rules leave unresolved."""
    model = currency_model(lines)
    missing = _currency_features(lines).where(F.col("currency_code").isNull())
    return model.predict(missing, "predicted_code").select("event_id", "cart_index", "predicted_code")


def currency_holdout_accuracy(lines: DataFrame) -> float:
    model = currency_model(lines)
    test = _currency_features(lines).where(F.col("currency_code").isNotNull() & in_holdout(F.col("event_id")))
    return accuracy(model.predict(test), "currency_code")


def _country_rows(fact: DataFrame, store_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    places = one_per_key(
        location_dim.where(F.col("location_key") != UNKNOWN_KEY).select("location_key", "country_code"), "location_key"
    )
    stores = store_dim.select("store_key", "store_id")
    return (
        fact.join(places, "location_key", "left")
        .join(stores, "store_key", "left")
        .withColumn("domain", F.lower(url_host("current_url")))
        .withColumn("country", F.upper("country_code"))
    )


def country_model(rows: DataFrame, holdout: bool = True) -> BackoffClassifier:
    train = rows.where(F.col("country").isNotNull())
    if holdout:
        train = train.where(~in_holdout(F.col("order_id")))
    return BackoffClassifier(COUNTRY_LEVELS, "country").fit(train)


def predict_unlocated_country(fact: DataFrame, store_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Predicted country for sales the IP lookup cannot place, from storefront, currency and store."""
    rows = _country_rows(fact, store_dim, location_dim)
    model = country_model(rows)
    unlocated = rows.where((F.col("location_key") == UNKNOWN_KEY) | F.col("country").isNull())
    return model.predict(unlocated, "predicted_country").select("order_id", "product_id", "predicted_country")


def country_holdout_accuracy(fact: DataFrame, store_dim: DataFrame, location_dim: DataFrame) -> float:
    rows = _country_rows(fact, store_dim, location_dim)
    model = country_model(rows)
    test = rows.where(F.col("country").isNotNull() & in_holdout(F.col("order_id")))
    return accuracy(model.predict(test), "country")


WEEKDAYS = [f"dow_{d}" for d in range(2, 8)]


def _design(df: DataFrame, origin: dt.date) -> DataFrame:
    dow = F.dayofweek("day")
    cols = {"one": F.lit(1.0), "t": F.datediff("day", F.lit(origin)).cast("double")}
    cols.update({f"dow_{d}": (dow == d).cast("double") for d in range(2, 8)})
    return df.withColumns(cols)


def forecast_daily_revenue(spark: SparkSession, daily: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast daily USD revenue for the days after the series ends.

    A linear trend plus a weekday effect, fitted by least squares on the days
    with revenue, then refitted without days more than three residual
    deviations off (such as a day with a 9999-unit order); the band is the
    fitted value plus or minus 1.96 residual deviations.  The series has one
    row per day, so each fit aggregates a bounded number of rows.
    """
    series = daily.where(F.col("full_date").isNotNull() & F.col("revenue_usd").isNotNull()).select(
        F.col("full_date").alias("day"), F.col("revenue_usd").alias("y")
    )
    bounds = series.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("n")).collect()[0]
    if bounds.n == 0:
        return spark.createDataFrame([], "forecast_date date, forecast_revenue_usd double, lower_usd double, upper_usd double")
    features = ["one", "t", *WEEKDAYS]
    design = _design(series, bounds.first)
    design = design.withColumn("weight", F.lit(1.0))
    fitted, sigma = _fit(design, features, bounds.n)
    # Days far off the first fit count less the farther off they are; none is left out.
    far = F.greatest(F.abs(F.col("y") - fitted) / max(2 * sigma, 1e-9), F.lit(1.0))
    fitted, sigma = _fit(design.withColumn("weight", 1 / far), features, bounds.n)
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(bounds.last), F.col("id").cast("int")).alias("day"))
    forecast = _design(future, bounds.first).withColumn("forecast_revenue_usd", fitted)
    return forecast.select(
        F.col("day").alias("forecast_date"),
        "forecast_revenue_usd",
        (F.col("forecast_revenue_usd") - 1.96 * sigma).alias("lower_usd"),
        (F.col("forecast_revenue_usd") + 1.96 * sigma).alias("upper_usd"),
    )


def _fit(design: DataFrame, features: list[str], n: int):
    root = F.sqrt("weight")
    weighted = design.select(*((F.col(c) * root).alias(c) for c in [*features, "y"]))
    beta = least_squares(weighted, features, "y")
    fitted = sum((F.lit(float(b)) * F.col(f) for b, f in zip(beta, features)), F.lit(0.0))
    sse = design.agg(F.sum(F.col("weight") * (F.col("y") - fitted) ** 2).alias("sse")).collect()[0].sse or 0.0
    return fitted, math.sqrt(sse / max(n - len(features), 1))


def detect_quantity_outliers(fact: DataFrame, threshold: float = 6.0, half_rows: int = 5) -> DataFrame:
    """Fact rows whose quantity is far above what is typical for the product in that store.

    Typical is the median and spread the scaled median absolute deviation
    (at least one unit).  Those of the product in the store, of the product and
    of all rows are blended: the more rows a baseline rests on, the more it
    counts, with half the weight at `half_rows`.  A row is flagged when its
    robust score exceeds the threshold.
    """
    rows = fact.where(F.col("order_qty").isNotNull()).select("fact_pk", "order_id", "product_id", "store_key", "order_qty")

    def profile(keys: list[str], suffix: str) -> DataFrame:
        med = rows.groupBy(*keys).agg(
            F.percentile_approx("order_qty", 0.5).alias(f"med_{suffix}"), F.count(F.lit(1)).alias(f"n_{suffix}")
        )
        dev = rows.join(med, keys).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col("order_qty") - F.col(f"med_{suffix}")), 0.5).alias(f"mad_{suffix}")
        )
        return med.join(dev, keys)

    pair = profile(["product_id", "store_key"], "pair")
    product = profile(["product_id"], "product")
    overall = rows.agg(F.percentile_approx("order_qty", 0.5).alias("med_all"))
    overall = attach_totals(rows, overall).agg(
        F.max("med_all").alias("med_all"),
        F.percentile_approx(F.abs(F.col("order_qty") - F.col("med_all")), 0.5).alias("mad_all"),
    )
    scored = rows.join(pair, ["product_id", "store_key"], "left").join(product, ["product_id"], "left")
    scored = attach_totals(scored, overall)

    def blended(measure: str) -> Column:
        value = F.col(f"{measure}_all")
        for level in ("product", "pair"):
            weight = F.coalesce(F.col(f"n_{level}") / (F.col(f"n_{level}") + half_rows), F.lit(0.0))
            value = weight * F.coalesce(F.col(f"{measure}_{level}"), F.lit(0)) + (1 - weight) * value
        return value

    typical, mad = blended("med"), blended("mad")
    scale = F.greatest(F.lit(1.0), F.lit(1.4826) * mad)
    scored = scored.withColumns({"typical_qty": typical.cast("double"), "scale": scale})
    scored = scored.withColumn("score", (F.col("order_qty") - F.col("typical_qty")) / F.col("scale"))
    return scored.where(F.col("score") > threshold).select(
        "fact_pk", "order_id", "product_id", "store_key", "order_qty", "typical_qty", "score"
    )
