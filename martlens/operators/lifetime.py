"""Predict what customers will spend next."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import DEFAULT_AS_OF, as_of_literal
from martlens.functions.ranking import in_fixed_order
from martlens.functions.storage import stored
from martlens.operators.features import customer_features

FEATURES = ["lines", "spent", "mean_line", "products", "categories", "recency", "lifetime", "recent_lines", "recent_spent", "age"]


def spend_between(lines: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Lines and spend per customer with start <= timestamp < end."""
    chosen = lines.where((F.col("timestamp") >= as_of_literal(start)) & (F.col("timestamp") < as_of_literal(end)))
    return chosen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("recent_lines"), F.sum("line_value").alias("recent_spent"))


def value_features(customers_clean: DataFrame, lines: DataFrame, at: _dt.datetime, days: int) -> DataFrame:
    """What was known of every customer at a moment, from earlier lines only."""
    earlier = lines.where(F.col("timestamp") < as_of_literal(at))
    figures = customer_features(customers_clean, earlier, as_of=at)
    recent = spend_between(lines, at - _dt.timedelta(days=days), at)
    joined = figures.join(recent, "customer_id", "left").join(customers_clean.select("customer_id", "age"), "customer_id")
    renamed = {
        "total_transactions": "lines",
        "total_spent": "spent",
        "avg_order_value": "mean_line",
        "unique_products": "products",
        "unique_categories": "categories",
        "recency_days": "recency",
        "customer_lifetime_days": "lifetime",
    }
    # Who never bought is further away than any buyer.
    joined = joined.withColumnsRenamed(renamed).fillna(100_000, ["recency"])
    return joined.select("customer_id", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES))


def fit_spend(known: DataFrame, lines: DataFrame, end: _dt.datetime, days: int, seed: int = 42) -> PipelineModel:
    """A forest that predicts the spend of the ``days`` before ``end`` from
    the ``value_features`` ``known`` before them, on a log scale, so that a few very large
    customers do not set the level of all.  It is never negative."""
    start = end - _dt.timedelta(days=days)
    target = spend_between(lines, start, end).select("customer_id", F.log1p("recent_spent").alias("label"))
    rows = known.join(target, "customer_id", "left").fillna(0.0, ["label"])
    forest = RandomForestRegressor(numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=seed, featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(in_fixed_order(rows, "customer_id"))


def lifetime_value(customers_clean: DataFrame, lines: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Predicted spend of every customer in the ``days`` from ``as_of``.

    ``backtest_value`` is the same prediction made ``days`` earlier, by a model
    that has seen only lines before that, and ``actual_value`` what was spent.

    What was known at a moment is stored, because the model of one prediction
    learns from what the other one is made of, and forests read it repeatedly.
    """
    cutoff = as_of - _dt.timedelta(days=days)
    customers = stored(customers_clean.select("customer_id", "age"), "customers")
    moments = (cutoff - _dt.timedelta(days=days), cutoff, as_of)
    known = [stored(value_features(customers, lines, at, days), "value-features") for at in moments]
    found = customers.select("customer_id")
    for name, at, before, now in (("backtest_value", cutoff, *known[:2]), ("predicted_value", as_of, *known[1:])):
        scored = fit_spend(before, lines, at, days).transform(now)
        found = found.join(scored.select("customer_id", F.expm1("prediction").alias(name)), "customer_id")
    actual = spend_between(lines, cutoff, as_of).select("customer_id", F.col("recent_spent").alias("actual_value"))
    value = F.coalesce("actual_value", F.lit(0).cast("bigint")).alias("actual_value")
    return found.join(actual, "customer_id", "left").select("customer_id", value, "backtest_value", "predicted_value")
