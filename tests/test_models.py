"""Invariants of the fitted models."""

import numpy as np
from pyspark.sql import functions as F

from martlens.operators import ml
from martlens.plans import datasets


def test_kmeans_points_nearest_own_centre(spark, sf001):
    inputs = datasets._segment_inputs(spark, sf001)
    clusters = ml.kmeans_segments(ml.kmeans_fit(inputs), inputs)
    pdf = inputs.join(clusters, "customer_id").toPandas()
    x = pdf[ml.SEGMENT_FEATURES].to_numpy()
    means = {c: x[pdf["cluster"] == c].mean(axis=0) for c in pdf["cluster"].unique()}
    keys = sorted(means)
    d = np.stack([((x - means[c]) ** 2).sum(axis=1) for c in keys], axis=1)
    own = np.array([keys.index(c) for c in pdf["cluster"]])
    assert (d[np.arange(len(x)), own] <= d.min(axis=1) + 1e-6).mean() >= 0.99


def test_purchase_prediction_laws(spark, sf001):
    pred = datasets.purchase_prediction(spark, sf001)
    assert pred.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).isEmpty()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).isEmpty()


def test_als_recommendations_are_ranked(spark, sf001):
    recs = datasets.als_recommend(spark, sf001).toPandas()
    for _, g in recs.groupby("customer_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g["predicted_rating"].to_numpy()) <= 1e-6).all()


def test_models_reload_identically(spark, sf001):
    rows = datasets.save_models(spark, sf001).collect()
    assert {r["name"] for r in rows} == {"als", "kmeans", "purchase_forest", "customer_index", "product_index"}
    assert all(r["reload_matches"] for r in rows)


def test_saved_models_are_those_the_queries_fitted(spark, sf001, monkeypatch):
    clusters = datasets.kmeans_segments(spark, sf001)
    datasets.purchase_prediction(spark, sf001)
    datasets.als_recommend(spark, sf001)

    def unexpected(*args, **kwargs):
        raise AssertionError("fitted again")

    for fit in ("kmeans_fit", "purchase_forest_fit", "als_train"):
        monkeypatch.setattr(ml, fit, unexpected)
    assert all(r["reload_matches"] for r in datasets.save_models(spark, sf001).collect())
    again = datasets.kmeans_segments(spark, sf001)
    assert again.exceptAll(clusters).isEmpty()
