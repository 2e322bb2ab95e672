"""Table profiles, product rankings and small reports against plain pandas."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlens.plans import datasets, jobs
from martlens.sources import files


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="numpy_nullable")


def present(column):
    values = [v for v in column if v is not None and v is not pd.NA]
    return [v for v in values if not (isinstance(v, float) and not math.isfinite(v))]


def close(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_profile_columns(spark, folder):
    products = table(folder, "products")
    got = [(r.position, r.column_name, r.rows, r.nulls) for r in datasets.profile_columns(spark, folder).orderBy("position").collect()]
    assert got == [(i, c, len(products), len(products) - len(present(products[c]))) for i, c in enumerate(products, 1)]


def test_profile_describe(spark, folder):
    products = table(folder, "products")
    found = {r.column_name: r for r in datasets.profile_describe(spark, folder).collect()}
    assert set(found) == set(products)
    for name, r in found.items():
        values = present(products[name])
        assert r["count"] == len(values)
        if r.kind == "text":
            top, n = min(Counter(values).items(), key=lambda x: (-x[1], x[0]))
            assert (r.unique, r.top, r.freq, r.mean) == (len(set(values)), top, n, None)
        else:
            x = np.array(values, float)
            want = [x.mean(), x.std(ddof=1), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max()]
            assert all(close(a, b) for a, b in zip([r.mean, r.std, r.min, r.q25, r.q50, r.q75, r.max], want)) and r.top is None


def test_profile_preview(spark, folder):
    products = table(folder, "products")
    text = lambda v: str(v) if present([v]) else "N/A"
    order = lambda row: [(0, v) if present([v]) else (1, "") for v in row]
    want = [[text(v) for v in row] for row in sorted(products.values.tolist(), key=order)[:10]]
    got = [list(r)[1:] for r in datasets.profile_preview(spark, folder).orderBy("row").collect()]
    assert got == want


def test_profile_financial(spark, folder):
    lines = table(folder, "transactions")
    found = {r.column_name: r for r in datasets.profile_financial(spark, folder).collect()}
    assert set(found) == {"price", "total_amount", "shipping_cost", "discount_amount"}
    for name, r in found.items():
        x = np.array(present(lines[name]), float)
        assert all(close(a, b) for a, b in zip([r.total, r["mean"], r["max"], r["min"]], [x.sum(), x.mean(), x.max(), x.min()]))


def test_profile_text(spark, folder):
    customers = table(folder, "customers")
    found = datasets.profile_text(spark, folder).collect()
    for name in ("customer_id", "name", "email"):
        values = present(customers[name])
        best = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0]))[:5]
        rows = sorted((r for r in found if r.column_name == name), key=lambda r: r["rank"])
        assert [(r["rank"], r.value, r["count"]) for r in rows] == [(i, v, n) for i, (v, n) in enumerate(best, 1)]
        assert all(r.distinct_values == len(set(values)) and close(r.mean_length, np.mean([len(v) for v in values])) for r in rows)


def test_top_products_and_product_kpis(spark, folder):
    performance = [r.asDict() for r in datasets.product_performance(spark, folder).collect()]
    top = datasets.top_products(spark, folder).collect()
    for metric in ("revenue", "quantity", "buyers"):
        rows = sorted((r for r in top if r.metric == metric), key=lambda r: r["rank"])
        column = next(c for c in performance[0] if metric[:-1] in c or c == metric)
        best = sorted(performance, key=lambda r: (-r[column], r["product_id"]))[:10] if metric != "buyers" else None
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        if best:
            assert [(r.product_id, r.value) for r in rows] == [(b["product_id"], b[column]) for b in best]
    lines = table(folder, "transactions").dropna(subset=["transaction_id", "customer_id", "product_id"])
    lines = lines[(lines.quantity > 0).fillna(False) & (lines.price > 0).fillna(False)]
    clean = datasets.clean_products(spark, folder)
    kpis = datasets.product_kpis(spark, folder).first()
    assert (kpis.catalogue_size, kpis.products_sold) == (clean.count(), lines.product_id.nunique())
    assert close(kpis.sell_through_pct, 100 * kpis.products_sold / kpis.catalogue_size)
    assert close(kpis.avg_list_price, clean.agg(F.avg("price")).first()[0])


def test_eval_rmse(spark, folder):
    ratings = datasets.interaction_ratings(spark, folder)
    split = datasets.train_test_split(spark, folder).join(ratings, ["customer_id", "product_id"]).withColumn("rating", F.col("rating").cast("double")).toPandas()
    is_test = split["split"] == "test"
    means = split[~is_test].groupby("customer_id").rating.mean()
    scored = split[is_test & split.customer_id.isin(means.index)]
    found = datasets.eval_rmse(spark, folder).first()
    assert found.scored_rows == len(scored)
    if len(scored):
        assert close(found.rmse, float(np.sqrt(np.mean((scored.rating - scored.customer_id.map(means)) ** 2))))


def test_analytics_report_and_lookup_tables(spark, folder, tmp_path):
    raw = datasets._tables(spark, folder)
    report = jobs.analytics_report_job(spark, raw, str(tmp_path / "report")).first()
    lines = datasets._lines(spark, folder)
    assert report.total_revenue == lines.agg(F.sum("line_value")).first()[0]
    assert report.total_customers == raw.customers.count() and len(report.top_customers) == 10
    jobs.publish_lookup_tables(spark, raw, str(tmp_path / "lookup"))
    for name in ("customers", "products", "transactions"):
        back, stored = spark.read.parquet(files.published(spark, str(tmp_path / "lookup"), name)), getattr(raw, name)
        assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()


def test_customer_360_joins_its_parts(spark, folder):
    wide = datasets.customer_360(spark, folder)
    assert wide.count() == wide.select("customer_id").distinct().count() == datasets.clean_customers(spark, folder).count()
    segments = datasets.rfm_segments(spark, folder).select("customer_id", F.col("segment").alias("rfm_segment"))
    known = wide.select("customer_id", "rfm_segment").where("rfm_segment IS NOT NULL")
    assert known.exceptAll(segments).isEmpty()
