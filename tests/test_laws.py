"""Properties of analyses that have no single fixed answer, or whose answer
is checked against a brute-force computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.functions.ranking import exact_percentiles, global_row_number
from martlens.operators import cleaning, reports, rfm
from martlens.plans import datasets


def test_rejects_and_clean_lines_are_the_stored_rows(spark, data_root):
    for folder in ("odd", "sf0.01"):
        tx = datasets._tables(spark, f"{data_root}/{folder}").transactions
        clean = cleaning.transaction_rejects(tx).drop("reason").unionByName(tx.where(cleaning.valid_line_condition()))
        assert clean.exceptAll(tx).isEmpty() and tx.exceptAll(clean).isEmpty()


def test_global_row_number_and_percentiles(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, 3000).tolist()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    ranked = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "r").orderBy("r").collect()
    assert [r["r"] for r in ranked] == list(range(1, 3001))
    assert [r["v"] for r in ranked] == sorted(values)
    edges = exact_percentiles(df, "v", [0.2, 0.4, 0.5, 0.6, 0.8]).first()["edges"]
    assert edges == pytest.approx(np.quantile(values, [0.2, 0.4, 0.5, 0.6, 0.8]).tolist())


def test_approximate_quantiles_and_reach_within_bounds(spark, sf001):
    lines = datasets._lines(spark, sf001)
    values = np.array(sorted(r[0] for r in lines.select("line_value").collect()))
    n = len(values)
    for row in reports.approx_revenue_quantiles(lines).collect():
        q, v = row["q"], row["value"]
        assert (values < v).sum() <= (q + 0.001) * n
        assert (values <= v).sum() >= (q - 0.001) * n
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.countDistinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_product_reach(lines).collect()}
    errors = [abs(approx[p] - c) / c for p, c in exact.items()]
    assert np.mean(errors) <= 0.05
    assert np.mean([e <= 0.15 for e in errors]) >= 0.99


def test_rfm_approx_close_to_exact(spark, sf001):
    exact = {r["customer_id"]: r for r in datasets.rfm_scores(spark, sf001).collect()}
    approx = {r["customer_id"]: r for r in datasets.rfm_scores_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    changed = 0
    for c, e in exact.items():
        a = approx[c]
        assert a["F_Score"] == e["F_Score"]
        for s in ("R_Score", "M_Score"):
            if e[s] is not None:
                assert abs(a[s] - e[s]) <= 1
        changed += (a["R_Score"], a["M_Score"]) != (e["R_Score"], e["M_Score"])
    assert changed <= 0.01 * len(exact)


def test_category_sample_laws(spark, sf001):
    recs = datasets.recommend_category_sample(spark, sf001)
    history = datasets.customer_history(spark, sf001)
    products = datasets._products_clean(spark, sf001)
    rows = recs.collect()
    assert sorted(rows) == sorted(datasets.recommend_category_sample(spark, sf001).collect())
    assert recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d")).where(
        (F.col("n") > 10) | (F.col("n") != F.col("d"))
    ).isEmpty()
    assert recs.join(history.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_semi").isEmpty()
    pool = history.select("customer_id", F.lower(F.trim("category")).alias("category")).distinct().join(
        products.select("product_id", "category"), "category"
    )
    assert recs.join(pool, ["customer_id", "product_id"], "left_anti").isEmpty()


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = datasets.train_test_split(spark, sf001)
    from martlens.operators import ml

    b = ml.train_test_split(datasets.interaction_ratings(spark, sf001).repartition(3)).select("customer_id", "product_id", "split")
    assert a.exceptAll(b).isEmpty()
    share = a.where(F.col("split") == "test").count() / a.count()
    assert 0.17 < share < 0.23


def test_approx_cosine_shape(spark, sf001):
    out = datasets.similar_by_cosine_approx(spark, sf001)
    assert out.where(F.col("product_id") == F.col("similar_product_id")).isEmpty()
    assert out.groupBy("product_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).where(F.col("m") != F.col("n")).isEmpty()


def test_rfm_summary_laws(spark, sf001):
    summary = datasets.rfm_segment_summary(spark, sf001).agg(F.sum("customers"), F.sum("total_revenue")).first()
    lines = datasets._lines(spark, sf001)
    assert summary[0] == lines.select("customer_id").distinct().count()
    assert summary[1] == lines.agg(F.sum("line_value")).first()[0]


def test_histograms_cover_every_value(spark, sf001):
    h = datasets.histograms(spark, sf001)
    counts = {r["measure"]: r["n"] for r in h.groupBy("measure").agg(F.sum("count").alias("n")).collect()}
    assert counts["age"] == datasets._customers_clean(spark, sf001).where(F.col("age").isNotNull()).count()
    assert counts["rfm_total"] == datasets.rfm_scores(spark, sf001).where(F.col("RFM_Total").isNotNull()).count()
    assert h.where(F.col("measure") == "age").count() == 20


def test_executive_kpis_equal_parts(spark, sf001):
    sheet = datasets.executive_kpis(spark, sf001).first().asDict()
    for part in (datasets.revenue_kpis, datasets.loyalty_kpis, datasets.operational_kpis):
        for k, v in part(spark, sf001).first().asDict().items():
            assert sheet[k] == (pytest.approx(v) if isinstance(v, float) else v)


def test_frequency_scores_follow_the_order_of_buyers(spark):
    for n in (0, 1, 2, 4, 7, 60):
        buyers = [(None if i == 3 else f"c{i * 37 % 101:03}", 1 + i * i % 3) for i in range(n)]
        metrics = spark.createDataFrame([(c, 1, f, 1) for c, f in buyers], "customer_id string, Recency int, Frequency long, Monetary long")
        ranked = sorted(buyers, key=lambda b: (b[1], b[0] or ""))
        want = {c: max(1, -(-5 * i // (n - 1))) if n > 1 else 1 for i, (c, _) in enumerate(ranked)}
        assert {r.customer_id: r.F_Score for r in rfm.rfm_scores(metrics).collect()} == want
