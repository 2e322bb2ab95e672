"""Association rules, spending forecasts, saved models and narrowed answers."""

import datetime as dt
import itertools
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlens.operators import lifetime
from martlens.plans import datasets, jobs
from martlens.sources import files


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forecast_sees_only_the_past(spark, small):
    customers, lines = datasets._customers_clean(spark, small), datasets._lines(spark, small)
    found = lifetime.lifetime_value(customers, lines)
    assert found.count() == customers.count()
    assert found.where("NOT coalesce(least(actual_value, backtest_value, predicted_value) >= 0, false)").isEmpty()
    cutoff = F.lit("2026-04-02").cast("timestamp_ntz")
    changed = lines.withColumn("line_value", F.when(F.col("timestamp") >= cutoff, 7 * F.col("line_value")).otherwise(F.col("line_value")))
    before, after = (dict(x.select("customer_id", "backtest_value").collect()) for x in (found, lifetime.lifetime_value(customers, changed)))
    assert after == pytest.approx(before)


def test_forecast_ranks_customers(spark, sf001):
    found = datasets.lifetime_value_prediction(spark, sf001).toPandas().sort_values("backtest_value", ascending=False)
    best = len(found) // 5
    assert found.actual_value[:best].median() >= 2 * found.actual_value[best:].median()


def test_popular_recommender_is_judged_right(spark, small):
    row = datasets.recommender_evaluation_job(spark, small).where("recommender = 'popular'").first()
    sold = datasets._lines(spark, small).where("timestamp IS NOT NULL").toPandas()
    before = sold[sold.timestamp < dt.datetime(2026, 6, 1)]
    after = sold[(sold.timestamp >= dt.datetime(2026, 6, 1)) & (sold.timestamp < dt.datetime(2026, 7, 1))]
    relevant = {(c, p) for c, p in zip(after.customer_id, after.product_id) if c in set(before.customer_id)}
    top = sorted(Counter(before.product_id).items(), key=lambda x: (-x[1], x[0]))[:10]
    customers = {c for c, _ in relevant}
    hits = {(c, p) for c in customers for p, _ in top} & relevant
    lucky = len({c for c, _ in hits}) / len(customers)
    want = (len(customers), len(relevant), 10 * len(customers), len(hits), len(hits) / 10 / len(customers), len(hits) / len(relevant), lucky)
    assert tuple(row)[1:] == pytest.approx(want)


def test_upload_report_holds_every_profile(spark, tmp_path):
    # A file made up for the test.
    text = "name,price,price\nx,1,5\ny,,6\nx,4,inf\n"
    landing = spark.createDataFrame([(3, "up/a.csv", dt.datetime(2026, 1, 1), bytearray(text.encode()))], "file_id long, path string, modified_at timestamp_ntz, content binary")
    status = jobs.upload_profiling_job(spark, landing, str(tmp_path)).first()
    assert (status.n_rows, status.n_columns) == (3, 3)
    table = spark.read.parquet(files.published(spark, str(tmp_path), "uploaded_files")).where("path = 'up/a_analysis.json'")
    report = json.loads(bytes(table.first().content))
    name, first, second = report["columns"]
    assert (name["data_type"], name["unique"], name["top"], name["freq"]) == ("string", 2, "x", 2)
    assert (first["q25"], first["q50"], first["nulls"]) == (1.75, 2.5, 1) and (second["max"], second["nulls"]) == (6.0, 1)
    assert sorted(m["total"] for m in report["financial"]) == [5.0, 11.0]
    assert [(v["value"], v["count"]) for v in report["text"][0]["top_values"]] == [("x", 2), ("y", 1)]
    assert [c["value"] for c in report["preview"][1]["cells"]] == ["y", "N/A", "6"]
