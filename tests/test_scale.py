"""Steps whose disk, memory or shuffles must not grow faster than the tables."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from martlens.operators import lifetime, ml
from martlens.sources import files


def test_factorisation_frees_its_shuffles_in_every_iteration(spark, monkeypatch):
    given = {}

    class Fit:
        def __init__(self, **settings):
            given.update(settings)

        def fit(self, train):
            return None

    monkeypatch.setattr(ml, "ALS", Fit)
    ml.als_train(spark.range(1))
    assert given["checkpointInterval"] == 1 and (given["rank"], given["maxIter"], given["regParam"]) == (50, 20, 0.1)


def test_round_trip_compares_without_shuffling_rows(spark, tmp_path, monkeypatch):
    df = spark.range(50).select("id", F.col("id").cast("string").alias("name"))
    monkeypatch.setattr(type(df), "exceptAll", lambda *a: pytest.fail("shuffles all rows"))
    for fmt in files.FORMATS:
        row = files.round_trip(spark, {"t": (df, df.schema)}, str(tmp_path / fmt), fmt).first()
        assert tuple(row) == ("t", 50, 50, True)


def test_a_large_csv_table_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_ROWS", 10)
    files.sink(spark.range(35).coalesce(1), str(tmp_path / "t"), "csv")
    assert len(list((tmp_path / "t").glob("part-*"))) == 4


def test_lifetime_value_looks_at_each_moment_once(spark, monkeypatch):
    customers = spark.range(40).select(F.concat(F.lit("C"), "id").alias("customer_id"), F.lit(30).alias("age"))
    days = F.explode(F.array(*(F.lit(x) for x in (20, 120, 200)))).alias("_days")
    lines = customers.select("customer_id", days).select(
        "customer_id",
        F.lit("P").alias("product_id"),
        F.lit("c").alias("category"),
        F.lit(5).cast("bigint").alias("line_value"),
        (F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz") - F.make_interval(days="_days")).alias("timestamp"),
    )
    seen, known = [], lifetime.value_features
    monkeypatch.setattr(lifetime, "value_features", lambda c, l, at, days: seen.append(at) or known(c, l, at, days))
    assert lifetime.lifetime_value(customers, lines).count() == 40
    assert len(seen) == len(set(seen)) == 3


def test_a_compressed_json_table_is_small_and_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "GZIP_ROWS", 1_000)
    df = spark.range(3_500).select("id", F.lit("same").alias("a_long_column_name")).coalesce(1)
    assert files.round_trip(spark, {"t": (df, df.schema)}, str(tmp_path), "json").first()["identical"]
    parts = list((tmp_path / "t").glob("part-*"))
    assert len(parts) == 4 and sum(p.stat().st_size for p in parts) < 3_500 * 10
