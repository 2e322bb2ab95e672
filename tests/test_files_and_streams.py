"""Upload parsing, format round trips, publication and streaming restarts.
File contents below are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martlens.operators import profile
from martlens.plans import datasets
from martlens.sources import files, uploads
from martlens.sources.schemas import UPLOADED_FILES


def test_csv_dialects():
    body = "a;b;c\n1;NULL;x\n2;;\n"
    assert uploads.parse_csv_upload(body.encode("utf-8")) == [
        (1, 1, "a", "1"), (1, 2, "b", None), (1, 3, "c", "x"), (2, 1, "a", "2"), (2, 2, "b", None), (2, 3, "c", None)
    ]
    assert uploads.parse_csv_upload(("﻿" + "x,y\r\n1,2\r\n").encode("utf-8")) == [(1, 1, "x", "1"), (1, 2, "y", "2")]
    assert uploads.parse_csv_upload("x|y\nä|2\n".encode("utf-16")) == [(1, 1, "x", "ä"), (1, 2, "y", "2")]
    assert uploads.parse_csv_upload("x\ty\ncafé\t2\n".encode("iso-8859-1")) == [(1, 1, "x", "café"), (1, 2, "y", "2")]
    assert uploads.parse_csv_upload(b"only\n1\n") == []
    assert uploads.parse_csv_upload(b"a,b\n1,2,3\n") == []
    assert uploads.parse_csv_upload(b"a,b\n") == []
    assert uploads.parse_csv_upload(b'a,b\n"1,5",2\n') == [(1, 1, "a", "1,5"), (1, 2, "b", "2")]


def test_text_and_json_uploads():
    assert uploads.parse_text_upload(b"  hello world  ") == [(1, 1, "text", "hello world")]
    assert uploads.parse_text_upload(b"line one\nline two") == [(1, 1, "text", "line one"), (2, 1, "text", "line two")]
    assert uploads.parse_text_upload(b"a,b\n1,N/A") == [(1, 1, "a", "1"), (1, 2, "b", None)]
    records = b'[{"a": 1.50, "b": "x"}, {"a": null, "b": true}]'
    assert uploads.parse_json_upload(records) == [("0", "a", "1.50"), ("0", "b", "x"), ("1", "a", None), ("1", "b", "true")]
    columns = b'{"a": {"r1": 1, "r2": 2}}'
    assert uploads.parse_json_upload(columns) == [("r1", "a", "1"), ("r2", "a", "2")]
    assert uploads.parse_json_upload(b'[{"a": 1}') == []
    assert uploads.parse_json_upload(b"[1, 2]") == []


def test_inventory_and_normalize(spark):
    rows = [
        (1, "up/20250101_000000_a.csv", dt.datetime(2025, 1, 1), b"x,y\n1,inf\n2,3\n"),
        (2, "up/20250101_000000_a_analysis.json", dt.datetime(2025, 1, 1, 0, 0, 5), b"{}"),
        (3, "up/20250102_000000_b.CSV", dt.datetime(2025, 1, 2), b"x,y\n12,5,\n"),
        (4, "up/20250103_000000_c.txt", dt.datetime(2025, 1, 3), b"k;v\na;-\nb;1e3"),
        (5, "up/20250104_000000_d.exe", dt.datetime(2025, 1, 4), b"MZ"),
    ]
    landing = spark.createDataFrame(rows, UPLOADED_FILES)
    inv = {r["file_id"]: r for r in uploads.file_inventory(landing).collect()}
    assert sorted(inv) == [1, 3, 4]
    assert inv[1]["has_report"] and not inv[3]["has_report"]
    assert inv[3]["extension"] == "csv"
    summary = {r["extension"]: r for r in uploads.file_inventory_summary(uploads.file_inventory(landing)).collect()}
    assert summary[None]["files"] == 3 and summary[None]["analysed"] == 1
    cells = uploads.scan_mixed_csv(landing).unionByName(uploads.scan_text(landing))
    norm = {(r["file_id"], r["column_name"]): (r["is_numeric"], r["non_null"]) for r in profile.profile_normalize(cells).collect()}
    assert norm[(1, "y")] == (True, 1)
    assert norm[(1, "x")] == (True, 2)
    assert norm[(4, "v")] == (False, 2)
    assert norm[(4, "k")] == (False, 2)


def test_unknown_format_raises():
    with pytest.raises(ValueError):
        files.normalize_format("xlsx")
    assert files.normalize_format("PARQUET") == "parquet"


def test_round_trips(spark, sf001):
    for fn in (datasets.csv_round_trip, datasets.json_lines_round_trip, datasets.parquet_round_trip):
        assert all(r["identical"] for r in fn(spark, sf001).collect())


def test_etl_job_replaces_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="etl-")
    raw = datasets._tables(spark, sf001)
    from martlens.plans import jobs

    first = {r["table_name"]: r["row_count"] for r in jobs.etl_batch_job(spark, raw, out).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.etl_batch_job(spark, raw, out).collect()}
    assert first == second
    assert first["customers_clean"] == raw.customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert not [p for p in os.listdir(out) if p.startswith("_staging")]
    with pytest.raises(ValueError):
        jobs.etl_batch_job(spark, raw, out, "xml")


def test_upload_profiling_writes_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="uploads-")
    from martlens.plans import jobs

    landing = datasets._uploads(spark, sf001)
    status = {r["file_id"]: r["status"] for r in jobs.upload_profiling_job(spark, landing, out).collect()}
    after = {r["file_id"]: r["has_report"] for r in uploads.file_inventory(spark.read.parquet(files.published(spark, out, "uploaded_files"))).collect()}
    for fid, s in status.items():
        if s == "parsed":
            assert after[fid]
    report = spark.read.parquet(files.published(spark, out, "uploaded_files")).where(F.col("path").endswith("_analysis.json")).orderBy(F.desc("file_id")).first()
    assert "columns" in json.loads(bytes(report["content"]).decode("utf-8"))
    # Profiling what the first run published replaces its reports.
    first = spark.read.parquet(files.published(spark, out, "uploaded_files"))
    jobs.upload_profiling_job(spark, first, out)
    second = spark.read.parquet(files.published(spark, out, "uploaded_files"))
    assert second.groupBy("path").count().where("count > 1").isEmpty() and second.count() == first.count()
