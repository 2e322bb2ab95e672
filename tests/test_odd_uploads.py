"""Uploads that are malformed or unusual never stop a scan of the others."""

import datetime as dt
import json

from pyspark.sql import functions as F

from martlens.operators import profile, reports
from martlens.plans import jobs
from martlens.sources import files, uploads
from martlens.sources.schemas import UPLOADED_FILES

# All files are made up for the test, some deliberately broken.
FILES = {
    "good.csv": b"a,b\n1,2\n",
    "cr_only.csv": b"a,b\r1,2\r3,4\r",
    "lone_cr.csv": b"a,b\n1\r5,2\r\n",
    "long.csv": b"a,b\n" + b"x" * 200_000 + b",2\n",
    "open_quote.csv": b'a,b\n"1,2\n' + b"3,4\n" * 50_000,
    "nested.json": b"[" * 100_000,
    "deep.json": b'[{"a":' + b"[" * 900 + b"]" * 900 + b"}]",
    "numbers.json": b'[{"a": {"x": 1.50, "y": [2e3, "z"]}, "b": 1.0}]',
    "keys.json": b'{"a": {"r1": 1, "r2": 2}}',
    "infinite.csv": b"price,c\n1,x\ninf,y\n3,z\n",
}


def landing(spark):
    rows = [(i, f"uploads/20260101_000000_{name}", dt.datetime(2026, 1, 1), bytearray(data)) for i, (name, data) in enumerate(FILES.items())]
    return spark.createDataFrame(rows, UPLOADED_FILES)


def test_csv_files_follow_the_line_rule(spark):
    names = dict(enumerate(FILES))
    found = {}
    for r in uploads.scan_mixed_csv(landing(spark)).collect():
        found.setdefault(names[r.file_id], {})[r.row_number, r.column_index] = r.value
    assert found["good.csv"] == {(1, 1): "1", (1, 2): "2"}
    assert "cr_only.csv" not in found  # one line, so a header without rows
    assert found["lone_cr.csv"] == {(1, 1): "1\r5", (1, 2): "2"}
    assert len(found["long.csv"][1, 1]) == 200_000
    assert found["open_quote.csv"][1, 2] is None


def test_json_files(spark):
    names = dict(enumerate(FILES))
    found = {(names[r.file_id], r.row_key, r.column_name): r.value for r in uploads.scan_json_document(landing(spark)).collect()}
    assert found["numbers.json", "0", "a"] == '{"x":1.50,"y":[2e3,"z"]}' and found["numbers.json", "0", "b"] == "1.0"
    assert not any(name == "nested.json" for name, *_ in found)


def test_profiling_job_reports_on_odd_files(spark, tmp_path):
    status = {r.file_name.split("_", 2)[2]: r.status for r in jobs.upload_profiling_job(spark, landing(spark), str(tmp_path)).collect()}
    assert status["keys.json"] == status["infinite.csv"] == status["good.csv"] == "parsed" and status["nested.json"] == "failed"
    table = spark.read.parquet(files.published(spark, str(tmp_path), "uploaded_files"))
    report = json.loads(bytes(table.where(F.col("path").endswith("infinite_analysis.json")).first().content))
    price = next(c for c in report["columns"] if c["column_name"] == "price")
    assert (price["mean"], price["max"], price["count"], price["nulls"]) == (2.0, 3.0, 2, 1)


def test_a_value_that_ends_in_a_carriage_return_is_no_number(spark):
    cells = spark.createDataFrame([(1, "a", "12\r"), (1, "b", "12")], "file_id long, column_name string, value string")
    assert {r.column_name: r.is_numeric for r in profile.profile_normalize(cells).collect()} == {"a": False, "b": True}


def test_equal_values_lie_in_the_first_bin(spark):
    found = reports.equal_width_histogram(spark.range(5).selectExpr("7 as x"), "x", "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in found] == [5, 0, 0]


def test_a_publication_that_fails_leaves_the_old_one(spark, tmp_path):
    out = str(tmp_path)
    files.publish(spark, {"a": spark.range(3), "b": spark.range(4)}, out)
    broken = spark.range(2).select(F.raise_error(F.lit("stop")).alias("id"))
    try:
        files.publish(spark, {"a": spark.range(9), "b": broken}, out)
        raise AssertionError("the failure was swallowed")
    except AssertionError:
        raise
    except Exception:
        pass
    assert [spark.read.parquet(files.published(spark, out, t)).count() for t in "ab"] == [3, 4]
    files.publish(spark, {"a": spark.range(5), "b": spark.range(6)}, out)
    assert [spark.read.parquet(files.published(spark, out, t)).count() for t in "ab"] == [5, 6]
