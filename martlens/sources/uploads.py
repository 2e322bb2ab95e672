"""The landing folder of uploaded files, stored as a table of
(file_id, path, modified_at, content).

Listing and summarising are plain DataFrame work.  Decoding and parsing a
file's bytes (encoding by byte-order mark, delimiter sniffing, quoting,
JSON shapes) is per-file logic that Spark's readers cannot express over a
binary column, so it runs as a small Python helper inside ``mapInPandas``:
each task parses its own files and emits long-form cells, so the work
spreads over the cluster file by file and nothing passes through the driver.
"""

from __future__ import annotations

import csv
import io
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from martlens.functions.workers import ship_package

DATA_EXTENSIONS = ("csv", "txt", "xlsx", "json")
REPORT_SUFFIX = "_analysis.json"

# Delimiters tried in order when sniffing a header line.
DELIMITERS = (",", ";", "\t", "|")

# Field values read as missing (compared untrimmed), as pandas and common
# spreadsheet exports write them.
NULL_TOKENS = frozenset(
    [
        "", "NULL", "null", "N/A", "n/a", "NaN", "NA", "None", "nan", "<NA>", "#N/A", "#N/A N/A",
        "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
    ]
)

CELL_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_number", LongType()),
        StructField("column_index", IntegerType()),
        StructField("column_name", StringType()),
        StructField("value", StringType()),
    ]
)

JSON_CELL_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_key", StringType()),
        StructField("column_name", StringType()),
        StructField("value", StringType()),
    ]
)


def with_file_names(files: DataFrame) -> DataFrame:
    """Add file_name, folder, extension (lower-cased last extension) and
    is_report to the upload table."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(
        "*",
        name.alias("file_name"),
        F.regexp_extract("path", r"^(.*/)?[^/]*$", 1).alias("folder"),
        F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("extension"),
        name.endswith(REPORT_SUFFIX).alias("is_report"),
    )


def data_files(files: DataFrame, extensions=DATA_EXTENSIONS) -> DataFrame:
    """Non-report files whose lower-cased last extension is in ``extensions``."""
    named = with_file_names(files)
    return named.where(~F.col("is_report") & F.col("extension").isin(list(extensions)))


def file_inventory(files: DataFrame) -> DataFrame:
    """Data files with size, modification time and whether the same folder
    holds their ``<stem>_analysis.json`` report; newest first."""
    named = with_file_names(files)
    reports = named.where(F.col("is_report")).select("folder", F.col("file_name").alias("_report")).distinct()
    data = data_files(files).withColumn(
        "_report", F.concat(F.regexp_replace("file_name", r"\.[^.]*$", ""), F.lit(REPORT_SUFFIX))
    )
    return (
        data.join(reports.withColumn("has_report", F.lit(True)), ["folder", "_report"], "left")
        .select(
            "file_id",
            "file_name",
            "extension",
            F.length("content").cast("bigint").alias("size_bytes"),
            "modified_at",
            F.coalesce("has_report", F.lit(False)).alias("has_report"),
        )
        .orderBy(F.desc("modified_at"), "file_id")
    )


def file_inventory_summary(inventory: DataFrame) -> DataFrame:
    """Files, analysed, pending and bytes per extension plus a total row
    (extension null)."""
    return (
        inventory.rollup("extension")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("has_report")).alias("analysed"),
            F.count_if(~F.col("has_report")).alias("pending"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .orderBy(F.col("extension").asc_nulls_last())
    )


def decode_upload(raw: bytes) -> str | None:
    """Text of a CSV upload: UTF-8 by BOM, UTF-16 by BOM, else UTF-8 when
    valid, else ISO-8859-1.  None when undecodable."""
    try:
        if raw.startswith(b"\xef\xbb\xbf"):
            return raw[3:].decode("utf-8")
        if raw.startswith(b"\xff\xfe") or raw.startswith(b"\xfe\xff"):
            return raw.decode("utf-16")
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return raw.decode("iso-8859-1")
    except UnicodeDecodeError:
        return None


def _read_rows(text: str, delimiter: str) -> list[list[str]]:
    """Fields of every line.  Only LF ends a line, with or without CR before
    it; a lone CR is an ordinary character, for which one that the text lacks
    stands in while the reader splits it."""
    csv.field_size_limit(2**31 - 1)
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text) if "\r" in text else None
    if stand_in:
        text = re.sub(r"\r(?!\n)", stand_in, text)
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"')
    return [[f.replace(stand_in, "\r") for f in r] if stand_in else r for r in rows]


def _split_header(line: str, delimiter: str) -> list[str]:
    return next(iter(_read_rows(line, delimiter)), [])


def sniff_delimiter(header_line: str) -> str | None:
    """First delimiter that splits the header into more than one field."""
    for d in DELIMITERS:
        if len(_split_header(header_line, d)) > 1:
            return d
    return None


def parse_delimited(text: str, delimiter: str) -> list[tuple[int, int, str, str | None]] | None:
    """Cells (row, column, header, value) of delimited text with a header
    line; None when the file must be skipped (no data row, or a row with
    more fields than the header).  Blank lines are skipped."""
    rows = [r for r in _read_rows(text, delimiter) if r]
    if len(rows) < 2:
        return None
    header, body = rows[0], rows[1:]
    width = len(header)
    cells = []
    for i, row in enumerate(body, start=1):
        if len(row) > width:
            return None
        for j in range(width):
            v = row[j] if j < len(row) else None
            cells.append((i, j + 1, header[j], None if v is None or v in NULL_TOKENS else v))
    return cells


def parse_csv_upload(raw: bytes) -> list[tuple[int, int, str, str | None]]:
    text = decode_upload(raw)
    if text is None or not text:
        return []
    first = text.split("\n", 1)[0].removesuffix("\r")
    delimiter = sniff_delimiter(first)
    if delimiter is None:
        return []
    return parse_delimited(text, delimiter) or []


def parse_text_upload(raw: bytes) -> list[tuple[int, int, str, str | None]]:
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return []
    text = text.strip()
    lines = text.split("\n")
    if len(lines) > 1:
        delimiter = next((d for d in DELIMITERS if d in lines[0]), None)
        if delimiter is not None:
            return parse_delimited(text, delimiter) or []
    return [(i, 1, "text", line) for i, line in enumerate(lines, start=1)]


def _json_scalar(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return _json_text(v)


def _json_text(v) -> str:
    """Compact JSON of a parsed value, its numbers as they were written."""
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json_text, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def parse_json_upload(raw: bytes) -> list[tuple[str, str, str | None]]:
    """Cells (row_key, column, value) of an array of records or of a
    column -> row -> value object; numbers keep their written form."""
    try:
        doc = json.loads(
            raw.decode("utf-8"),
            parse_int=lambda s: _Raw(s),
            parse_float=lambda s: _Raw(s),
            parse_constant=lambda s: _Raw(s),
        )
    except (UnicodeDecodeError, ValueError):
        return []
    cells = []
    if isinstance(doc, list):
        if not all(isinstance(r, dict) for r in doc):
            return []
        for i, record in enumerate(doc):
            for k, v in record.items():
                cells.append((str(i), k, _json_scalar(v)))
        return cells
    if isinstance(doc, dict) and all(isinstance(v, dict) for v in doc.values()):
        for column, rows in doc.items():
            for key, v in rows.items():
                cells.append((key, column, _json_scalar(v)))
        return cells
    return []


class _Raw(str):
    """A JSON number kept as written."""


#: Parsed cells leave a worker in frames of at most so many.
CELLS_AT_ONCE = 50_000


def _cells_per_file(files: DataFrame, parser, schema: StructType, json_shape: bool = False) -> DataFrame:
    import pandas as pd

    ship_package(files.sparkSession)

    def run(batches):
        for pdf in batches:
            for fid, content in zip(pdf["file_id"], pdf["content"]):
                raw = bytes(content) if content is not None else b""
                try:
                    cells = parser(raw)
                except (csv.Error, RecursionError):
                    cells = []  # a malformed or too deeply nested file has no rows
                # Frames are small whatever the number and size of the files.
                for start in range(0, len(cells), CELLS_AT_ONCE):
                    rows = [(int(fid), *cell) for cell in cells[start : start + CELLS_AT_ONCE]]
                    yield pd.DataFrame(rows, columns=schema.fieldNames())

    return files.select("file_id", "content").mapInPandas(run, schema)


def scan_mixed_csv(files: DataFrame) -> DataFrame:
    """Long-form cells of every CSV upload, whatever its encoding and
    delimiter."""
    return _cells_per_file(data_files(files, ("csv",)), parse_csv_upload, CELL_SCHEMA)


def scan_text(files: DataFrame) -> DataFrame:
    """Long-form cells of .txt uploads: delimited text as columns, other
    text as one 'text' column with a row per line."""
    return _cells_per_file(data_files(files, ("txt",)), parse_text_upload, CELL_SCHEMA)


def scan_json_document(files: DataFrame) -> DataFrame:
    """Long-form cells of whole-file JSON uploads."""
    return _cells_per_file(data_files(files, ("json",)), parse_json_upload, JSON_CELL_SCHEMA)
