"""Readers and writers for CSV, JSON Lines and Parquet, and atomic
publication of finished tables.

Format names are case-insensitive; an unknown name raises ``ValueError``
instead of silently doing nothing.  Text formats are written so that they
read back unchanged with the declared schema: edge spaces are kept,
timestamps keep microseconds and values with delimiters, quotes or line
breaks are quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlens.functions.fingerprints import same_rows

FORMATS = ("csv", "json", "parquet")
BOM = "﻿"

_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}

#: A CSV file whose values may have line breaks is read by one task, so larger tables get more files.
CSV_ROWS = 1_000_000
#: So is a compressed JSON Lines file.
GZIP_ROWS = 1_000_000


def normalize_format(fmt: str) -> str:
    """Lower-cased format name; ``ValueError`` when it is not supported."""
    name = (fmt or "").strip().lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def scan(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """Read ``path`` in ``fmt``; with no schema, CSV and JSON infer one."""
    name = normalize_format(fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if name == "csv":
        opts = dict(_CSV_OPTIONS)
        if schema is None:
            opts["inferSchema"] = "true"
        return reader.options(**opts).csv(path)
    if name == "json":
        return reader.options(**_TEXT_OPTIONS).json(path)
    return reader.parquet(path)


def sink(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", partition_by: list[str] | None = None, bom: bool = False, gzip: bool = False) -> None:
    """Write ``df`` to ``path`` in ``fmt``.  ``bom`` starts every CSV part
    file with a UTF-8 byte-order mark (in front of the header line).  ``gzip``
    compresses JSON Lines, which repeat every column name in every row."""
    name = normalize_format(fmt)
    out = df
    if name == "csv" and bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name == "csv":
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS).csv(path)
    elif name == "json":
        packed = {"compression": "gzip", "maxRecordsPerFile": GZIP_ROWS} if gzip else {}
        writer.options(**_TEXT_OPTIONS, **packed).json(path)
    else:
        writer.parquet(path)


#: Names the current publication; Spark passes over files that begin with an underscore.
CURRENT = "CURRENT"


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every table to a new folder under ``out_dir``, then make that the
    current publication by replacing one small file.

    Readers that go through ``published`` see the old tables or the new ones,
    never a mix, also when a run stops half-way.  Earlier publications stay
    for those still reading them, until their owner removes them.
    """
    name = normalize_format(fmt)
    root, version = out_dir.rstrip("/"), f"version-{uuid.uuid4().hex}"
    final = {table: f"{root}/{version}/{table}" for table in tables}
    for table, df in tables.items():
        sink(df, final[table], name)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker, current = hadoop.Path(f"{root}/{version}/{CURRENT}"), hadoop.Path(f"{root}/{CURRENT}")
    out = marker.getFileSystem(conf).create(marker)
    out.write(bytearray(version.encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(marker.getFileSystem(conf).getUri(), conf).rename(marker, current, options)
    return final


def published(spark: SparkSession, out_dir: str, table: str) -> str:
    """Path of a table in the current publication under ``out_dir``."""
    root = out_dir.rstrip("/")
    version = spark.read.text(f"{root}/{CURRENT}").first()[0]
    return f"{root}/{version}/{table}"


def round_trip(spark: SparkSession, tables: dict[str, tuple[DataFrame, StructType]], folder: str, fmt: str) -> DataFrame:
    """Write each table in ``fmt`` into ``folder/<name>``, read it back with
    its declared schema and report whether the rows survive as a multiset, by
    fingerprints, so no row is moved for it.  For CSV an empty string may come back as null."""
    name = normalize_format(fmt)
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    rows = []
    for table, (df, schema) in tables.items():
        path = f"{folder.rstrip('/')}/{table}"
        sink(df, path, name, bom=(name == "csv"), gzip=True)
        back = scan(spark, path, name, schema)
        left, right = df, back
        if name == "csv":
            def blank_to_null(d: DataFrame) -> DataFrame:
                return d.select(
                    *[
                        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, StringType)
                        else F.col(f.name)
                        for f in d.schema.fields
                    ]
                )
            left, right = blank_to_null(df), blank_to_null(back)
        written, read = df.count(), back.count()
        same = written == read and same_rows(left, right)
        rows.append((table, written, read, same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, identical boolean")
