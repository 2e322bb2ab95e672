"""Write web captures as WARC archives, and read archives into one row for each capture.

A capture is a transaction of several records: the request, the response, and
metadata.  They name the response's record in ``WARC-Concurrent-To``, through
which they are joined again, in whatever order or archive they come.  A page
whose content was archived before becomes a revisit, which has no content.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.storage import saved

#: Content that is shorter is stored again rather than referred to.
REVISIT_BYTES = 100
CAPTURES_PER_FILE = 5_000
BREAK = "\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, target_uri string, record_date string,"
    " http_header string, payload binary, payload_bytes long, payload_digest string"
)


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without the two line breaks that end it.  Null headers are left out."""
    named = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK * 2), block)


def write_archives(pages: DataFrame, path: str, captures_per_file: int = CAPTURES_PER_FILE) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of each row under ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of at least 100 bytes the one with the smallest id is a response,
    the others are revisits.  Line breaks in a URL are percent-encoded.

    An archive holds about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    of compressed pages, however large single pages are, and at most
    ``captures_per_file`` of them.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    page = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = page.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
    repeated = saved(repeated.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    # Ids are drawn after the shuffle, so that a task run again reads the same rows.
    joined = page.join(repeated, "digest", "left").hint("rebalance", "page_id").withColumns({k: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")) for k in ("id", "id2", "id3")})
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    common = {"WARC-Target-URI": uri, "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    header = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.octet_length("html"), F.lit(BREAK * 2))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        F.col("id"),
        common
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.concat(header, F.when(revisit, "").otherwise(F.col("html"))),
    )
    concurrent = {**common, "WARC-Concurrent-To": F.col("id")}
    get = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{BREAK * 2}"))
    request = _record("request", F.col("id2"), concurrent | {"Content-Type": F.lit("application/http; msgtype=request")}, get)
    fields = F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(BREAK)), F.lit(""))
    metadata = _record("metadata", F.col("id3"), concurrent | {"Content-Type": F.lit("application/warc-fields")}, fields)
    capture = F.concat_ws(BREAK * 2, request, response, metadata)
    options = {"lineSep": BREAK * 2, "compression": "gzip", "maxRecordsPerFile": captures_per_file}
    joined.select(capture.alias("value")).write.options(**options).text(path)


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of each record; one cut short ends the archive."""
    try:
        while line := archive.readline():
            if b"WARC/" not in line:
                continue
            headers = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = headers.get("content-length", "")
            length = int(length) if length.isdecimal() else 0
            block = archive.read(length)
            if not line or len(block) < length:
                return
            yield headers, block
    except EOFError:  # the compressed data end too early
        return


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives under ``path``, gzipped or not.

    ``payload_digest`` is the SHA-256 of a response's content as read; for a
    revisit it and ``payload_bytes`` are what its headers say.  A response
    whose content does not match its stated SHA-256 has a null digest.
    """
    ship_package(spark)

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind, head, payload = headers.get("warc-type"), None, block
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            head = head.decode("latin-1")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        stated = headers.get("warc-payload-digest", "").lower().removeprefix("sha256:")
        if kind == "revisit":
            lengths = [x.partition(":")[2].strip() for x in (head or "").split(BREAK) if x.lower().startswith("content-length:")]
            payload, size, digest = None, int(lengths[0]) if lengths and lengths[0].isdecimal() else None, stated or None
        elif len(stated) == 64 and stated != digest:
            digest = None
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-target-uri", "warc-date")
        return *map(headers.get, names), head, payload, size, digest

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "concurrent_to", "target_uri", "record_date", "http_header", "payload", "payload_bytes", "payload_digest"]
        types = [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for content in batch.column(0):
                archive = io.BytesIO(content.as_buffer())
                if archive.getbuffer()[:2] == b"\x1f\x8b":  # unpacked record by record
                    archive = io.BufferedReader(gzip.GzipFile(fileobj=archive), 1 << 20)
                rows, size = [], 0
                for headers, block in records(archive):
                    rows.append(row(headers, block))
                    size += len(block)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def captures(found: DataFrame) -> DataFrame:
    """One row for each response or revisit, with its ``request`` and ``metadata`` nested.

    What is missing is null; records without a response are left out.
    ``metadata`` holds the fields as a map.  The records are stored once in the
    shared folder, so archives are unpacked once for all three kinds.
    """
    found = saved(found, "records")
    main = found.where(F.col("record_type").isin("response", "revisit"))
    other = found.where("concurrent_to IS NOT NULL")
    request = other.where("record_type = 'request'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "http_header").alias("request"))
    lines = F.filter(F.split(F.decode("payload", "UTF-8"), "\r?\n", -1), lambda x: F.instr(x, ":") > 0)
    pairs = F.transform(lines, lambda x: F.struct(F.trim(F.substring_index(x, ":", 1)), F.trim(F.regexp_replace(x, "^[^:]*:", ""))))
    metadata = other.where("record_type = 'metadata'").select(
        F.col("concurrent_to").alias("record_id"), F.map_from_entries(pairs).alias("metadata")
    )
    response = F.struct("http_header", "payload", "payload_bytes", "payload_digest")
    joined = main.join(request, "record_id", "left").join(metadata, "record_id", "left")
    return joined.select("record_id", "record_type", "target_uri", "record_date", "request", response.alias("response"), "metadata")
