import gzip
import hashlib
import io

from martlens.llm.warc import captures, read_archives, records, write_archives


def test_pages_come_back(spark, tmp_path):
    long = "<p>Ñandú\r\n\r\nWARC/1.1\r\n\r\n</p>" * 9
    rows = [(i, f"http://a.b/{i}", f"{i}" * (i * 40)) for i in range(12)]
    rows += [(20, "http://x/\r\nWARC-Type: x", long), (21, None, long), (15, "u", long), (30, "e", None), (31, "e", ""), (32, "s", "same"), (33, "s", "same")]
    rows += [(None, "n", long), (40, "r", "x" * 500), (40, "r", "x" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages.selectExpr("*", "1 as digest"), str(tmp_path / "warc"), captures_per_file=4)
    found = captures(read_archives(spark, str(tmp_path / "warc"))).collect()
    key = lambda x: str(x)
    got, want = [], []
    for r in found:
        assert r.request.http_header.startswith("GET ")
        page = r.metadata.get("page_id")
        got.append((int(page) if page else None, r.record_type, r.response.payload_bytes, r.response.payload_digest, r.response.payload))
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and i != 15
        want.append((i, "revisit" if revisit else "response", len(data), hashlib.sha256(data).hexdigest(), None if revisit else bytearray(data)))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_foreign_archives(spark, tmp_path):
    # Made-up records: separate gzip members, a lone response, a wrong digest, an end cut short.
    def record(kind, ident, block, more=""):
        return f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: {ident}\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "Content-Type: application/http\r\n"
    parts = [
        record("warcinfo", "<0>", "software: x"),
        record("metadata", "<m>", "k: v: w\nbad", "WARC-Concurrent-To: <1>\r\n"),
        record("response", "<1>", "HTTP/1.1 200 OK\r\n\r\nhi", http),
        record("response", "<2>", "HTTP/1.1 200 OK\r\n\r\nhi", http + f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n"),
        record("response", "<3>", "x" * 50)[:-30],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "empty.warc").write_bytes(b"")
    found = {r.record_id: r for r in captures(read_archives(spark, str(tmp_path))).collect()}
    assert set(found) == {"<1>", "<2>"}
    assert found["<1>"].metadata == {"k": "v: w"} and found["<1>"].request is None
    assert found["<1>"].response.payload == b"hi" and found["<1>"].response.payload_digest == hashlib.sha256(b"hi").hexdigest()
    assert found["<2>"].response.payload_digest is None and found["<2>"].metadata is None


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert captures(read_archives(spark, str(tmp_path / "none"))).count() == 0
    assert list(records(io.BytesIO(b"no archive"))) == []


def test_cut_archives_keep_whole_records():
    whole = b"".join(b"WARC/1.1\r\nContent-Length: 4\r\n\r\n%04d\r\n\r\n" % i for i in range(3))
    for end in range(len(whole)):
        got = [block for _, block in records(io.BytesIO(whole[:end]))]
        assert got == [b"%04d" % i for i in range(3) if end >= (i + 1) * len(whole) // 3 - 4]
    packed = gzip.compress(whole)
    assert len(list(records(gzip.GzipFile(fileobj=io.BytesIO(packed))))) == 3
    assert len(list(records(gzip.GzipFile(fileobj=io.BytesIO(packed[:-9]))))) <= 3


def test_archives_of_large_pages_stay_small(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        pages = spark.range(80).selectExpr("id AS page_id", "'u' AS url", "array_join(transform(sequence(1, 3000), i -> sha2(string(id * 3000 + i), 256)), '') AS html")
        write_archives(pages.coalesce(1), str(tmp_path / "large"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    sizes = [len(gzip.decompress(f.read_bytes())) for f in (tmp_path / "large").glob("*.gz")]
    assert sum(sizes) > 80 * 192_000 and max(sizes) < 6_000_000
