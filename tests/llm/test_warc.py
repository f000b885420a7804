"""ARC files of both versions, converted to WARC and read back."""

import base64
import gzip
import hashlib

from keelson.llm.warc import convert_archives, read_archives

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc_file(version, pages):
    about = f"{version} 0 Test\n{FIELDS[version]}\n".encode()
    out = f"filedesc://test.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
    for number, payload in pages:
        block = f"HTTP/1.1 200 OK\r\nX-Document-Id: {number}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        more = "" if version == 1 else "200 - - 0 test.arc "
        out += f"http://example.com/{number} 192.0.2.1 20010203040506 text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_of_both_versions(spark, tmp_path):
    # Made-up pages: equal payloads in two files, empty ones, and text that looks like headers.
    files = {1: [(5, b"same"), (7, b""), (9, b"WARC/1.1\r\n\r\nHTTP/1.1 x")], 2: [(2, b"same"), (8, b""), (1, "é\n\n".encode())], }
    for version, pages in files.items():
        (tmp_path / f"{version}.arc").write_bytes(arc_file(version, pages))
    archives = spark.createDataFrame([(str(tmp_path / f"{v}.arc"),) for v in files], "archive string")
    written = spark.createDataFrame(convert_archives(archives, str(tmp_path / "warc")).collect(), "archive string")
    found = {r.document: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(written).collect()}
    first = {b"same": 2, b"": 7}
    assert found == {
        number: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("revisit", first[p]) if first.get(p, number) != number else ("response", None)))
        for pages in files.values() for number, p in pages}


def convert(spark, tmp_path, files):
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    archives = spark.createDataFrame([(str(tmp_path / name),) for name in files], "archive string")
    written = spark.createDataFrame(convert_archives(archives, str(tmp_path / "warc")).collect(), "archive string")
    assert written.count() == len(files)
    return read_archives(written).collect()


def test_repeated_pages(spark, tmp_path):
    # Made-up pages: one number twice with the same payload, once as the first of its payload and once not, and once with another.
    pages = [(1, b"a"), (1, b"a"), (2, b"a"), (2, b"a"), (2, b"b"), (3, b"b")]
    found = convert(spark, tmp_path, {"pages.arc": arc_file(1, pages)})
    assert sorted((r.document, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [
        (1, 1, "response", 0), (1, 1, "response", 0), (2, 1, "response", 0), (2, 1, "revisit", 1), (2, 1, "revisit", 1), (3, 1, "revisit", 2)]


def test_compressed_archives_without_document_numbers(spark, tmp_path):
    # Made-up records: a name lookup, which has no HTTP headers, and two equal pages without a length header.
    about = f"1 0 Test\n{FIELDS[1]}\n".encode()
    records = [("filedesc://old.arc", "text/plain", about), ("dns:example.com", "text/dns", b"example.com. 1 IN A 192.0.2.1"),
               *((f"http://example.com/{x}", "text/html", b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\nhello") for x in "ab")]
    data = b"".join(gzip.compress(f"{url} 192.0.2.1 19990101000000 {kind} {len(block)}\n".encode() + block + b"\n") for url, kind, block in records)
    found = {r.url: r for r in convert(spark, tmp_path, {"old.arc.gz": data})}
    pages = sorted((found["http://example.com/a"], found["http://example.com/b"]), key=lambda r: r.document)
    assert (found["dns:example.com"].record_type, found["dns:example.com"].payload_bytes) == ("resource", 29)
    assert [(r.record_type, r.payload_bytes, r.refers_to) for r in pages] == [("response", 5, None), ("revisit", 5, pages[0].document)]
