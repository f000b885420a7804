"""Legacy ARC archives converted to WARC, and a reader for the written WARC files.

An ARC file says in its first record which fields the header line of each record has; this
depends on the version. A header line declares how many bytes follow. Each record becomes a
WARC record with a synthesised identifier, timestamp, type and digest. Where several
documents have the same payload, the one with the smallest id keeps it as a ``response``;
the others become ``revisit`` records that refer to it and hold only their HTTP headers.
Records without HTTP headers, such as name lookups, become ``resource`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.token_files import open_folder

ID_SPACE = 0x6B65656C736F8000 << 64 | 1 << 63
"""Record identifiers are UUIDs of this fixed part and the document's id in the last 62 bits."""


PAYLOAD_LENGTH = "X-Payload-Length"
"""An extension field of revisits: the size of the payload that they leave out."""


class Record(NamedTuple):
    """One archived response: header fields by name, HTTP header block and payload."""

    fields: dict[str, str]
    http: bytes
    payload: bytes

    def http_value(self, name: str) -> str | None:
        """The value of an HTTP header, or None."""
        for line in self.http.split(b"\r\n")[1:]:
            key, _, value = line.partition(b":")
            if key.strip().lower() == name.lower().encode():
                return value.strip().decode("latin-1")
        return None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header block (with its blank line) and payload; a block without headers is all payload."""
    head, found, payload = block.partition(b"\r\n\r\n")
    return (head + found, payload) if found and head.startswith(b"HTTP/") else (b"", block)


def unpacked(stream: BinaryIO) -> BinaryIO:
    """The stream, decompressed if it holds gzip members."""
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def read_arc(stream: BinaryIO) -> Iterator[Record]:
    """The document records of an ARC file, by the declared lengths; the version record is left out.

    A URL may hold spaces in old files, so all fields but the first are cut from the right.
    """
    names, stream = None, unpacked(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        count = len(names) if names else 5
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", count - 1)
        if len(values) != count or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        block = stream.read(int(values[-1]))
        if len(block) < int(values[-1]):
            raise ValueError(f"the record of {values[0]} ends early")
        if names is None:
            names = block.decode("utf-8").split("\n")[1].split()
        else:
            yield Record(dict(zip(names, values)), *split_http(block))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_urn(document: int) -> str:
    return f"urn:uuid:{uuid.UUID(int=ID_SPACE | document & (1 << 62) - 1)}"


def urn_document(urn: str) -> int:
    return uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int & (1 << 62) - 1


def numbered(records: Iterator[Record], archive: str, id_header: str) -> Iterator[tuple[int, Record]]:
    """The records with their documents' ids: the number in the HTTP header ``id_header``, or else one
    made from the archive's file name and the record's place in it."""
    for place, record in enumerate(records):
        given = record.http_value(id_header) or ""
        name = f"{archive.rpartition('/')[2]} {place}".encode()
        yield int(given) if given.isdecimal() else int.from_bytes(hashlib.sha1(name).digest()[:8]) >> 2, record


def warc_record(record: Record, document: int, digest: str, refers_to: int | None) -> bytes:
    """A WARC 1.1 record for an ARC record, compressed as a gzip member of its own."""
    when = record.fields.get("Archive-date", "").ljust(14, "0")
    fields = {
        "WARC-Type": "resource" if not record.http else "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_urn(document)}>",
        "WARC-Date": f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
        "WARC-Target-URI": record.fields.get("URL", ""),
        "WARC-IP-Address": record.fields.get("IP-address", "0.0.0.0"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{record_urn(refers_to)}>"
        fields[PAYLOAD_LENGTH] = str(len(record.payload))
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = record.http + (record.payload if refers_to is None else b"")
    kind = "application/http; msgtype=response" if record.http else record.fields.get("Content-type", "application/octet-stream")
    fields |= {"Content-Type": kind, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode("utf-8") + block + b"\r\n\r\n", 1, mtime=0)


def read_warc(stream: BinaryIO) -> Iterator[Record]:
    """The records of a WARC file, compressed by record or not."""
    stream = unpacked(stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name] = value.strip()
        yield Record(fields, *split_http(stream.read(int(fields["Content-Length"]))))


def open_archive(path: str) -> BinaryIO:
    store, at = open_folder(path)
    return io.BufferedReader(store.open_input_file(at), 1 << 20)


def convert_archives(archives: DataFrame, folder: str, id_header: str = "X-Document-Id") -> DataFrame:
    """Convert ARC files to WARC files in ``folder``; returns ``archive``, the path of each written file.

    ``archives`` has one row per ARC file, compressed or not, with its path in ``archive``. If
    records have an HTTP header ``id_header``, it holds the document's id, a whole number from 0;
    the others get an id made from file name and place. If the smallest id of a payload occurs
    more than once, each of its records is a response. The archives are read twice: once for ids
    and digests, and once to be converted, each by a task of its own that holds one record at a
    time. A task that runs again writes a file of its own.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for b in batches for a in b["archive"].to_pylist()):
            held: dict[str, tuple[int, int]] = {}
            with open_archive(archive) as stream:
                for document, record in numbered(read_arc(stream), archive, id_header):
                    if record.http:
                        digest = payload_digest(record.payload)
                        low, high = held.get(digest, (document, document))
                        held[digest] = min(low, document), max(high, document)
            if held:
                low, high = zip(*held.values())
                yield pa.RecordBatch.from_pydict({"archive": [archive] * len(held), "digest": list(held), "low": low, "high": high})

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                archive, originals = batch["archive"][row].as_py(), dict(batch["originals"][row].as_py() or [])
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                store, at = open_folder(path)
                store.create_dir(at.rpartition("/")[0], recursive=True)
                with open_archive(archive) as stream, store.open_output_stream(at, compression=None) as out:
                    for document, record in numbered(read_arc(stream), archive, id_header):
                        digest = payload_digest(record.payload)
                        original = originals.get(digest, document) if record.http else document
                        out.write(warc_record(record, document, digest, None if original == document else original))
                yield pa.RecordBatch.from_pydict({"archive": [path]})

    # One row for each archive and payload, however many documents share the payload.
    found = archives.select("archive").mapInArrow(index, "archive string, digest string, low long, high long")
    repeated = found.withColumn("original", F.min("low").over(Window.partitionBy("digest"))).filter("high > original")
    listed = repeated.groupBy("archive").agg(F.map_from_entries(F.collect_list(F.struct("digest", "original"))).alias("originals"))
    one_each = archives.select("archive").join(listed, "archive", "left").repartition(max(1, archives.count()))
    return one_each.mapInArrow(convert, "archive string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the WARC files listed in ``archive``.

    ``document``, ``url``, ``payload_bytes`` and ``payload_digest`` (both of the full payload),
    ``record_type`` (response, revisit or resource), and ``refers_to``: the document that a revisit refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for b in batches for a in b["archive"].to_pylist()):
            with open_archive(archive) as stream:
                rows = []
                for r in read_warc(stream):
                    refers_to = r.fields.get("WARC-Refers-To")
                    rows.append({
                        "document": urn_document(r.fields["WARC-Record-ID"]),
                        "url": r.fields["WARC-Target-URI"],
                        "payload_bytes": int(r.fields[PAYLOAD_LENGTH]) if refers_to else len(r.payload),
                        "payload_digest": r.fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": r.fields["WARC-Type"],
                        "refers_to": urn_document(refers_to) if refers_to else None,
                    })
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at: at + 10_000], schema=layout)

    layout = pa.schema([("document", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return archives.select("archive").mapInArrow(read, "document long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
