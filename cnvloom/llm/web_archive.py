"""Web pages in ZIP-packaged WARC archives, written and read by byte ranges.

An archive is a ZIP file with two stored (uncompressed) members: the WARC records and an
index with one JSON line for each record. Each record is a gzip stream of its own and the
members are stored as they are, so a record can be read alone: the reader parses the ZIP's central directory (with its ZIP64 forms),
reads the index and then only the byte ranges of records, without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm.tables import written
from cnvloom.session import new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 4 << 20


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The store a path is in: ``file:/x`` and ``s3a://x`` are written as Arrow knows them."""
    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _line(text: str | None) -> str:
    return " ".join((text or "").split())


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One response record or, with ``refers_to``, a revisit record without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += payload if refers_to is None else b""
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", captured)]
    head += [("WARC-Target-URI", _line(url))] if url else []
    head += [] if refers_to is None else [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + body + b"\r\n\r\n"


def _write(folder: str, captured: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        # A task that runs again writes a new file; only files of finished tasks are listed.
        path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, name = _open(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                while first is not None:
                    record = warc_record(first["id"], first["url"], (first["html"] or "").encode(), first["refers_to"], captured)
                    record = gzip.compress(record, 1, mtime=0)
                    member.write(record)
                    index.append(json.dumps({"id": first["id"], "offset": at, "length": len(record)}))
                    at += len(record)
                    first = next(rows, None)
            archive.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([len(index)], pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one archive for each task and return ``path, n_records`` of each.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the largest
    id is stored and the others refer to it. A null page counts as empty. A page without an
    id is stored in full. Pages that repeat an id and a payload are each stored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = rows.groupBy("digest").agg(F.max("id").alias("stored"))
    refers = F.when((F.octet_length("html") >= min_revisit_bytes) & (F.col("id") < F.col("stored")), F.col("stored"))
    return written(rows.join(stored, "digest").select("id", "url", "html", refers.alias("refers_to"))
                   .mapInArrow(_write(folder, captured), "path string, n_records long"), "archives")


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of each stored member of a ZIP file that can seek."""
    end = file.seek(0, 2)
    file.seek(max(0, end - 65_557))
    tail = file.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory")
    size, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        size, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(size), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, k = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, k)
            if kind == 1:
                # Only the fields that do not fit in the plain entry are here, in this order.
                wide = list(struct.unpack_from(f"<{length // 8}Q", extra, k + 4))
                full, packed, offset = (wide.pop(0) if v == 0xFFFFFFFF and wide else v for v in (full, packed, offset))
            k += 4 + length
        if method != 0:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        file.seek(offset + 26)
        found[name] = offset + 30 + sum(struct.unpack("<HH", file.read(4))), full
        at += 46 + n_name + n_extra + n_comment
    return found


def parse_record(record: bytes) -> dict:
    """Type, page, payload facts and page referred to of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers = fields["WARC-Refers-To"][len("<urn:page:"):-1] if revisit else None
    return {"url": fields.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": refers and int(refers), "html": None if revisit else payload.decode()}


READ = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])
    for path in (p for batch in batches for p in batch["path"].to_pylist()):
        store, name = _open(path)
        with store.open_input_file(name) as file:
            members = zip_members(file)
            start, size = members[INDEX]
            file.seek(start)
            entries = [json.loads(line) for line in file.read(size).splitlines()]
            while entries:
                # Neighbouring records are read with one request.
                n = next((k for k, e in enumerate(entries) if k and e["offset"] + e["length"] - entries[0]["offset"] > READ_BYTES), len(entries))
                part, entries, first = entries[:n], entries[n:], entries[0]["offset"]
                file.seek(members[RECORDS][0] + first)
                data = file.read(part[-1]["offset"] + part[-1]["length"] - first)
                rows = [{"page_id": e["id"]} | parse_record(gzip.decompress(data[e["offset"] - first:e["offset"] - first + e["length"]])) for e in part]
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives listed in ``path``; a revisit has no ``html``.

    The list is short but each archive is long, so it is dealt over a stated number of
    tasks: by its size alone, adaptive execution would read all archives in one.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(_read, READ)


def archived(pages: DataFrame, **options) -> DataFrame:
    """Write pages to archives in a new shared folder and read them back."""
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "web-archive"), **options))
