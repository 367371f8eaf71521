"""Web archives (WARC 1.0): a writer that stores equal payloads once, and a reader that
goes on after damage.

Each record is a gzip member of its own, so a broken one costs only itself: the reader
checks every record and, where a check fails, searches for the next member or version line
that starts a sound record and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, records bigint, bytes bigint"
ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, kind string, reason string, record_id string, target_uri string, "
    "record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)
_ID = "urn:x-page:"
_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_STEP = 1 << 20


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with its HTTP headers; a revisit keeps the headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri),
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: {sha1_label(payload)}",
        f"WARC-Block-Digest: {sha1_label(block)}",
        f"Content-Length: {len(block)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT}"] if refers_to else []),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
    date: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row under `folder` and return the files with their record counts.

    Of rows with equal payloads of at least `least_revisit_bytes`, those with the largest id
    are stored as responses and the others refer to them. A null payload is empty, a null
    URL becomes the record's own id, and rows with a null id are never referred to. The
    folder must be reached by every executor; `folder`/files lists the files of accepted
    task attempts. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    ).withColumn("digest", F.when(F.octet_length("html") >= least_revisit_bytes, F.sha1("html")))
    # Only digests that occur again take part in the join; hot ones are counted map-side first.
    kept = (
        rows.where("digest is not null and id is not null")
        .groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "kept")
    )
    linked = rows.join(kept, "digest", "left").select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, path, records, size = None, "", 0, 0

        def done() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

        for batch in batches:
            for id_, url, html, refers in zip(*batch.columns):
                if stream is None or size >= file_bytes:
                    if stream:
                        yield done()
                    path, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, local = fs.FileSystem.from_uri(path)
                    stream = system.open_output_stream(local, compression=None)
                record_id = _ID + str(id_) if id_.is_valid else f"urn:uuid:{uuid.uuid4()}"
                target = f"{_ID}{refers}" if refers.is_valid else None
                record = warc_record(record_id, url.as_py() or record_id, html.as_py().encode(), target, date)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                stream.write(member)
                records, size = records + 1, size + len(member)
        if stream:
            yield done()

    linked.mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return archive_files(pages.sparkSession, folder)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives written to a folder."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


class _Broken(ValueError):
    """A check failed; the message names it."""


def _read_at(source, at: int, size: int) -> bytes:
    source.seek(at)
    return source.read(size)


def _member(source, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at an offset, and where it ends."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        data = _read_at(source, at, _STEP)
        if not data:
            raise _Broken("member cut short")
        try:
            parts.append(unpack.decompress(data))
        except zlib.error as error:
            raise _Broken("bad gzip member") from error
        at += len(data)
    return b"".join(parts), at - len(unpack.unused_data)


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in data.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _checked_digest(label: str, data: bytes | None, what: str) -> str:
    """The digest that a header states, in hex, after comparing it with the data if there are any.

    Headers name the algorithm and write the digest in hex or base32. A digest of an unknown
    algorithm is returned as it stands, unchecked.
    """
    name, _, value = label.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in _DIGESTS:
        return value
    if len(value) == 2 * hashlib.new(name).digest_size:
        stated = value.lower()
    else:
        try:
            stated = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
        except ValueError as error:
            raise _Broken("bad header value") from error
    if data is not None and hashlib.new(name, data).hexdigest() != stated:
        raise _Broken(f"{what} digest differs")
    return stated


def _parse(head: bytes, block: bytes) -> dict:
    """A record's fields, after checking the digests that it carries."""
    fields = _headers(head)
    if "warc-block-digest" in fields:
        _checked_digest(fields["warc-block-digest"], block, "block")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind = fields.get("warc-type", "")
    label = fields.get("warc-payload-digest") or sha1_label(payload)
    digest = _checked_digest(label, None if kind == "revisit" else payload, "payload")
    try:
        size = int(_headers(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
    except ValueError as error:
        raise _Broken("bad header value") from error
    uris = {name: fields[name].strip("<>") if name in fields else None for name in ("warc-record-id", "warc-refers-to")}
    return {
        "record_id": uris["warc-record-id"], "target_uri": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": uris["warc-refers-to"], "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def _record(source, at: int) -> tuple[dict, int]:
    """The record that starts at an offset, compressed or plain, and where it ends."""
    start = _read_at(source, at, 5)
    if start[:2] == b"\x1f\x8b":
        data, end = _member(source, at)
        head, found, rest = data.partition(b"\r\n\r\n")
    elif start == b"WARC/":
        data, found, size = b"", b"", _STEP
        while not found and len(data) < size:
            data, size = _read_at(source, at, size), size * 2
            head, found, rest = data.partition(b"\r\n\r\n")
            if len(data) < size // 2:
                break
        end = None
    else:
        raise _Broken("no record starts here")
    length = _headers(head).get("content-length", "")
    if not head.startswith(b"WARC/") or not found or not length.isdecimal():
        raise _Broken("bad record header")
    if end is None:
        begin = at + len(head) + 4
        rest, end = _read_at(source, begin, int(length) + 4), begin + int(length) + 4
    if len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise _Broken("record length differs")
    return _parse(head, rest[:-4]), end


def salvage(source) -> Iterator[dict]:
    """Every sound record of a seekable stream, and a gap entry for each run of bytes between.

    The search after a failed check tries each gzip member start and each version line, and
    goes on only where a whole record passes all checks.
    """
    source.seek(0, 2)
    size, at = source.tell(), 0
    while at < size:
        begin, reason, entry = at, None, None
        while at < size and entry is None:
            try:
                entry, end = _record(source, at)
            except _Broken as error:
                reason = reason or str(error)
                at = _next_start(source, at + 1, size)
        if at > begin:
            yield {"kind": "gap", "offset": begin, "length": at - begin, "reason": reason}
        if entry:
            yield {"kind": "record", "offset": at, "length": end - at, **entry}
            at = end


def _next_start(source, at: int, size: int) -> int:
    while at < size:
        data = _read_at(source, at, _STEP)
        found = re.search(rb"\x1f\x8b\x08|WARC/\d", data)
        if found:
            return at + found.start()
        at += max(1, len(data) - 5) if at + len(data) < size else len(data)
    return size


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Entries of the archives named in column `path`: records, and gaps with their reason.

    Each archive is read by one task, record by record. An empty file has no entries.
    """
    names = [field.split(" ")[0] for field in ENTRY_SCHEMA.split(", ")]
    types = [pa.binary() if n == "payload" else pa.int64() if n in ("offset", "length", "payload_bytes") else pa.string() for n in names]

    def table(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(local) as source:
                    for entry in salvage(source):
                        size += len(entry.get("payload", b""))
                        rows.append(entry | {"path": path} | ({} if with_payload else {"payload": None}))
                        if len(rows) >= 2000 or with_payload and size > 1 << 25:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, ENTRY_SCHEMA)


def page_records(entries: DataFrame) -> DataFrame:
    """The page ids, sizes, digests and references of the records that `write_archives` wrote."""
    number = lambda c: F.when(F.col(c).startswith(_ID), F.substring(c, len(_ID) + 1, 30).cast("bigint"))
    return entries.where("kind = 'record'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
