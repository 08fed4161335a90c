"""Write web pages as WARC archives compressed record by record with a shared Zstandard dictionary, and read them.

An archive begins with a skippable frame that holds the dictionary, built from the archive's first records.  Each record
is a frame of its own, so one page can be read by its offset.  A page whose payload another page has too becomes a
`revisit` record without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import written
from campuslens.operators.spread import lookup

DICTIONARY_MAGIC = 0x184D2A5D
LEAST_REVISIT = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "archive string, records long, bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, archive string, offset long"
)


@dataclass(frozen=True)
class Options:
    """Sizes in bytes: an archive is closed beyond `archive`; its dictionary is built from the first `sample`."""

    archive: int = 1 << 30
    sample: int = 4 << 20
    dictionary: int = 64 << 10
    level: int = 3


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def _uri(url: str | None, page_id: int | None) -> str:
    """The address without characters that would end a header line; pages without one are named by their record."""
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "") or _record_id(page_id)[1:-1]


def warc_record(page: dict, date: str) -> bytes:
    """One record; `page` has page_id, url, payload, first_id and first_url (of the page it repeats, or null)."""
    payload, page_id, first = page["payload"], page["page_id"], page["first_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"], page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Page-ID": page_id,
    }
    if first is not None:
        head |= {
            "WARC-Profile": IDENTICAL,
            "WARC-Refers-To": _record_id(first),
            "WARC-Refers-To-Target-URI": _uri(page["first_url"], first),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first,
        }
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in head.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def parse_record(data: bytes) -> dict:
    """The page of a record; fails if a payload doesn't have the digest that its header states."""
    head, rest = _headers(data)
    http, payload = _headers(rest[: int(head["Content-Length"])])
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
    kept = head["WARC-Type"] == "response"
    if kept and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {head['WARC-Record-ID']} is damaged")
    page_id, first = head.get("Page-ID"), head.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": head["WARC-Target-URI"],
        "record_type": head["WARC-Type"],
        "refers_to": first and int(first),
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if kept else None,
    }


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Access from tasks to a local, shared or remote folder."""
    scheme, colon, rest = folder.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        folder = f"s3:{rest}"
    elif colon and scheme == "file":
        folder = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(folder)


def trained_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what records share, or none where they are too few or too short to build one."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


class _Archive:
    """One archive file being written."""

    def __init__(self, folder: str, sample: list[bytes], options: Options):
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = f"{folder.rstrip('/')}/{name}"
        self.stream = system.open_output_stream(f"{base}/{name}", compression=None)
        self.records = self.bytes = 0
        shared = trained_dictionary(sample, options.dictionary)
        if shared:
            data = shared.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(options.level, dict_data=shared, write_checksum=True)
        for record in sample:
            self.add(record)

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._put(self.compressor.compress(record))
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self.stream.close()
        return self.path, self.records, self.bytes


def _write(records: Iterator[bytes], folder: str, options: Options) -> Iterator[tuple[str, int, int]]:
    archive, sample, sampled = None, [], 0
    for record in records:
        if archive:
            archive.add(record)
            if archive.bytes >= options.archive:
                yield archive.close()
                archive = None
            continue
        sample.append(record)
        sampled += len(record)
        if sampled >= options.sample:
            archive, sample, sampled = _Archive(folder, sample, options), [], 0
    if sample:
        archive = _Archive(folder, sample, options)
    if archive:
        yield archive.close()


def with_first_copies(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, payload) with `first_id` and `first_url` where a page repeats another's payload.

    Of equal payloads of at least LEAST_REVISIT bytes the page with the largest id is the one that the others refer to.
    """
    keyed = pages.withColumn("digest", F.when(F.length("payload") >= LEAST_REVISIT, F.sha1("payload")))
    copied = (
        keyed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    repeats = F.col("page_id").isNull() | (F.col("page_id") < F.col("first.page_id"))
    return lookup(keyed, written(copied), ["digest"], "n", spread_by="page_id").select(
        *pages.columns,
        F.when(repeats, F.col("first.page_id")).alias("first_id"),
        F.when(repeats, F.col("first.url")).alias("first_url"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: dt.datetime | None = None,
    options: Options = Options(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record for each row of `pages` into archives in `folder`; returns `archive`, `records` and `bytes`.

    The archives returned hold every row once; a task that fails may leave a further file that isn't among them.
    A null page is empty; a null address is replaced by the record's own name; rows with a null id refer to copies
    but are never referred to by id; rows that repeat an id and payload are written alike; an empty table gives no
    archive; a record is held whole in memory; other columns are left out.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(page, stamp) for batch in batches for page in _rows(batch))
        for done in _write(records, folder, options):
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in done], names=["archive", "records", "bytes"])

    return written(with_first_copies(rows).mapInArrow(write, WRITTEN))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(batch.num_rows):
        yield {name: batch[name][at].as_py() for name in batch.schema.names}


def _frames(stream, chunk: int = 1 << 20) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record's frame."""
    data, offset, shared = stream.read(8), 0, None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<II", data)[1]
        shared, data, offset = zstandard.ZstdCompressionDict(stream.read(size)), b"", 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=shared)
    while data := data or stream.read(chunk):
        frame, parts, used = reader.decompressobj(), [], 0
        while True:
            parts.append(frame.decompress(data))
            used += len(data)
            if frame.eof:
                break
            data = stream.read(chunk)
            if not data:
                raise EOFError(f"the record at {offset} is cut short")
        data = frame.unused_data
        yield offset, b"".join(parts)
        offset += used - len(data)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files in the column `archive`, one archive a task: RECORDS, without `payload` if not asked.

    `payload` is null for a revisit, whose size and digest are those of the page it refers to.
    """
    fields = [field for field in RECORDS.split(", ") if payloads or field != "payload binary"]
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, fields)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                yield from _batches(path, schema)

    files = archives.select("archive")
    return files.repartition(max(1, files.count()), "archive").mapInArrow(read, ", ".join(fields))


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batches(path: str, schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The records of one archive, some `most` bytes of payload at a time."""
    system, name = file_system(path)
    rows, size = [], 0
    with system.open_input_stream(name, compression=None) as stream:
        for offset, data in _frames(stream):
            row = parse_record(data) | {"archive": path, "offset": offset}
            rows.append({name: row[name] for name in schema.names})
            size += 200 + ("payload" in schema.names and len(data))
            if size >= most:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
