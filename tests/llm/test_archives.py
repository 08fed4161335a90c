"""WARC archives: what is written is read back, copies refer to one page, records can be read alone."""

import datetime as dt
import hashlib
import random

import pytest
import zstandard

from campuslens.llm import archives

SCHEMA = "page_id long, url string, html string, digest string, n int, payload int"


@pytest.fixture(scope="module")
def pages():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh é", k=6)) for _ in range(200)]
    html = ["<html><body>" + " ".join(pick.choices(words, k=400)) + "</body></html>" for _ in range(40)]
    html += [html[3], html[3], "short", "short", None, "", "\r\n\r\n", "é" * 300_000]
    return [(i, f"http://example.com/{i}\r\nX: 1" if i % 7 else None, h, "d", 1, 2) for i, h in enumerate(html)]


def test_round_trip(spark, tmp_path, pages):
    written = archives.write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path), dt.datetime(2025, 1, 2))
    rows = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        copy = page_id in (3, 40)
        row = rows[page_id]
        assert (row.record_type, row.refers_to) == (("revisit", 41) if copy else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload is None if copy else bytes(row.payload) == payload
        assert "\n" not in row.url


def test_each_record_is_a_frame_that_needs_the_leading_dictionary(spark, tmp_path, pages):
    written = archives.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), f"file:{tmp_path}")
    row = archives.read_archives(written, payloads=False).where("page_id = 5").first()
    with open(row.archive.removeprefix("file:"), "rb") as file:
        data = file.read()
    assert int.from_bytes(data[:4], "little") == archives.DICTIONARY_MAGIC
    size = int.from_bytes(data[4:8], "little")
    shared = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
    assert archives.parse_record(reader.decompress(data[row.offset :]))["page_id"] == 5
    with pytest.raises(zstandard.ZstdError):
        zstandard.ZstdDecompressor().decompressobj().decompress(data[row.offset :])


def test_large_archives_are_cut(spark, tmp_path, pages):
    small = archives.Options(archive=5_000, sample=3_000)
    written = archives.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), str(tmp_path), options=small)
    assert written.count() > 3
    assert archives.read_archives(written).count() == len(pages)


def test_damage_is_noticed():
    page = {"page_id": 1, "url": "u", "payload": b"text", "first_id": None, "first_url": None}
    record = archives.warc_record(page, "2025-01-02T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(record.replace(b"text\r\n", b"test\r\n"))


def test_null_and_repeated_ids_and_empty_table(spark, tmp_path):
    html = "x" * 2000
    rows = [(None, None, html), (4, "a", html), (4, "a", html), (2, "b", html), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archives.read_archives(archives.write_archives(table, str(tmp_path))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0),
        (0, "revisit", 4),
        (2, "revisit", 4),
        (4, "response", 0),
        (4, "response", 0),
    ]
    assert archives.read_archives(archives.write_archives(table.limit(0), str(tmp_path))).collect() == []
