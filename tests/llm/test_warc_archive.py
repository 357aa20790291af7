"""Web archives: exact round trips, and archives that are damaged or made elsewhere."""

import random
from hashlib import sha256
from io import BytesIO

import pytest
import zstandard

from mentionlens.llm.warc_archive import (DICTIONARY_MAGIC, frames, page_number, parsed, read_archives, record,
                                          write_archives)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    bodies = [f"<html><body>{' '.join(rng.choice(['été', 'news', 'page', '<p>']) for _ in range(n))}</body></html>"
              for n in range(1, 400, 9)]
    rows = [(i, f"https://example.org/{i}", rng.choice(bodies)) for i in rng.sample(range(-50, 5000), 600)]
    return rows + [(9001, None, None), (9002, "", ""), (9003, "http://x/a b\r\nc", "<p>short</p>"), (9004, "u", "<p>short</p>"),
                   (9005, "u", "x" * 3_000_000), (9006, "u", "x" * 3_000_000), (9007, "u", "\r\n\r\n" * 30)]


def test_pages_come_back(spark, pages, tmp_path):
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = write_archives(table, f"file://{tmp_path}/archives", archive_bytes=20_000)
    assert index.count() > 8 and index.agg({"n_records": "sum"}).first()[0] == len(pages)
    found = read_archives(index).withColumn("page_id", page_number("record_id")).withColumn("first", page_number("refers_to"))
    found = {r.page_id: r for r in found.collect()}
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        row, payload = found[page_id], (html or "").encode()
        again = len(payload) >= 100 and first[html] != page_id
        assert row.problem is None and row.record_type == ("revisit" if again else "response")
        assert row.first == (first[html] if again else None)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (None if row.payload is None else bytes(row.payload)) == (None if again else payload)
        assert row.target_uri == ("http://x/a%20b%0D%0Ac" if page_id == 9003 else url)


def test_no_pages(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert index.collect() == [] and read_archives(index).collect() == []


def one(i):
    payload = f"payload {i}".encode() * 40
    return record(i, "u", payload, sha256(payload).hexdigest(), None, "2024-01-01T00:00:00Z")


def test_other_skippable_frames_and_packed_dictionaries():
    shared = one(1) * 3
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared))
    packed = zstandard.ZstdCompressor().compress(shared)
    data = (DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed + pack.compress(one(2))
            + bytes.fromhex("502a4d18") + (3).to_bytes(4, "little") + b"abc" + pack.compress(one(3)))
    assert list(frames(BytesIO(data))) == [(one(2), None), (one(3), None)]


def test_damage_costs_one_record():
    pack = zstandard.ZstdCompressor(write_checksum=True)
    good = [pack.compress(one(i)) for i in range(4)]
    bad = good[1][:-3] + b"\0\0\0"
    assert list(frames(BytesIO(good[0] + bad + good[2] + good[3][:-5]))) == [
        (one(0), None), (b"", "damaged frame"), (one(2), None), (b"", "cut off")]


@pytest.mark.parametrize(("old", "new", "problem"), [
    (b"WARC/1.1", b"HTTP/1.1", "no WARC record"), (b"WARC-Date", b"X-Date", "no WARC-Date"),
    (b"payload 7payload", b"payload", "wrong Content-Length"), (b"payload 7", b"payload 8", "wrong payload digest"),
    (b"charset=utf-8\r\nContent-Length: 3", b"charset=utf-8\r\nContent-Length: 4", "wrong payload length")])
def test_checks(old, new, problem):
    assert parsed(one(7)).get("problem") is None
    assert parsed(one(7).replace(old, new, 1))["problem"] == problem
