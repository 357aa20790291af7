"""Web archives (WARC) with one zstandard frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary of all its
records.  Each record is a frame of its own, so that a reader needs memory for
one record at a time.  Tasks write archives straight to a shared folder, and an
index table lists those of the attempts that succeeded: what a lost executor
left behind is never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.components import sent_if_small, stored
from mentionlens.llm.words import slices

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
FRAME_MAGIC = bytes.fromhex("28b52ffd")
#: The dictionary is made from the beginnings of so many payloads.
SAMPLE_PAYLOADS, SAMPLE_CHARACTERS = 1000, 8192
DICTIONARY_BYTES = 64 << 10
#: A new archive is begun beyond so many bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
#: Shorter payloads are written every time.
REVISIT_BYTES = 100
#: A payload that one in so many records has is common; there can be no more common ones than that.
COMMON_SHARE = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"
NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, problem string")


def revisited(payloads: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the records whose payload a smaller id has too.

    ``payloads`` holds (page_id, digest).  Common payloads are looked up in a
    list that is sent to all tasks; the others are spread well enough to be
    joined by shuffling.
    """
    groups = stored(payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")), "payloads")
    total = groups.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(groups.where(F.col("n") * COMMON_SHARE > total))
    rare = groups.where((F.col("n") * COMMON_SHARE <= total) & (F.col("n") > 1))
    found = (payloads.join(common, "digest")
             .unionByName(payloads.join(common, "digest", "left_anti").join(rare, "digest")))
    return found.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for the payloads; empty if there are too few to learn from."""
    share = min(1.0, 1.2 * SAMPLE_PAYLOADS / max(pages.count(), 1))
    sample = (pages.sample(share, seed=1).where("length(html) > 0").select(F.substring("html", 1, SAMPLE_CHARACTERS))
              .limit(SAMPLE_PAYLOADS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in sample], k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a response, or as a revisit of the one that has its payload."""
    def name(i: int | None) -> str:
        return f"<{URN}{'' if i is None else i}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (page_id, url, html) rows as archives into ``folder``; returns their index (path, n_records).

    Null pages are empty, and null addresses stay null.  Blanks and control
    characters in an address are written percent-encoded.  Rows that repeat an
    id are written each by itself.  A payload of 100 bytes or more is written
    once, with the smallest id that has it.  ``date`` is the time of the crawl.
    """
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    date = date or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    shared = train_dictionary(pages)
    digests = pages.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest")).where(f"octet_length(html) >= {REVISIT_BYTES}")
    again = sent_if_small(revisited(digests))
    rows = (pages.withColumn("digest", F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256)))
            .join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        records = (record(page_id, url, (html or "").encode(), digest.hex(), refers_to, date) for batch in batches
                   for part in slices(batch, "html") for page_id, url, html, digest, refers_to
                   in zip(*(c.to_pylist() for c in part.columns), strict=True))
        following = next(records, None)
        while following is not None:
            path, n = f"pages-{uuid.uuid4().hex}.warc.zst", 0
            with files.open_output_stream(f"{root}/{path}") as out:
                if shared:
                    out.write(DICTIONARY_MAGIC + len(shared).to_bytes(4, "little") + shared)
                while following is not None and out.tell() < archive_bytes:
                    out.write(pack.compress(following))
                    following, n = next(records, None), n + 1
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([n])], names=["path", "n_records"])

    return stored(rows.mapInArrow(written, "path string, n_records long"), "archive-index")


def frames(stream) -> Iterator[tuple[bytes, str | None]]:
    """(content, problem) of each frame of an archive; the dictionary is applied, not returned.

    After a damaged frame reading goes on at the next one.
    """
    unpack, data = zstandard.ZstdDecompressor(), stream.read(READ_BYTES)
    while data:
        while len(data) < 8 and (more := stream.read(READ_BYTES)):
            data += more
        if data[1:4] == DICTIONARY_MAGIC[1:] and data[0] >> 4 == 5:  # skippable
            end = 8 + int.from_bytes(data[4:8], "little")
            while len(data) < end and (more := stream.read(READ_BYTES)):
                data += more
            if data[:4] == DICTIONARY_MAGIC:
                shared = data[8:end]
                if shared[:4] == FRAME_MAGIC:
                    shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
            data = data[end:] or stream.read(READ_BYTES)
            continue
        frame, parts, at = unpack.decompressobj(), [], 4
        try:
            while data:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data, at = stream.read(READ_BYTES), 0
            yield (b"".join(parts), None) if frame.eof else (b"", "cut off")
            data = frame.unused_data or stream.read(READ_BYTES)
        except zstandard.ZstdError:
            yield b"", "damaged frame"
            while data and (found := data.find(FRAME_MAGIC, at)) < 0:
                more = stream.read(READ_BYTES)
                data, at = data[-3:] + more if more else b"", 0
            data = data[found:] if data else data


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(content: bytes) -> dict:
    """The fields of one record; ``problem`` names the first check that it fails."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _headers(lines)
    row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    missing = [name for name in NEEDED if name.lower() not in fields]
    if not version.startswith(b"WARC/1."):
        return row | {"problem": "no WARC record"}
    if missing:
        return row | {"problem": f"no {missing[0]}"}
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "wrong Content-Length"}
    payload, size, digest = rest[:-4], None, fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http.split(b"\r\n")[1:]).get("content-length")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(size) if size else None, "payload_digest": digest}
    if size is not None and size != str(len(payload)):
        return row | {"problem": "wrong payload length"}
    found = sha256(payload).hexdigest()
    if "sha256:" in fields.get("warc-payload-digest", "") and found != digest:
        return row | {"problem": "wrong payload digest"}
    return row | {"payload_bytes": len(payload), "payload_digest": found, "payload": payload}


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, with their payloads if wanted.

    A revisit has the length and digest of the payload it refers to, but not the
    payload.  A record that fails a check stays, with the check in ``problem``.
    """
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (field.split() for field in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            files, name = FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(name) as stream:
                for content, problem in frames(stream):
                    rows.append({"problem": problem} if problem else parsed(content))
                    size += len(content) if payloads else 1000
                    if not payloads:
                        rows[-1]["payload"] = None
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("path").repartition(n).mapInArrow(read, RECORD)


def page_number(name: str) -> Column:
    """The page id in a record's name."""
    return F.regexp_extract(name, f"{URN}(-?[0-9]+)>", 1).try_cast("long")
