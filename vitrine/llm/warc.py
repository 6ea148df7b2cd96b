"""Web pages as WARC archives with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds the dictionary, followed by one
Zstandard frame per record, so any record can be read by itself.  The dictionary is built
from a bounded sample of the records.  Pages with the same payload are stored once; later
ones are revisit records that name the page they repeat.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .stores import file_store

DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: str) -> str:
    """A header field stays on one line: controls and line ends are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f\x85  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), value)


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record of that date; a revisit carries the payload's digest and length, not the payload."""
    body = payload if refers_to is None else b""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if url is not None:
        fields.append(("WARC-Target-URI", _header_value(url)))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>")]
    fields += [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary from sample records; empty when they are too few to build one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, level: int = 6, dictionary_bytes: int = 64 << 10,
                   sample_records: int = 400, sample_bytes: int = 16 << 10, archive_bytes: int = 64 << 20,
                   revisit_from: int = 0, scratch: Scratch | None = None, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", written_at: datetime | None = None) -> DataFrame:
    """Write (page_id, url, html) as ``.warc.zst`` files in ``folder``; return their names
    and record counts.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest id is a response and the others revisit it; smaller payloads are always
    stored.  A null html is an empty payload; a null url is left out; rows without an id
    are not written.  Rows that repeat an id are all written, each different payload in full.
    ``written_at`` is the date of all records, by default now.  The dictionary comes from at
    most ``sample_records`` records, each cut at ``sample_bytes``.  A task that runs again
    replaces its own files, so a lost executor leaves no half archive.  No pages, no files.
    """
    date = (written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    scratch = scratch or Scratch(pages.sparkSession, "warc")
    rows = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html")).where("page_id is not null"))
    digests = rows.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").alias("size"))
    firsts = (digests.where(F.col("size") >= revisit_from).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("page_id").alias("n"))
              .where("n > 1").select("sha", "first"))
    repeats = scratch.save(digests.where(F.col("size") >= revisit_from).join(firsts, "sha")
                           .where("page_id > first").select("page_id", "sha", "first").distinct(), "repeats")
    # Ids are picked first: a top list of texts would send one list per task to the driver.
    picked = scratch.save(rows.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_records), "sample")
    sample = (rows.join(F.broadcast(picked), "page_id", "left_semi").dropDuplicates(["page_id"])
              .select("page_id", "url", F.substring("html", 1, sample_bytes).alias("html")).collect())
    shared = train_dictionary([build_record(r.page_id, r.url, r.html.encode(), payload_digest(r.html.encode()), None, date)
                               for r in sample], dictionary_bytes)
    frame = struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        press = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        part, out, size, count, done = 0, None, 0, 0, []

        def close():
            out.close()
            name = f"part-{task.partitionId():06d}-{part:04d}.warc.zst"
            store.move(f"{root}/{name}.{task.taskAttemptId()}", f"{root}/{name}")
            done.append((name, count))

        for batch in batches:
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"part-{task.partitionId():06d}-{part:04d}.warc.zst.{task.taskAttemptId()}"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(frame)
                    size, count = len(frame), 0
                payload = html.encode()
                packed = press.compress(build_record(page, url, payload, payload_digest(payload), first, date))
                out.write(packed)
                size, count = size + len(packed), count + 1
                if size >= archive_bytes:
                    close()
                    part, out = part + 1, None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], names=["archive", "records"])

    marked = rows.withColumn("sha", F.sha1("html")).join(repeats, ["page_id", "sha"], "left").select("page_id", "url", "html", "first")
    return scratch.save(marked.mapInArrow(write, "archive string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of one open archive, one frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    shared = stream.read(size)
    options = {"dict_data": zstandard.ZstdCompressionDict(shared)} if shared else {}
    reader = zstandard.ZstdDecompressor(**options)
    frame, rest = reader.decompressobj(), b""
    record: list[bytes] = []
    while True:
        data = rest or stream.read(1 << 20)
        if not data:
            if any(record):
                raise ValueError("the archive ends within a record")
            return
        record.append(frame.decompress(data))
        rest = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield parse_record(b"".join(record))
            frame, record = reader.decompressobj(), []


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named archives: page_id, url, payload, payload_bytes,
    payload_digest, record_type and refers_to.  A revisit's payload is null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

        def page(value):
            return value and int(value.strip("<>").removeprefix(RECORD_ID))

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for head, payload in read_records(stream):
                        whole = head["WARC-Type"] == "response"
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if whole and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} does not have its digest")
                        rows.append((page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), payload if whole else None,
                                     int(head["X-Payload-Length"]), digest, head["WARC-Type"], page(head.get("WARC-Refers-To"))))
                        held += len(payload)
                        if held > 4 << 20 or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    # About one archive a task: their names are too short for Spark to tell how much work they are.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
