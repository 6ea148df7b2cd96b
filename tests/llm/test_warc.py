"""Archives give back what was written."""

from __future__ import annotations

import base64
import hashlib

from vitrine.llm.warc import build_record, parse_record, payload_digest, read_archives, write_archives


def made_up_pages():
    rows = [(i, f"https://a.example/{i}", f"<html><p>text {i % 40} " + "Éa b " * (i % 7) + "</p></html>") for i in range(1, 300)]
    rows += [(400, None, None), (401, "", ""), (402, "x\r\nWARC-Type: no", "\r\n\r\nWARC/1.1\r\n\x00"), (0, "u", "long " * 50_000)]
    return rows


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").repartition(3)
    folder = str(tmp_path / "warc")
    archives = write_archives(df, folder, archive_bytes=4000, revisit_from=5)
    assert sum(r.records for r in archives.collect()) == len(rows)
    got = {r.page_id: r for r in read_archives(archives, folder).collect()}
    first: dict[bytes, int] = {}
    for page, url, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        keeper = first.setdefault(payload, page) if len(payload) >= 5 else page
        r = got[page]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == page else ("revisit", keeper))
        assert r.payload == (payload if keeper == page else None)
        assert r.url == (url if page != 402 else "x%0D%0AWARC-Type: no")


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives = write_archives(none, str(tmp_path / "none"))
    assert archives.collect() == [] and read_archives(archives, str(tmp_path / "none")).collect() == []


def test_repeated_ids_keep_every_payload(spark, tmp_path):
    rows = [(1, "u", "same page"), (2, "u", "same page"), (2, "u", "another page"), (3, "u", "another page"), (3, "u", "third")]
    folder = f"file://{tmp_path}/with space"
    got = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in got if r.payload) == [
        (1, "response", None, "same page"), (2, "response", None, "another page"), (3, "response", None, "third")]
    assert sorted((r.page_id, r.refers_to) for r in got if not r.payload) == [(2, 1), (3, 2)]


def test_records_carry_their_date():
    fields, body = parse_record(build_record(5, None, b"x", payload_digest(b"x"), None, "2026-06-01T00:00:00Z"))
    assert fields["WARC-Date"] == "2026-06-01T00:00:00Z" and body == b"x"
