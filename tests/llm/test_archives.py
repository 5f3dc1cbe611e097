"""ARC archives of both versions, made up for the tests, rewritten as WARC and read back."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from featureline.llm.archives import convert_arcs, read_warcs, warc_date

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Place: %d\r\n\r\n"
LONG = b"\xff\x00 WARC/1.1\r\n\r\nWARC/1.1\r\n\r\n" + b"z" * 1500
HEADS = {1: b"1 0 A\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 A\nURL ... Archive-length\n"}


def arc(version: int, documents: list[tuple[str, str, bytes]]) -> bytes:
    more = "" if version == 1 else "200 - - 0 a.arc "
    parts = [("filedesc://a.arc", "20200101000000", "text/plain", HEADS[version]),
             *[(url, date, "text/html", block) for url, date, block in documents]]
    return b"".join(f"{url} 192.0.2.1 {date} {kind} {more}{len(block)}\n".encode() + block + b"\n" for url, date, kind, block in parts)


def test_captures_come_back_with_equal_payloads_stored_once(spark, tmp_path):
    folder = tmp_path / "arcs"
    folder.mkdir()
    first = arc(1, [("http://a.example/x y", "20200102030405", PAGE % 1 + LONG), ("http://a.example/2", "2020", PAGE % 2 + b"short"),
                    ("dns:a.example", "20200101000000", b"192.0.2.7")])
    second = arc(2, [("http://a.example/3", "20210102030405", PAGE % 3 + LONG), ("http://a.example/4", "20200101000000", PAGE % 4 + b"short"),
                     ("http://a.example/5", "20190101000000", PAGE % 5 + LONG), ("http://a.example/6", "20190101000000", PAGE % 6)])
    (folder / "one.arc").write_bytes(first)
    (folder / "two.arc.gz").write_bytes(gzip.compress(second[:200]) + gzip.compress(second[200:]))
    out = convert_arcs(spark, str(folder), str(tmp_path / "warcs"))
    records = [r.asDict() for r in read_warcs(spark, out).collect()]
    assert len({r["record_id"] for r in records}) == len(records) == 9 and all(r["intact"] for r in records)
    assert sorted(r["type"] for r in records) == ["resource", *["response"] * 4, "revisit", "revisit", "warcinfo", "warcinfo"]
    pages = {int(r["http_headers"]["x-place"]): r for r in records if r["http_headers"]}
    for place, payload in {1: LONG, 2: b"short", 3: LONG, 4: b"short", 5: LONG, 6: b""}.items():
        own = pages[place]
        revisit = place in (1, 5)  # the latest capture, number 3, holds their payload
        assert (own["payload_bytes"], own["payload_sha1"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert own["type"] == ("revisit" if revisit else "response") and own["payload"] == (None if revisit else payload)
        assert own["refers_to"] == (pages[3]["record_id"] if revisit else None)
    assert pages[1]["url"] == "http://a.example/x y" and pages[2]["date"] == "2020-01-01T00:00:00Z"
    assert next(r["payload"] for r in records if r["type"] == "resource") == b"192.0.2.7"


def test_broken_archives_name_the_place(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, [("http://a.example/", "20200101000000", PAGE % 1)])[:-20])
    with pytest.raises(Exception, match="at byte"):
        convert_arcs(spark, str(tmp_path / "a.arc"), str(tmp_path / "out"))


def test_short_dates_are_completed():
    assert warc_date("202103") == "2021-03-01T00:00:00Z"
