"""Round trips through web archives, and recovery behind damage that the tests do to them on purpose."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from lapsewise.llm import warc
from lapsewise.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string, full_id string"
BIG = "<p>é 語\r\n\r\nWARC/1.1\r\n</p>" * 60
PAGES = [
    (1, "http://a.example/x y?q=1%20é", BIG), (2, None, BIG), (3, "http://b.example/\r\nX: 1", BIG), (4, "u", "short"), (5, "u", "short"),
    (6, "", None), (7, "u", ""), (None, "u", BIG + "!"), (8, "u", BIG + "!"), (9, "u", "x" * 17_000_000), (3, "http://b.example/", BIG),
]


@pytest.fixture(scope="module")
def archive(spark):
    path = scratch_path(spark, "archive")
    pages = spark.createDataFrame([(*p, "clash", "clash") for p in PAGES], SCHEMA)
    warc.write_archives(pages, path, records_per_file=3, date="2024-01-02T03:04:05Z")
    return path


def test_round_trip(spark, archive):
    found = warc.read_archives(spark, archive)
    assert found.filter("problem IS NOT NULL").count() == 0
    got = found.select(warc.page_id("record_id").cast("long"), "payload_bytes", "payload_digest", "record_type", warc.page_id("refers_to").cast("long"), "payload")
    wanted = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        full = max(p for p, _, h in PAGES if h == html and p is not None)
        revisit = len(body) >= 1000 and page_id != full
        wanted.append((page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", full if revisit else None, None if revisit else body))
    plain = lambda rows: sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows), key=str)
    assert plain(got.collect()) == plain(wanted)
    assert warc.read_archives(spark, archive, payloads=False).filter("payload IS NOT NULL").count() == 0


def test_files_are_plain_gzip_with_a_member_for_each_record(archive):
    folder = archive.removeprefix("file:")
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]
    content = b"".join(gzip.open(f).read() for f in files)
    assert content.count(b"WARC-Record-ID") == len(PAGES)


def test_no_pages(spark):
    path = scratch_path(spark, "archive")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archives(spark, path).count() == 0


RECORDS = [warc.record(str(i), f"http://e.example/{i}", f"<p>{i}</p>".encode() * 50, None, "2024-01-02T03:04:05Z") for i in range(6)]


def ids(found) -> list[str]:
    return [f.fields["warc-record-id"][len("<urn:page:") : -1] for f in found if not f.problem]


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress], ids=["plain", "gzip"])
@pytest.mark.parametrize("damage", ["flipped byte", "cut", "inserted", "start lost"])
def test_later_records_are_recovered(pack, damage):
    parts = [pack(r) for r in RECORDS]
    hurt = parts[2]
    parts[2] = {
        "flipped byte": hurt[:-30] + bytes([hurt[-30] ^ 1]) + hurt[-29:],
        "cut": hurt[: len(hurt) // 2],
        "inserted": hurt[:-30] + b"\x1f\x8b\x08WARC/1" + hurt[-30:],
        "start lost": hurt[3:],
    }[damage]
    data = b"".join(parts)
    found = list(warc.salvage(data))
    assert ids(found) == ["0", "1", "3", "4", "5"]
    start = len(parts[0] + parts[1])
    assert [(f.start, f.end) for f in found if f.problem] == [(start, start + len(parts[2]))]
    # Records and gaps follow each other without a byte between them.
    assert [f.end for f in found] == [*[f.start for f in found[1:]], len(data)]


def test_damage_at_the_end_and_foreign_bytes():
    data = b"junk" + RECORDS[0] + gzip.compress(RECORDS[1] + RECORDS[2]) + RECORDS[3][:-1]
    found = list(warc.salvage(data))
    assert ids(found) == ["0", "1", "2"]
    assert [bool(f.problem) for f in found] == [True, False, False, False, True]
    assert list(warc.salvage(b"")) == []


def test_gaps_are_listed_with_their_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(RECORDS[0] + b"lost bytes" + RECORDS[1])
    found = {r["start"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    gap = found[len(RECORDS[0])]
    assert (gap["end"] - gap["start"], gap["record_type"], gap["file"].endswith("a.warc")) == (10, None, True)
    assert sum(r["record_type"] == "response" for r in found.values()) == 2
