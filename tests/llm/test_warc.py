"""Round trip of pages through archives, and recovery of damaged ones (damage made up for the test)."""

import hashlib
import io
import zlib

import pytest

from tillsight.llm.warc import archived_pages, read_archives, record, salvage, write_archives

LONG = "<p>é</p>" * 20
PAGES = [(5, "http://a", LONG), (3, None, LONG), (9, "http://b\r\nX: y", LONG), (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short"), (None, "u", LONG), (1, "u", "WARC/1.1\r\n" * 40)]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = {r.page_id: r for r in archived_pages(read_archives(write_archives(pages))).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        revisit = html == LONG and page_id not in (3, None)
        assert tuple(found[page_id]) == (page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None)
    assert archived_pages(read_archives(write_archives(pages.limit(0)))).count() == 0


def archive():
    bodies = [f"page {k} ".encode() * (k * 40) for k in range(6)]
    return bodies, [record("response", f"urn:page:{k}", "u", None, hashlib.sha256(b).hexdigest(), b) for k, b in enumerate(bodies)]


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("step", [50, 1 << 20])
def test_later_records_survive_damage(monkeypatch, plain, step):
    monkeypatch.setattr("tillsight.llm.warc.STEP", step)
    bodies, members = archive()
    if plain:
        members = [zlib.decompress(m, 31) for m in members]
    hit = bytearray(members[2])
    hit[len(hit) // 2] ^= 0xFF
    data = b"junk" + members[0] + members[1] + bytes(hit) + members[3] + members[4] + members[5][:-9]
    rows = list(salvage(io.BytesIO(data)))
    assert [r["payload"] for r in rows if "payload" in r] == [bodies[k] for k in (0, 1, 3, 4)]
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    after = 4 + len(members[0]) + len(members[1])
    assert gaps == [(0, 4), (after, len(hit)), (len(data) - len(members[5]) + 9, len(members[5]) - 9)]
    assert sum(r["length"] for r in rows) == len(data)
