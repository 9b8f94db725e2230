"""Archives: exact round trip, revisits and damaged files."""

import base64
import collections
import hashlib
import os
import shutil

import pytest
import zstandard

from flowscope.llm.archives import archived_pages, parse_record, read_archives, write_archives


def test_round_trip_with_revisits(spark, scratch):
    same = "<p>é same</p>" * 100
    rows = [(1, "http://a/1", same), (2, "http://a/ 2\n", same), (7, None, same), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), *[(10 + i, f"http://b/{i}", f"<html>{i} " * 400) for i in range(60)]]
    pages = spark.createDataFrame(rows + [(None, "u", "lost")], "page_id long, url string, html string")
    archives = write_archives(pages.repartition(3), f"{scratch}/warc").collect()
    assert sum(r.records for r in archives) == len(rows)
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(data), hashlib.sha1(data).hexdigest(), None)
        refers = 7 if page in (1, 2) else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else data)
    assert got[2].url == "http://a/%202%0A"


def test_damaged_archive_is_reported(spark, scratch):
    """The archive is deliberately cut off for this test."""
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(9)], "page_id long, url string, html string")
    name = write_archives(pages.coalesce(1), f"{scratch}/warc").first().archive
    with open(name, "rb") as f:
        content = f.read()
    with open(name, "wb") as f:
        f.write(content[:-10])
    rows = read_archives(spark, f"{scratch}/warc").collect()
    assert len(rows) == 9 and sum(r.problem is not None for r in rows) == 1


def test_archives_of_lost_tasks_are_not_read(spark, scratch):
    """A task that failed or ran twice leaves archives whose pages others hold too."""
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(40)], "page_id long, url string, html string")
    archives = write_archives(pages.repartition(4), f"{scratch}/lost").collect()
    for r in archives[:2]:
        shutil.copy(r.archive, r.archive.replace(".warc", "9.warc"))
    rows = read_archives(spark, f"{scratch}/lost").collect()
    assert sorted(r.page_id for r in rows) == list(range(40))


def foreign_record(kind, block, *more, version="WARC/1.0"):
    """A record made up for these tests in the way that web crawlers write them."""
    head = [version, f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:11111111-2222-3333-4444-555555555555>",
            *more, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def base32(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(spark, scratch, packed):
    body = b"<p>hello</p>" * 9
    http = b"HTTP/1.1 200 OK\r\nX-Folded: a\r\n b\r\nContent-Length: 108\r\n\r\n" + body
    kind = "Content-Type: application/http; msgtype=response"
    records = [
        foreign_record("warcinfo", b"software: test\r\n", "Content-Type: application/warc-fields"),
        foreign_record("response", http, kind, f"WARC-Payload-Digest: {base32(body)}", f"WARC-Block-Digest: {base32(http)}"),
        foreign_record("revisit", http[:-len(body)], kind, f"WARC-Payload-Digest: {base32(body)}",
                       "WARC-Refers-To: <urn:uuid:0>", version="WARC/1.1"),
        foreign_record("response", http, kind, f"WARC-Payload-Digest: {base32(b'other')}"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n0\r\n\r\n", kind)]
    samples = [b"<html>%d %d</html>" % (i, i * i) * 20 for i in range(300)]
    trained = zstandard.train_dictionary(4096, samples)
    front = trained.as_bytes()
    front = zstandard.compress(front) if packed else front
    packer = zstandard.ZstdCompressor(dict_data=trained)
    folder = f"{scratch}/other writers {packed}"
    os.makedirs(folder)
    with open(f"{folder}/a b+1%.warc.zst", "wb") as f:
        f.write((0x184D2A5D).to_bytes(4, "little") + len(front).to_bytes(4, "little") + front)
        f.writelines(packer.compress(r) for r in records)
    rows = read_archives(spark, folder).collect()
    digest = hashlib.sha1(body).hexdigest()
    assert [(r.record_type, r.payload_bytes) for r in rows] == [
        ("warcinfo", 16), ("response", 108), ("revisit", 108), (None, None), ("response", 5)]
    assert rows[1].payload == body and rows[1].payload_digest == rows[2].payload_digest == digest
    assert rows[2].refers_to_id == "<urn:uuid:0>" and rows[2].refers_to is None
    assert "payload doesn't match" in rows[3].problem


@pytest.mark.parametrize("record", [b"", b"WARC/0.9\r\n\r\n", b"WARC/1.0\r\nno colon\r\n\r\n", b"WARC/1.0\r\nA: b\r\n\r\n",
                                    foreign_record("resource", b"x")[:-1], foreign_record("resource", b"\xff") + b"x"])
def test_malformed_records_are_refused(record):
    """The records are deliberately malformed for this test."""
    with pytest.raises(ValueError):
        parse_record(record)


def test_stored_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/pages.parquet").collect()
    holders, contents = collections.defaultdict(list), {}
    for r in rows:
        contents[r.page_id] = (r.html or "").encode()
        holders[contents[r.page_id]].append(r.page_id)
    want = set()
    for page, data in contents.items():
        last = max(holders[data])
        revisit = len(data) >= 1000 and page != last
        want.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                  last if revisit else None, None))
    got = archived_pages(spark, folder).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
