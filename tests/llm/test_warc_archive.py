"""The archive gives back every record exactly."""

import hashlib

import pytest

from webfunnel.jobs import work_dir
from webfunnel.llm import queries
from webfunnel.llm.warc_archive import read_archive, write_archive


def test_round_trip_and_odd_rows(spark):
    big, small = b"b" * 1000, b"s" * 999
    rows = [(1, "http://a/\r\nX: 1", big), (2, None, big), (3, "u", big), (4, "u", small), (5, "u", small), (6, "u", None), (7, "u", b""), (3, "u", big), (None, "u", big)]
    path = work_dir(spark, "warc-test")
    write_archive(spark.createDataFrame([(*r, 0) for r in rows], "record_id long, url string, payload binary, digest int"), path)
    got = sorted(read_archive(spark, path).collect(), key=lambda r: r.record_id)
    assert [r.record_id for r in got] == [1, 2, 3, 3, 4, 5, 6, 7]
    assert [(r.record_type, r.refers_to) for r in got[:3]] == [("revisit", "3"), ("revisit", "3"), ("response", None)]
    assert {r.record_type for r in got[3:]} == {"response"}
    payloads = {r[0]: r[2] or b"" for r in rows}
    for r in got:
        assert bytes(r.payload) == payloads[r.record_id] and r.stated_digest == "sha1:" + hashlib.sha1(r.payload).hexdigest()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert block[length:] == b"\r\n\r\n"
        assert block[:length].partition(b"\r\n\r\n")[2] == (b"" if r.record_type == "revisit" else payloads[r.record_id])
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_damage_is_noticed(spark):
    path = work_dir(spark, "warc-test")
    write_archive(spark.createDataFrame([(1, "u", b"abc")], "record_id long, url string, payload binary"), path)
    other = spark.createDataFrame([(bytes(b"abd"),)], "payload binary").join(spark.read.parquet(f"{path}/payloads").select("digest"))
    damaged = work_dir(spark, "warc-test")
    other.write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{damaged}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, damaged).select("payload_sha1").collect()


def test_all_pages(spark, sf001):
    got = {r.page_id: r for r in queries.warc_archive_job(spark, sf001).collect()}
    pages = queries.table(spark, sf001, "pages").collect()
    assert len(got) == len(pages)
    for page in pages:
        payload = (page.html or "").encode()
        assert (got[page.page_id].payload_bytes, got[page.page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
