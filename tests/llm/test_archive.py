"""Exact round-trip tests for WARC files and the content-addressed archive. Records and corruption are synthetic."""

import gzip
import hashlib
import zlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from loadloom.llm.archive import ContentArchive
from loadloom.llm.warc import pages_to_records, read_warc, warc_field, write_warc
from tests.llm.making import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nX-Latin: \xe9\r\nWARC-Type: none\r\n\r\n"


def record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(payload: bytes, digest_input: bytes | None = None) -> bytes:
    digest = b32encode(hashlib.sha1(digest_input or payload).digest()).decode()
    return record(
        "response",
        HTTP_HEADERS + payload,
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{digest}",
    )


def test_pages_round_trip_and_duplicates_become_revisits_of_max_id(
    spark, tmp_path, small_shards
):
    hot_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0" * 99
    pages = [(i, f"http://example.org/{i}", hot_html) for i in range(250)] + [
        (None, None, hot_html),
        (249, "again", hot_html),
    ]
    pages += [
        (300, "", small_html),
        (301, "a b\r\nü", small_html),
        (302, "u", None),
        (303, "u", warc_like_html),
        (304, "u", "y" * 2**24),
    ]
    write_warc(
        pages_to_records(
            with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
        ),
        str(tmp_path / "warc"),
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add(read_warc(spark, str(tmp_path / "warc")))

    field_names = ("Page-ID", "WARC-Type", "Refers-To-Page-ID", "WARC-Target-URI")
    rows = (
        archive.captures()
        .select(*map(warc_field, field_names), F.sha1("payload"), "problem")
        .collect()
    )
    expected = [
        (
            None if page_id is None else str(page_id),
            *(
                ("revisit", "249")
                if html == hot_html and page_id != 249
                else ("response", None)
            ),
            {
                None: "about:blank",
                "": "about:blank",
                "a b\r\nü": "a%20b%0D%0A%C3%BC",
            }.get(url, url),
            hashlib.sha1((html or "").encode()).hexdigest(),
            None,
        )
        for page_id, url, html in pages
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert archive.payloads.read().count() == 5
    for file in (tmp_path / "warc").glob("part-*"):
        member = zlib.decompressobj(wbits=31).decompress(file.read_bytes())
        assert file.name.endswith(".warc.gz") and member.count(b"WARC-Record-ID") == 1
        assert gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n")


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path
):
    content = (
        record("warcinfo", b"software: x")
        + response(b"\xff\0" * 9) * 2
        + record("resource", b"\xff\0" * 9)
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for name in ("a.warc", "b.warc.gz", "b.warc.gz"):
        archive.add(read_warc(spark, str(tmp_path / name)), label=name[0])
    rows = (
        archive.records()
        .withColumn("kind", warc_field("WARC-Type"))
        .orderBy("file", "position")
        .collect()
    )
    assert (
        b"".join(row.header + row.payload + b"\r\n\r\n" for row in rows) == content * 2
    )
    assert [row.kind for row in rows[:4]] == [
        "warcinfo",
        "response",
        "response",
        "resource",
    ]
    assert archive.payloads.read().count() == 2

    archive.payloads.replace(
        archive.payloads.read().withColumn("payload", F.lit(b"rotten"))
    )
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid = response(b"good")
    files = {
        "digest": valid + response(b"forged", b"good"),
        "cut": valid + valid[:-9],
        "junk": valid + b"junk",
    }
    for name, content in (
        files | {"zip": gzip.compress(valid * 99)[:-30], "none": b""}
    ).items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    problems = {(row.file.split("/")[-1], row.position): row.problem for row in rows}
    assert [problems[name, 0] for name in ("digest", "cut", "junk")] == [None] * 3
    assert (
        "digest" in problems["digest", 1]
        and "cut off" in problems["cut", 1]
        and "no record" in problems["junk", 1]
    )
    assert (
        "unreadable"
        in problems[max(location for location in problems if location[0] == "zip")]
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_warc(
        pages_to_records(spark.createDataFrame([], PAGE_SCHEMA)), str(tmp_path / "warc")
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add(read_warc(spark, str(tmp_path / "warc")))
    assert archive.captures().collect() == []
