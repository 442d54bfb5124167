"""Tests for reading ARC files and converting them to WARC. All captures are synthetic."""

import base64
import gzip
import re
import tracemalloc
import zlib
from hashlib import md5, sha1

import pytest
import zstandard
from pyspark.sql.functions import expr

from oddsloom.llm.arc import read_arc
from oddsloom.llm.jobs import warc_files
from oddsloom.llm.record_files import ZSTANDARD, gzip_codec
from oddsloom.llm.warc import arc_to_warc, read_warc
from oddsloom.llm.web_archives import (
    audit_captures,
    convert_archives,
    read_warc_records,
)
from oddsloom.sources.store import get_error_report_table
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

GZIP_CODEC = gzip_codec()
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE_BODY = "<p>grüße</p>\n".encode() * 100


def record(
    url, block, version=1, date="19961104142103", content_type="text/html", length=None
):
    v2_fields = f" 200 {md5(block).hexdigest()} - 0 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version=1, name="some.arc"):
    block = f"{version} 0 Test\nURL ...\n".encode()
    return record(f"filedesc://{name}", block, version, "19960923000000", "text/plain")


def make_archives_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "file_path string, content binary").repartition(3)
    )


def read_reference_records(path):
    """Yield each member's header fields and block, parsed without the library and validated against the WARC format."""
    content = path.read_bytes()
    while content and content != ZSTANDARD.filler:
        decompressor = (
            zlib.decompressobj(31)
            if path.suffix == ".gz"
            else zstandard.ZstdDecompressor().decompressobj()
        )
        header, _, rest = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = rest[:-4]
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(sha1(block).digest()).decode()}"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        yield fields, block
        content = decompressor.unused_data


ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "gzipped whole": lambda records: gzip.compress(b"".join(records)),
    "gzipped by record": GZIP_CODEC.pack,
    "Zstandard": ZSTANDARD.pack,
}


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_declared_length_delimits_blocks_in_both_arc_versions(packing):
    blocks = [
        b"",
        b"\n",
        HTTP_HEADER + PAGE_BODY,
        bytes(range(256)) * 200,
        b"x\n" + record("http://inner.example/", b"trap"),
    ]
    urls = [
        "http://a.example/",
        "http://b.example/with two spaces",
        "dns:c.example",
        "http://d.example/ü",
        "news:1",
    ]
    records = []
    for version in (1, 2, 1):
        records.append(make_filedesc_record(version))
        records += [
            record(url, block, version, content_type="a/b; c=d")
            for url, block in zip(urls, blocks)
        ]
    parsed = list(read_arc(ARCHIVE_ENCODERS[packing](records)))
    assert not any(rec.problem for rec in parsed)
    assert [rec.offset for rec in parsed] == [
        len(b"".join(records[:i])) for i in range(len(records))
    ]
    captures = [rec for rec in parsed if not rec.url.startswith("filedesc:")]
    assert [(rec.url, rec.block) for rec in captures] == list(zip(urls, blocks)) * 3
    metadata = {(rec.ip, rec.date, rec.content_type) for rec in captures}
    assert metadata == {("192.0.2.1", "1996-11-04T14:21:03Z", "a/b; c=d")}


# Each of these records is deliberately corrupted.
@pytest.mark.parametrize(
    ("damaged", "problem", "block"),
    [
        (
            record("http://x.example/", b"one\ntwo", 2, length=3),
            "3 bytes declared, 7 found",
            b"one\ntwo",
        ),
        (
            record("http://x.example/", b"one", 2, length=20),
            "20 bytes declared, 3 found",
            b"one",
        ),
        (
            record("http://x.example/", b"one", 2, length=10**15),
            f"{10**15} bytes declared, 3 found",
            b"one",
        ),
        (
            record("http://x.example/", b"one", 2).replace(b"one", b"owe"),
            "wrong checksum",
            b"owe",
        ),
        (
            record("http://x.example/", b"one", 2, "19961340000000"),
            "impossible date 19961340000000",
            b"one",
        ),
        (record("http://x.example/", b"one", 1), "no version 2 header", b"one"),
    ],
)
def test_corrupt_record_is_reported_without_affecting_others(damaged, problem, block):
    _, corrupt_record, next_record = read_arc(
        make_filedesc_record(2) + damaged + record("http://y.example/", PAGE_BODY, 2)
    )
    assert (
        corrupt_record.problem,
        corrupt_record.block,
        next_record.problem,
        next_record.block,
    ) == (problem, block, None, PAGE_BODY)
    assert ("WARC-Truncated" in arc_to_warc(corrupt_record).fields) == (
        "declared" in problem
    )


def test_reader_recovers_after_corrupt_gzip_member():
    first, second, third = (
        gzip.compress(record(f"http://{name}.example/", PAGE_BODY)) for name in "abc"
    )
    parsed = list(
        read_arc(first + second[:30] + b"\xff" * 9 + second[39:] + third + first[:12])
    )
    assert [(rec.url, rec.block) for rec in parsed[:2]] == [
        ("http://a.example/", PAGE_BODY),
        ("http://c.example/", PAGE_BODY),
    ]
    problems = [rec.problem.partition(" at ")[0] for rec in parsed[2:]]
    assert problems == ["1 bytes outside any record", "broken member", "broken member"]


def test_decompresses_one_record_at_a_time():
    content = GZIP_CODEC.pack([record("http://a.example/", b"x" * 2**18)] * 400)
    tracemalloc.start()
    total_bytes = sum(len(rec.block) for rec in read_arc(content))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 100 * 2**20 and peak_memory < 4 * 2**20


def test_conversion_derives_record_types_dates_and_digests(spark, tmp_path):
    blocks = {
        "http://a.example/a b": HTTP_HEADER + PAGE_BODY,
        "dns:a.example": b"a. 1 IN A 192.0.2.1",
        "ftp://a/f": b"\0\xff",
    }
    records = [
        record(url, block, date="199611041421", content_type="no-type")
        for url, block in blocks.items()
    ]
    (tmp_path / "old.arc").write_bytes(make_filedesc_record() + b"".join(records))
    (tmp_path / "error.arc.gz").write_bytes(b"<html>Not found</html>")
    audit_df = warc_files(spark, str(tmp_path), str(tmp_path / "out"))

    (path,) = (tmp_path / "out" / "warc").glob("*.warc.zst")
    (warcinfo, _), *captures = read_reference_records(path)
    assert (warcinfo["WARC-Type"], warcinfo["WARC-Date"]) == (
        "warcinfo",
        "1996-09-23T00:00:00Z",
    )
    assert [block for _, block in captures] == list(blocks.values())
    assert [fields["WARC-Type"] for fields, _ in captures] == [
        "response",
        "response",
        "resource",
    ]
    assert captures[0][0].items() >= {
        ("WARC-Target-URI", "http://a.example/a%20b"),
        ("WARC-Date", "1996-11-04T14:21:00Z"),
        ("WARC-IP-Address", "192.0.2.1"),
        ("Content-Type", "application/http;msgtype=response"),
        (
            "WARC-Payload-Digest",
            f"sha1:{base64.b32encode(sha1(PAGE_BODY).digest()).decode()}",
        ),
    }
    assert_same_rows(
        audit_df.select("payload_bytes", "problem"),
        [(len(PAGE_BODY), None), (19, None), (2, None)],
    )
    report_df = get_error_report_table(spark, str(tmp_path / "out"), "arc_files").read()
    assert_same_rows(
        report_df.select("offset", "problem"), [(0, "22 bytes outside any record")]
    )


@pytest.mark.parametrize(
    ("precedence", "keeper"), [(None, 1), ("if(endswith(url, '4'), date, NULL)", 4)]
)
def test_deduplicates_payloads_across_files(
    spark, tmp_path, monkeypatch, precedence, keeper
):
    monkeypatch.setattr("oddsloom.runtime.BROADCAST_BYTES", 0 if keeper == 1 else 2**20)
    payloads = {
        "hot": PAGE_BODY,
        "again": PAGE_BODY,
        "limit": b"x" * 1000,
        "small": b"x" * 999,
        "empty": b"",
    }

    def generate_records(day):
        yield make_filedesc_record(1 + day % 2, f"{day}.arc")
        for second, (name, body) in enumerate(
            {**payloads, "own": PAGE_BODY + bytes([day])}.items()
        ):
            yield record(
                f"http://{name}/{day}",
                HTTP_HEADER + body,
                1 + day % 2,
                f"2001010{day}00000{second}",
            )

    archives_df = make_archives_df(
        spark, [(None, GZIP_CODEC.pack(generate_records(day))) for day in (3, 1, 4, 2)]
    )
    assert convert_archives(
        archives_df, str(tmp_path / "warc"), precedence=precedence and expr(precedence)
    ).isEmpty()

    expected = []
    for day in range(1, 5):
        for name, body in {**payloads, "own": PAGE_BODY + bytes([day])}.items():
            url = f"http://{name}/{day}"
            original = f"http://{name.replace('again', 'hot')}/{keeper}"
            is_duplicate = name in ("hot", "again", "limit") and url != original
            type_and_original = (
                ("revisit", original) if is_duplicate else ("response", None)
            )
            expected.append(
                (url, *type_and_original, len(body), sha1(body).hexdigest())
            )
    audit_df = audit_captures(read_warc_records(spark, str(tmp_path / "warc")))
    assert_same_rows(
        audit_df.select(
            "url", "record_type", "original.url", "payload_bytes", "payload_digest"
        ),
        expected,
    )

    stored_records = [
        rec
        for path in (tmp_path / "warc").glob("*.warc.zst")
        for rec in read_reference_records(path)
    ]
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in stored_records}
    assert len(fields_by_id) == len(stored_records) == len(expected) + 4
    for fields, block in stored_records:
        if original := fields_by_id.get(fields.get("WARC-Refers-To")):
            assert (
                block == HTTP_HEADER
                and fields["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
            )
            assert fields["WARC-Refers-To-Date"] == original["WARC-Date"]


def test_handles_nulls_duplicate_rows_and_large_payload(spark, tmp_path):
    large_payload = b"0123456789abcdef" * (2**20 + 1)
    duplicate_row = (
        "twice.arc",
        make_filedesc_record() + record("http://a.example/", HTTP_HEADER + PAGE_BODY),
    )
    large_row = (
        None,
        gzip.compress(record("http://b.example/", HTTP_HEADER + large_payload)),
    )
    rows = [(None, None), ("empty.arc", b""), duplicate_row, duplicate_row, large_row]
    problems_df = convert_archives(
        make_archives_df(spark, rows), str(tmp_path / "warc"), codec=GZIP_CODEC
    )
    assert_same_rows(
        problems_df.select("file_path", "problem"),
        [(None, "no content"), ("empty.arc", "no content")],
    )
    output_paths = list((tmp_path / "warc").glob("*.warc.gz"))
    assert sorted(
        len(list(read_reference_records(path)))
        for path in output_paths
        if path.stat().st_size < 5000
    ) == [2, 2]
    assert (len(output_paths), len({path.read_bytes() for path in output_paths})) == (
        3,
        2,
    )
    audit_df = audit_captures(read_warc_records(spark, str(tmp_path / "warc")))
    expected = [
        ("response", sha1(body).hexdigest(), None)
        for body in (PAGE_BODY, PAGE_BODY, large_payload)
    ]
    assert_same_rows(
        audit_df.select("record_type", "payload_digest", "problem"), expected
    )


def test_read_warc_detects_corrupt_and_truncated_records():
    warc_bytes = arc_to_warc(
        next(read_arc(record("http://a.example/", HTTP_HEADER + PAGE_BODY)))
    ).to_bytes()
    problems = [
        problem
        for _, problem in read_warc(
            warc_bytes
            + warc_bytes.replace(b"<p>", b"<b>")
            + b"junk\n"
            + warc_bytes[:-9]
        )
    ]
    assert problems == [
        None,
        "wrong block digest",
        "4 bytes outside any record",
        "the block does not have its declared length",
    ]
