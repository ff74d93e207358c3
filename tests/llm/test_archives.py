"""Tests for reading and converting ARC and WARC files. All archives, hosts and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tillbook.llm.archive_records import (
    WarcRecord,
    read_arc,
    read_warc,
    serialize_warc_record,
)
from tillbook.llm.archives import (
    load_arc_records,
    convert_arc_to_warc,
    load_warc_records,
)

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def build_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    content_type: str = "text/html",
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_records(version: int, *captures: tuple) -> list[bytes]:
    version_block = f"{version} 0 Example Crawl\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return [
        build_arc_record(version, "filedesc://old.arc", version_block),
        *(build_arc_record(version, *capture) for capture in captures),
    ]


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_arc_v1_and_v2_yield_equivalent_warc_records():
    embedded_record = (
        b"\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n"
    )
    captures = [
        (
            "http://a.example/with space/é",
            HTTP_HEADER + embedded_record,
            "199611041421",
            "text/html; charset=x",
        ),
        ("dns:a.example", b"a.example. IN A 192.0.2.7", "19961104142103", "text/dns"),
        ("http://b.example/", b"", "19961104142103", "no-type"),
    ]
    field_names = (
        "WARC-Type",
        "WARC-Target-URI",
        "WARC-Date",
        "Content-Type",
        "WARC-Payload-Digest",
    )
    expected = [
        ["warcinfo", None, "1996-11-04T14:21:03Z", "text/plain", None],
        [
            "response",
            "http://a.example/with%20space/%C3%A9",
            "1996-11-04T14:21:00Z",
            "application/http; msgtype=response",
            sha1_digest(embedded_record),
        ],
        [
            "resource",
            "dns:a.example",
            "1996-11-04T14:21:03Z",
            "text/dns",
            sha1_digest(captures[1][1]),
        ],
        [
            "resource",
            "http://b.example/",
            "1996-11-04T14:21:03Z",
            "application/octet-stream",
            sha1_digest(b""),
        ],
    ]
    records = list(
        read_arc(
            b"".join(build_arc_records(2, *captures) + build_arc_records(1, *captures)),
            "old.arc",
        )
    )
    assert [
        [record.fields.get(name) for name in field_names] for record in records
    ] == expected * 2
    record_ids = {record.fields["WARC-Record-ID"] for record in records}
    assert len(record_ids) == 8 and all(
        re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", record_id) for record_id in record_ids
    )


def test_reports_corrupt_records_without_losing_valid_ones():
    file_header, valid_record = build_arc_records(
        1, ("http://a.example/", HTTP_HEADER + b"fine")
    )
    bad_date_record = build_arc_record(
        1, "http://b.example/", HTTP_HEADER + b"lost", "19961340000000"
    )

    def get_parse_errors(content):
        return [
            record.problem and record.problem.split(":")[0]
            for record in read_arc(content, "old.arc")
        ]

    assert get_parse_errors(
        file_header + bad_date_record + valid_record + valid_record[:-3]
    ) == [
        None,
        "not a valid header line",
        None,
        "shorter than its declared length",
    ]
    assert get_parse_errors(
        gzip.compress(file_header) + gzip.compress(valid_record)[:20]
    ) == [None, "damaged compression"]
    assert get_parse_errors(b"".join(build_arc_records(3))) == ["unknown ARC version"]
    assert get_parse_errors(b"") == []

    serialized = serialize_warc_record(
        WarcRecord(
            0, {"warc-type": "resource", "WARC-Target-URI": "a\r\n b"}, b"payload"
        )
    )
    records = list(
        read_warc(
            serialized.replace(b"payload", b"pAyload")
            + b"junk\n"
            + serialized
            + serialized[:-6]
        )
    )
    assert [bool(record.problem) for record in records] == [True, True, False, True]
    assert (records[2].fields["WARC-Type"], records[2].fields["WARC-Target-URI"]) == (
        "resource",
        "a b",
    )


def test_conversion_deduplicates_payloads_as_revisits_of_earliest_record(
    spark, tmp_path
):
    payload = random.Random(1).randbytes(5000)
    source_dir = tmp_path / "arc"
    target_dir = tmp_path / "warc"
    (source_dir / "more").mkdir(parents=True)
    v1_records = build_arc_records(
        1,
        ("http://late/", HTTP_HEADER + payload, "20020101000000"),
        ("http://tie1/", HTTP_HEADER),
        ("http://tie2/", HTTP_HEADER),
    )
    v2_records = build_arc_records(
        2,
        ("http://early/", b"HTTP/1.1 200 OK\n\n" + payload, "20010101000000"),
        ("ftp://file/", payload),
    )
    (source_dir / "plain.arc").write_bytes(b"".join(v1_records) + b"junk\n")
    (source_dir / "more" / "zipped.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (source_dir / "empty.arc").touch()

    log_df = convert_arc_to_warc(spark, source_dir, target_dir)
    assert collect_rows(log_df.select("problem").dropna()) == [
        ("not a valid header line",)
    ]
    warc_df = load_warc_records(spark, target_dir)
    preserved_columns = [
        "record_id",
        "url",
        "date",
        "payload_digest",
        "http_headers",
        "problem",
    ]
    assert_same_rows(
        warc_df.select(preserved_columns),
        load_arc_records(spark, source_dir)
        .filter("problem IS NULL")
        .select(preserved_columns),
    )

    rows_by_url = {
        row.url: row for row in warc_df.filter("record_type != 'warcinfo'").collect()
    }
    assert {
        url: (row.record_type, row.payload, row.refers_to)
        for url, row in rows_by_url.items()
    } == {
        "http://early/": ("response", payload, None),
        "http://late/": ("revisit", None, rows_by_url["http://early/"].record_id),
        "http://tie1/": ("response", b"", None),
        "http://tie2/": ("revisit", None, rows_by_url["http://tie1/"].record_id),
        "ftp://file/": ("resource", payload, None),
    }

    members = [
        member
        for file in target_dir.glob("*.warc.gz")
        for member in split_gzip_members(file.read_bytes())
    ]
    assert len(members) == 7
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(
            f"WARC-Block-Digest: {sha1_digest(body[:-4])}\r\nContent-Length: {len(body) - 4}".encode()
        )


def test_conversion_with_large_record_min_revisit_size_and_custom_precedence(
    spark, tmp_path
):
    large_payload = b"long " * 4_000_000
    captures = [
        (f"http://{host}/", HTTP_HEADER + payload)
        for host, payload in zip("bacd", (large_payload, large_payload, b"s", b"s"))
    ]
    (tmp_path / "old.arc").write_bytes(b"".join(build_arc_records(1, *captures)))
    convert_arc_to_warc(
        spark,
        tmp_path,
        tmp_path / "warc",
        precedence=F.col("url"),
        least_revisit_bytes=2,
    )
    warc_df = (
        load_warc_records(spark, tmp_path / "warc", with_payloads=False)
        .dropna(subset="url")
        .orderBy("url")
    )
    assert collect_rows(
        warc_df.select("record_type", "payload_digest", "payload_bytes")
    ) == [
        ("response", sha1_digest(large_payload), len(large_payload)),
        ("revisit", sha1_digest(large_payload), None),
        *[("response", sha1_digest(b"s"), 1)] * 2,
    ]


def test_empty_input_directory(spark, tmp_path):
    assert convert_arc_to_warc(spark, tmp_path, tmp_path / "warc").collect() == []
    assert load_warc_records(spark, tmp_path / "warc").collect() == []
