"""Tests for WARC files and their derivatives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from barmart.llm.derivatives import build_derivatives
from barmart.llm.warc import iter_records, read_warc, write_warc
from barmart.llm.web_pages import parse_page, parse_response
from tests.building import make_df, collect_sorted_rows

PAGE_HTML = """<!DOCTYPE html><html><head><title>Fish &amp; chips</title><style>p{}</style>
<script>var t = "</p><a href='/no'>";</script></head><body><!-- <p>hidden</p> -->
<h1>Café</h1><p title="a > b">One <b>bo</b>ld
word<br>and <A HREF='/x?a=1&amp;b=2'>a link</a>, 1 < 2 <a href=/y>&lt;p&gt;</a><p>open"""
EXPECTED_TEXT = "Fish & chips\nCafé\nOne bold word\nand a link, 1 < 2 <p>\nopen"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body: bytes, *headers: str) -> bytes:
    lines = ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"])]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body


def make_warc_record(
    name: str, block: bytes, kind: str = "response", **header_overrides
) -> bytes:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "warc-target-uri": f"https://example.org/{name}",
        "WARC-Block-Digest": sha1(block),
        "Content-Length": len(block),
    } | {key.replace("_", "-"): value for key, value in header_overrides.items()}
    header_text = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def test_parse_page_extracts_title_visible_text_and_links():
    assert parse_page(PAGE_HTML) == (
        "Fish & chips",
        EXPECTED_TEXT,
        ["/x?a=1&b=2", "/y"],
    )
    assert parse_page("") == (None, "", [])


@pytest.mark.parametrize(
    "opening", ["<a ", "<a href='", "<script ", "<!--", '<p x="', "<", "<title "]
)
def test_unclosed_markup_parses_within_time_limit(opening):
    start_time = time.process_time()
    parse_page(opening * 200_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "body, headers",
    [
        ("é".encode("latin-1"), ["content-type: text/html; charset=ISO-8859-1"]),
        ("é".encode("utf-16"), ["Content-Type: text/plain; charset=ascii"]),
        ("é".encode(), ["Content-Type: text/html; charset=nonsense"]),
        (
            gzip.compress("é".encode()),
            ["Content-Type: text/html", "Content-Encoding: gzip"],
        ),
        (
            zlib.compress("é".encode()),
            ["Content-Type: text/html", "Content-Encoding: deflate"],
        ),
        (
            b"1\r\n\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n",
            ["Content-Type: text/html", "Transfer-Encoding: chunked"],
        ),
    ],
)
def test_response_body_is_decoded_according_to_headers(body, headers):
    assert parse_response(make_http_response(body, *headers)).content == "é"


def test_reader_reports_corrupt_records_and_continues(tmp_path):
    inner_record = make_warc_record("inner", b"quoted")
    parts = [
        make_warc_record("a", inner_record),
        b"stray\r\nlines\r\n",
        make_warc_record("b", b"x", Content_Length="many"),
    ]
    parts += [
        make_warc_record("c", b"x", WARC_Block_Digest=sha1(b"y")),
        make_warc_record("d", b""),
        inner_record[:-7],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    records = list(iter_records(str(tmp_path / "plain.warc")))
    errors = [None, "not a record", "no length", "wrong digest", None, "truncated"]
    assert [record.damage for record in records] == errors
    assert records[0].block == inner_record

    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(inner_record) + gzip.compress(inner_record)[:40]
    )
    errors = [record.damage for record in iter_records(str(tmp_path / "cut.warc.gz"))]
    assert errors == [None, "broken compression"]


def test_round_trip_handles_nulls_duplicates_and_extra_columns(spark, tmp_path):
    large_block = bytes(range(256)) * 20_000
    rows = [
        ("resource", "a\r\nb", large_block, "x"),
        *[("resource", None, None, "x")] * 2,
    ]
    schema = "warc_type string, target_uri string, block binary, file string"
    report_df = write_warc(make_df(spark, schema, rows), str(tmp_path / "an archive"))
    assert sum(row.n_records for row in report_df.collect()) == 3
    records_df = read_warc(spark, str(tmp_path / "an archive"))
    assert collect_sorted_rows(
        records_df, "target_uri", "block", "block_digest", "damage"
    ) == [
        *[(None, b"", sha1(b""), None)] * 2,
        ("a%0D%0Ab", large_block, sha1(large_block), None),
    ]
    assert records_df.select("record_id").distinct().count() == 3


def test_derivatives_reference_source_responses_and_preserve_headers_and_digests(
    spark, tmp_path
):
    page = make_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "Server: test"
    )
    extra_headers = {
        "WARC_Payload_Digest": sha1(PAGE_HTML.encode()),
        "WARC_IP_Address": "192.0.2.1",
    }
    records = [
        make_warc_record("request", b"GET / HTTP/1.1", "request"),
        *[make_warc_record("page", page, **extra_headers)] * 2,
        make_warc_record("empty", make_http_response(b"")),
        make_warc_record("long", make_http_response(b"<p>many words" * 300_000)),
        make_warc_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_warc_record(
            "packed",
            make_http_response(
                b"??", "Content-Type: text/html", "Content-Encoding: gzip"
            ),
        ),
        make_warc_record("damaged", page, WARC_Block_Digest=sha1(b"")),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (report,) = build_derivatives(
        spark, f"{tmp_path}/*.gz", f"{tmp_path}/derived"
    ).collect()
    assert report[3:] == (8, 1, 6, 4)

    derived_rows = read_warc(spark, f"{tmp_path}/derived").collect()
    assert (
        len({row.record_id for row in derived_rows}) == len(derived_rows) == 2 + 6 + 4
    )
    assert all(
        row.block_digest == sha1(row.block) and row.damage is None
        for row in derived_rows
    )
    rows_by_key = {(row.warc_type, row.refers_to): row for row in derived_rows}
    conversion, metadata = (
        rows_by_key[warc_type, "<urn:test:page>"]
        for warc_type in ("conversion", "metadata")
    )
    assert conversion.block.decode() == EXPECTED_TEXT
    assert conversion.target_uri == metadata.target_uri == "https://example.org/page"
    parsed_metadata = json.loads(metadata.block)
    assert parsed_metadata["warc_headers"]["WARC-IP-Address"] == "192.0.2.1"
    assert parsed_metadata["http"]["headers"]["Server"] == "test"
    assert parsed_metadata["block_digest"] == sha1(page)
    assert parsed_metadata["payload_digest"] == sha1(PAGE_HTML.encode())
    assert parsed_metadata["page"]["conversion"] == conversion.record_id

    assert rows_by_key["conversion", "<urn:test:empty>"].block == b""
    assert (
        rows_by_key["conversion", "<urn:test:long>"].block.count(b"many words")
        == 300_000
    )
    assert json.loads(rows_by_key["metadata", "<urn:test:packed>"].block)["http"][
        "error"
    ]
