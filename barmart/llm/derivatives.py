"""Derive metadata (WAT) and plain-text (WET) archives from WARC response records."""

import json
import posixpath
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from barmart.llm import warc
from barmart.llm.task_files import create_file, prepare_output_dir
from barmart.llm.web_pages import Page, parse_page, parse_response
from barmart.sources.scratch import materialize_as_parquet

_COUNTS = "n_records", "n_damaged", "n_metadata", "n_conversion"
_REPORT_SCHEMA = "file string, wat string, wet string, " + ", ".join(
    f"{name} long" for name in _COUNTS
)

# Fallback for source records that lack the mandatory WARC-Date header.
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def build_derivatives(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write a `.wat.gz` and a `.wet.gz` file per archive to the new directory `output_dir`.

    Each response produces a metadata record: JSON with all its WARC and HTTP headers, digests,
    title and links. An HTML or plain-text response of any length, even empty, also produces a
    conversion record with its text, linked from the metadata record by `WARC-Concurrent-To`. Both
    reference the response by id, URI and date. Each archive is streamed by one task, with no
    shuffle.

    Other record types and corrupt records are skipped. If a body cannot be decoded, its metadata
    record contains the error. Responses are not deduplicated.
    Returns one row per source `file` with the output paths and source and derived record counts.
    """
    derive = partial(_derive_files, prepare_output_dir(spark, output_dir))
    return materialize_as_parquet(
        warc.list_archive_files(spark, input_path).mapInArrow(derive, _REPORT_SCHEMA)
    )


def _derive_files(
    output_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source_uri in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        yield pa.RecordBatch.from_pylist([_derive_file(output_dir, source_uri)])


def _derive_file(output_dir: str, source_uri: str) -> dict[str, str | int]:
    # The hash prevents collisions between archives with the same name in different directories.
    name = posixpath.basename(source_uri).removesuffix(".gz").removesuffix(".warc")
    stem = f"{output_dir}/{name}-{xxhash.xxh3_64_hexdigest(source_uri.encode())}"
    paths = {"wat": f"{stem}.warc.wat.gz", "wet": f"{stem}.warc.wet.gz"}
    counts = Counter()
    with create_file(paths["wat"]) as wat, create_file(paths["wet"]) as wet:
        for record_idx, record in enumerate(warc.iter_records(source_uri)):
            if record_idx == 0:
                wat.write(_build_warcinfo_record(paths["wat"], source_uri, record))
                wet.write(_build_warcinfo_record(paths["wet"], source_uri, record))
            counts["n_records"] += 1
            counts["n_damaged"] += record.damage is not None
            if not record.damage and record.headers.get("WARC-Type") == "response":
                metadata, conversion = _derive_records(record, record_idx)
                wat.write(metadata)
                wet.write(conversion)
                counts["n_metadata"] += 1
                counts["n_conversion"] += bool(conversion)
    return {"file": source_uri, **paths, **{name: counts[name] for name in _COUNTS}}


def _build_warcinfo_record(
    path: str, source_uri: str, first_record: warc.Record
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc.record_id(path),
        "WARC-Date": first_record.headers.get("WARC-Date", _DEFAULT_DATE),
        "WARC-Filename": posixpath.basename(path),
        "Content-Type": "application/warc-fields",
    }
    return warc.build_gzip_member(
        headers, f"software: barmart\r\nsource: {source_uri}\r\n".encode()
    )


def _derive_records(record: warc.Record, record_idx: int) -> tuple[bytes, bytes]:
    """Return a response's metadata record and conversion record (empty bytes if it has none).

    Both use the response's date and ids derived from its id, so task retries are idempotent.
    """
    source_headers = record.headers
    response = parse_response(record.block)
    page = None
    if response.content is not None:
        is_plain_text = response.media_type == "text/plain"
        page = (
            Page(None, response.content, [])
            if is_plain_text
            else parse_page(response.content)
        )
    block_digest = source_headers.get("WARC-Block-Digest") or warc.digest(record.block)
    source_key = source_headers.get("WARC-Record-ID"), block_digest, record_idx

    def build_headers(record_type: str, content_type: str) -> dict[str, str | None]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc.record_id(record_type, *source_key),
            "WARC-Date": source_headers.get("WARC-Date", _DEFAULT_DATE),
            "WARC-Target-URI": source_headers.get("WARC-Target-URI"),
            "WARC-Refers-To": source_headers.get("WARC-Record-ID"),
            "WARC-Refers-To-Target-URI": source_headers.get("WARC-Target-URI"),
            "WARC-Refers-To-Date": source_headers.get("WARC-Date"),
            "Content-Type": content_type,
        }

    metadata_headers = build_headers("metadata", "application/json")
    conversion = b""
    metadata = {
        "warc_headers": source_headers,
        "block_digest": block_digest,
        "payload_digest": source_headers.get("WARC-Payload-Digest"),
        "http": {
            "status": response.status,
            "headers": response.headers,
            "error": response.error,
        },
    }
    if page:
        conversion_headers = build_headers("conversion", "text/plain; charset=utf-8")
        conversion = warc.build_gzip_member(
            conversion_headers, page.text.encode(errors="replace")
        )
        metadata_headers["WARC-Concurrent-To"] = conversion_headers["WARC-Record-ID"]
        metadata["page"] = {
            "title": page.title,
            "links": page.links,
            "conversion": conversion_headers["WARC-Record-ID"],
        }
    return (
        warc.build_gzip_member(metadata_headers, json.dumps(metadata).encode()),
        conversion,
    )
