"""Read and write web archives (WARC, ISO 28500). Each file is streamed by a single task."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, takewhile
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from barmart.llm.batches import BATCH_BYTES
from barmart.llm.task_files import create_file, prepare_output_dir, open_file
from barmart.sources.scratch import materialize_as_parquet

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_MAX_LINE_BYTES = 1 << 20

# Maps DataFrame column names to WARC header fields.
_HEADER_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
}
_CANONICAL_HEADER_NAMES = {
    name.lower(): name for name in [*_HEADER_FIELDS.values(), "Content-Length"]
}
_RECORDS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file", *_HEADER_FIELDS, "damage"], pa.string()),
        "block": pa.binary(),
    }
)


class Record(NamedTuple):
    """A WARC record's header fields, content block and corruption reason, if any."""

    headers: dict[str, str]
    block: bytes
    damage: str | None = None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives matching a path or glob, with one row per record.

    Each row has `file`, the main header fields, `block` and `damage` (the corruption reason, or
    null). An unparseable section produces one row with `damage` set, and reading resumes after it.
    """
    return list_archive_files(spark, path).mapInArrow(
        _read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def write_warc(records: DataFrame, output_path: str) -> DataFrame:
    """Write one archive per partition to a new directory; return each `file` and its `n_records`.

    `records` must have `block` and may have any header columns from `read_warc`. Null fields are
    omitted and null blocks are written as empty. Lengths and digests are computed. A missing
    `record_id` is derived from the file path and record index, so duplicate rows get distinct IDs
    that are stable across retries.
    """
    output_dir = prepare_output_dir(records.sparkSession, output_path)
    columns = [name for name in _HEADER_FIELDS if name in records.columns]
    write_partition = partial(_write_file, output_dir)
    return materialize_as_parquet(
        records.select(*columns, "block").mapInArrow(
            write_partition, "file string, n_records long"
        )
    )


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List each `file`, distributed across tasks by size, without loading content into the JVM."""
    return spark.read.format("binaryFile").load(path).select(col("path").alias("file"))


def iter_records(uri: str) -> Iterator[Record]:
    """Yield the records of one archive. A decompression error yields a final corrupt record."""
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 1 << 18)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream), 1 << 16)
        try:
            yield from _parse_records(stream)
        except zlib.error:
            yield Record({}, b"", "broken compression")


def build_gzip_member(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so that readers can seek directly to it."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"\r\n\r\n".join([header_bytes, block, b""]), _GZIP_LEVEL, wbits=31
    )


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by crawlers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from `key_parts`."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def parse_fields(lines: list[str]) -> dict[str, str]:
    """Parse `Name: value` headers, joining folded lines and the values of repeated headers."""
    fields, name = {}, None
    for line in lines:
        raw_name, colon, value = line.partition(":")
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
        elif colon:
            name = _CANONICAL_HEADER_NAMES.get(raw_name.lower(), raw_name)
            value = value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _MultiMemberGzipReader(io.RawIOBase):
    """Multi-member gzip reader. Avoids `gzip`, whose per-member overhead exceeds inflate time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            compressed = self._unread or self._stream.read(1 << 14)
            if not compressed and self._member is None:
                return 0
            member = self._member or zlib.decompressobj(wbits=31)
            content = member.decompress(compressed, len(buffer))
            if not (compressed or content or member.eof):
                raise zlib.error("the last member is cut off")
            self._unread = member.unused_data if member.eof else member.unconsumed_tail
            self._member = None if member.eof else member
        buffer[: len(content)] = content
        return len(content)


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    skipping = False
    for line in lines:
        if line.startswith(b"WARC/"):
            header_text = b"".join(takewhile(bytes.strip, lines)).decode(
                errors="replace"
            )
            yield (
                record := _read_record_block(
                    parse_fields(header_text.split("\n")), stream
                )
            )
            skipping = record.damage is not None
        elif line.strip() and not skipping:
            yield Record({}, b"", "not a record")
            skipping = True


def _read_record_block(headers: dict[str, str], stream: BinaryIO) -> Record:
    if not headers.get("Content-Length", "").isdecimal():
        return Record(headers, b"", "no length")
    # Read in chunks so that memory is bounded by the actual content even if the length is wrong.
    remaining = int(headers["Content-Length"])
    chunks = []
    while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    if remaining:
        return Record(headers, block, "truncated")
    is_valid = _digest_matches(headers.get("WARC-Block-Digest", ""), block)
    return Record(headers, block, None if is_valid else "wrong digest")


def _digest_matches(expected: str, block: bytes) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, block).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        for headers, block, error in iter_records(uri):
            fields = {
                column: headers.get(name) for column, name in _HEADER_FIELDS.items()
            }
            rows.append({"file": uri, **fields, "damage": error, "block": block})
            n_bytes += len(block) + len(uri) + sum(map(len, headers.values()))
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _write_file(
    output_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first := next(batches, None)) is None:
        return
    uri = f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    n_records = 0
    with create_file(uri) as file:
        for row in chain.from_iterable(
            batch.to_pylist() for batch in chain([first], batches)
        ):
            block = row["block"] or b""
            row["record_id"] = row.get("record_id") or record_id(uri, n_records)
            if (row.get("content_type") or "").startswith("application/http"):
                payload = block.partition(b"\r\n\r\n")[2]
                row["payload_digest"] = row.get("payload_digest") or digest(payload)
            file.write(
                build_gzip_member(
                    {name: row.get(key) for key, name in _HEADER_FIELDS.items()}, block
                )
            )
            n_records += 1
    yield pa.record_batch({"file": [uri], "n_records": [n_records]})
