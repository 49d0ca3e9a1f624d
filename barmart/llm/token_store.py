"""Store a corpus as compressed binary files of token ids, sorted by ascending `doc_id`.

shard-00000.rans ...   blocks of whole documents, in the `rans` format
frequencies/           Parquet: the frequency table shared by all blocks
index/                 Parquet, written last: each block's location, checksum and documents
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from barmart.functions.windows import cumulative_window
from barmart.llm import rans
from barmart.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    slices_by_size,
)
from barmart.llm.columns import sanitize_utf8
from barmart.llm.ranges import compute_id_bounds, range_index
from barmart.llm.task_files import create_file, prepare_output_dir, open_file
from barmart.llm.tokenizing import cached_encoder_factory, load_encoder_factory
from barmart.sources.files import Folder
from barmart.sources.scratch import materialize_as_parquet

SHARD_TOKENS = 16 << 20
BLOCK_TOKENS = 2 << 20

_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "checksum": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each full text, append `eos_token_id`, and write to the new directory `location`.

    Texts are tokenized once and materialized in scratch storage. The token ids are counted to build
    the frequency table, then a single shuffle partitions them into shards of about `shard_tokens`.

    Null or empty text is stored as just the EOS token, and a text longer than `block_tokens` gets
    its own block. Null `doc_id`s sort first. Rows with duplicate `doc_id`s are all stored, ordered
    by their token id bytes. Empty input produces an empty but readable store.
    """
    spark = docs.sparkSession
    store_uri = prepare_output_dir(spark, location)
    encoded, id_dtype = _encode(docs, tokenizer_path, eos_token_id)
    counts = _count_ids(encoded, id_dtype)
    frequencies = rans.quantize(counts)
    freq_table = pa.table({"id": np.arange(len(counts)), "frequency": frequencies})
    spark.createDataFrame(freq_table).coalesce(1).write.parquet(
        f"{store_uri}/frequencies"
    )

    bounds = compute_id_bounds(encoded, int(counts.sum()) // shard_tokens + 1)
    write = partial(_write_shard, store_uri, frequencies, id_dtype, block_tokens)
    blocks = materialize_as_parquet(
        encoded.withColumn("shard", range_index(bounds))
        .repartitionById(len(bounds), "shard")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA))
    )
    # The unpartitioned window is cheap because there is only one row per shard.
    shard_offset = F.sum("size").over(cumulative_window(Window.orderBy("shard"))) - col(
        "size"
    )
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    with_offsets = blocks.join(
        shard_sizes.select("shard", shard_offset.alias("before")), "shard"
    )
    index = with_offsets.withColumn("start", col("start") + col("before")).drop(
        "before"
    )
    index.write.parquet(f"{store_uri}/index")


def read_token_store(
    spark: SparkSession,
    location: str,
    start: int = 0,
    stop: int = np.iinfo(np.int64).max,
) -> DataFrame:
    """Read the documents whose starting token offset is in [`start`, `stop`); all by default.

    Returns `doc_id`, `start` (the token count of all preceding documents), `n_tokens` and
    `token_ids` as little-endian unsigned 32-bit integers. Tasks decode their blocks independently,
    and a checksum mismatch fails the job.
    """
    store_uri = Folder(spark, location).uri()
    freq_table = spark.read.parquet(f"{store_uri}/frequencies").toArrow().sort_by("id")
    blocks = spark.read.parquet(f"{store_uri}/index").where(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    n_partitions = (
        blocks.select(F.sum("n_tokens")).first()[0] or 0
    ) // SHARD_TOKENS + 1
    partition_id = expr(f"int(start DIV {SHARD_TOKENS} % {n_partitions})")
    read = partial(
        _read_blocks, store_uri, freq_table["frequency"].to_numpy(), (start, stop)
    )
    return blocks.repartitionById(n_partitions, partition_id).mapInArrow(
        read, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _encode(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize each document and materialize its `ids`, packed in the smallest dtype that fits."""
    encoder_factory = load_encoder_factory(tokenizer_path)
    id_dtype = np.min_scalar_type(max(encoder_factory().n_ids - 1, eos_token_id))
    get_cached_encoder = cached_encoder_factory(
        docs.sparkSession, encoder_factory, _BATCH_BYTES
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_cached_encoder()
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = encoder.ids(texts)
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_token_id)
            yield to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

    encoded = docs.select(
        col("doc_id").cast("long"), encode(sanitize_utf8("text")).alias("ids")
    )
    return materialize_as_parquet(encoded), id_dtype


def _count_ids(encoded: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. Each task emits at most one row per vocabulary entry."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for rows in rebatch_by_bytes(batch["ids"] for batch in batches):
            batch_counts = np.bincount(
                flatten_bytes(rows)[0].view(id_dtype), minlength=len(counts)
            )
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy()).astype(
        np.int64
    )


def _shard_path(store_uri: str, shard: int) -> str:
    return f"{store_uri}/shard-{shard:05d}.rans"


def _write_shard(
    store_uri: str,
    frequencies: np.ndarray,
    id_dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as a shard and yield its block index with shard-relative `start`."""
    if (first := next(batches, None)) is None:
        return
    shard = first["shard"][0].as_py()
    coder = rans.RansCoder(frequencies)
    index = []
    start = 0
    with create_file(_shard_path(store_uri, shard)) as file:
        for rows in _rebatch_into_blocks(
            chain([first], batches), block_tokens * id_dtype.itemsize
        ):
            packed, offsets = flatten_bytes(rows["ids"])
            ids = packed.view(id_dtype)
            block = coder.encode(ids)
            index.append(
                {
                    "shard": shard,
                    "offset": file.tell(),
                    "n_bytes": len(block),
                    "checksum": zlib.crc32(block),
                    "start": start,
                    "n_tokens": len(ids),
                    "doc_ids": rows["doc_id"].to_pylist(),
                    "lengths": np.diff(offsets) // id_dtype.itemsize,
                }
            )
            file.write(block)
            start += len(ids)
    yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the byte size of their `ids`, regardless of Spark's batch boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slices_by_size(
            byte_lengths(rows["ids"]), block_bytes
        )
        yield from (rows[block_slice] for block_slice in full_slices)
        pending = [rows[last_slice]]
    yield from pending


def _read_blocks(
    store_uri: str,
    frequencies: np.ndarray,
    wanted: tuple[int, int],
    index: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = rans.RansCoder(frequencies)
    for entry in chain.from_iterable(batch.to_pylist() for batch in index):
        offsets = lengths_to_offsets(entry["lengths"])
        start_doc, stop_doc = np.searchsorted(entry["start"] + offsets[:-1], wanted)
        if start_doc >= stop_doc:
            continue
        shard_uri = _shard_path(store_uri, entry["shard"])
        with open_file(shard_uri) as file:
            block = file.read_at(entry["n_bytes"], entry["offset"])
        if zlib.crc32(block) != entry["checksum"]:
            raise rans.CorruptBlockError(
                f"{shard_uri} is damaged from byte {entry['offset']} on"
            )
        offsets = offsets[start_doc : stop_doc + 1]
        ids = coder.decode(block, offsets[0], offsets[-1])
        documents = {
            "doc_id": entry["doc_ids"][start_doc:stop_doc],
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary_array(ids, offsets - offsets[0]),
        }
        yield pa.record_batch(documents, _DOCUMENTS_SCHEMA)
