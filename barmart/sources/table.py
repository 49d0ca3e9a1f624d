"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and an interrupted write leaves partial
output behind. Each change is therefore written to a new directory under `data` and becomes
visible only once a numbered commit file under `commits` references it. Files are never modified
or deleted, so a running query can finish on the snapshot it started with.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from barmart.errors import MissingTableError
from barmart.sources.files import Folder
from barmart.sources.inputs import empty_frame

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# Maps each partition value to its data directories.
_PartitionPaths = dict[str, list[str]]


def month_partition(date_column: str) -> Column:
    return trunc(date_column, "month")


def ticker_bucket_partition(num_buckets: int) -> Column:
    return pmod(xxhash64("ticker"), num_buckets)


def write_partitioned(
    rows: DataFrame,
    column_name: str,
    partition_expr: Column,
    path: str,
    sort_columns: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write Parquet with one `<column_name>=<value>` directory per partition.

    `rebalance` splits large partitions and coalesces small ones. Without it there is no shuffle,
    and each task writes one file for every partition value it holds.
    """
    keyed_df = rows.withColumn(column_name, partition_expr)
    output_df = keyed_df.hint("rebalance", column_name) if rebalance else keyed_df
    output_df.sortWithinPartitions(column_name, *sort_columns).write.partitionBy(
        column_name
    ).parquet(path)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    parts: _PartitionPaths = field(default_factory=dict)
    tags: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports one writer at a time.

    With a `partition_expr`, such as `month_partition` or `ticker_bucket_partition`, a merge
    rewrites only the affected partitions, and every file is sorted by `sort_columns`. Keyword
    `tags` are stored as metadata in the same commit as the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_expr: Column | None = None,
        sort_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._partition = partition_expr
        self._order = sort_columns
        self._seen = _Version()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits so far."""
        return self._current().number

    def tag(self, name: str) -> str | int | None:
        """Return the last committed value of the tag `name`, or None if it is unset."""
        return self._current().tags.get(name)

    def read(self) -> DataFrame:
        snapshot = self._current()
        if not snapshot.number:
            raise MissingTableError(
                f"no table has been written at {self._folder.location}"
            )
        return self._read(snapshot.schema, snapshot.parts)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return self.read() if self.exists() else empty_frame(self.spark, schema)

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        snapshot = self._current()
        return self._read(snapshot.schema, self._touched(snapshot, rows))

    def read_last_part(self) -> DataFrame:
        """Read the lexicographically last partition, such as the latest month."""
        snapshot = self._current()
        if not snapshot.parts:
            return self.read()
        return self._read(snapshot.schema, dict([max(snapshot.parts.items())]))

    def adopt(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them."""
        if self._partition is not None:
            raise ValueError("a partitioned table must be written with replace()")
        partitions = {_DEFAULT_PARTITION: [Folder(self.spark, path).uri()]}
        self._commit(self._current(), schema, partitions, {})

    def replace(self, rows: DataFrame, *, rebalance: bool = True, **tags) -> DataFrame:
        """Overwrite the table and return the written rows; see `write_partitioned` for `rebalance`."""
        base = self._current()
        written = self._write(rows, rebalance)
        self._commit(base, rows.schema, written, tags)
        return self._read(rows.schema, written)

    def append(self, rows: DataFrame, **tags) -> DataFrame:
        """Append `rows`, matching columns by name, and return the written rows."""
        base = self._current()
        if base.number:
            schema = StructType.fromDDL(base.schema)
            rows = rows.select(schema.names).to(schema)
        written = self._write(rows)
        updated = {
            key: base.parts.get(key, []) + paths for key, paths in written.items()
        }
        self._commit(base, rows.schema, base.parts | updated, tags)
        return self._read(rows.schema, written)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **tags,
    ) -> None:
        """Rewrite the partitions affected by `changes` with `merge_fn(existing_df, changes)`.

        A table that does not exist yet is treated as empty, with the schema of `changes`.
        """
        base = self._current()
        affected = self._touched(base, changes)
        existing_df = (
            self._read(base.schema, affected) if base.number else changes.limit(0)
        )
        merged_df = merge_fn(existing_df, changes)
        unaffected = {
            key: paths for key, paths in base.parts.items() if key not in affected
        }
        self._commit(base, merged_df.schema, unaffected | self._write(merged_df), tags)

    def upsert(self, changes: DataFrame, key_columns: Sequence[str], **tags) -> None:
        """Insert `changes`, replacing existing rows that match on `key_columns`."""

        def upsert_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(incoming_df, list(key_columns), "left_anti")
            return unmatched_df.unionByName(incoming_df).select(existing_df.columns)

        self.merge(changes, upsert_rows, **tags)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and failed writes for retention cleanup."""
        used = {path for paths in self._current().parts.values() for path in paths}
        unused = []
        for folder in {f"data/{name}" for name in self._folder.names("data")} - used:
            partition_dirs = {path for (path,) in self._parts_in(folder).values()}
            unused += partition_dirs - used if partition_dirs & used else [folder]
        return sorted(map(self._folder.path, unused))

    def _current(self) -> _Version:
        # Commit numbers are contiguous, so an exponential search finds the latest one without
        # listing the commit directory, which grows large under a long-running stream.
        version, step = self._seen.number, 1
        while step:
            if self._folder.has(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen.number:
            self._seen = _Version(
                **json.loads(self._folder.read_text(_commit_path(version)))
            )
        return self._seen

    def _commit(
        self,
        base: _Version,
        schema: StructType,
        partitions: _PartitionPaths,
        tags: dict,
    ) -> None:
        """Commit a new version; raise FileExistsError if another writer has committed since `base`."""
        snapshot = _Version(
            base.number + 1, schema.toNullable().toDDL(), partitions, base.tags | tags
        )
        self._folder.create_text(
            _commit_path(snapshot.number), json.dumps(asdict(snapshot))
        )
        self._seen = snapshot

    def _touched(self, snapshot: _Version, rows: DataFrame) -> _PartitionPaths:
        if self._partition is None or not snapshot.parts:
            return snapshot.parts
        partition_keys = (
            rows.select(self._partition.cast("string")).distinct().collect()
        )
        return {
            key: snapshot.parts[key]
            for (key,) in partition_keys
            if key in snapshot.parts
        }

    def _read(self, schema: StructType | str, partitions: _PartitionPaths) -> DataFrame:
        # Only paths registered by `adopt` are absolute; the rest are relative so the table can move.
        paths = [
            path if ":" in path else self._folder.path(path)
            for folders in partitions.values()
            for path in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, rebalance: bool = True) -> _PartitionPaths:
        folder = f"data/{uuid.uuid4().hex}"
        path = self._folder.path(folder)
        if self._partition is None:
            rows.write.parquet(path)
            return {_DEFAULT_PARTITION: [folder]}
        write_partitioned(
            rows, _PARTITION_COLUMN, self._partition, path, self._order, rebalance
        )
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> _PartitionPaths:
        names = [
            name
            for name in self._folder.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in names
        }


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"
