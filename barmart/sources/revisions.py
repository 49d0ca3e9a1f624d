"""Merge-on-read upserts that write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, rank

from barmart.operators.skew import broadcast_if_small
from barmart.sources.table import Table


class MergeOnReadTable:
    """A table that appends upserts as numbered revisions and reads the latest one per key.

    Reads join the rows with the revised keys. Run `compact` periodically to keep that key set
    small enough to broadcast.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self.table = table
        self._key = list(key)

    def replace(self, rows: DataFrame) -> None:
        self.table.replace(rows.withColumn("revision", lit(0)), revised=False)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert in one commit, superseding all rows with matching keys; return the written rows."""
        revision = self.table.version()
        versioned_df = changes.withColumn("revision", lit(revision))
        return self.table.append(versioned_df, revised=revision > 0).drop("revision")

    def read(self) -> DataFrame:
        rows = self.table.read()
        if not self.table.tag("revised"):
            return rows.drop("revision")
        return self._current(rows, broadcast_if_small(self._newest(rows)))

    def read_keys_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, scanning only their partitions."""
        rows = self.table.read_parts_of(keys_df).join(keys_df, self._key, "left_semi")
        revision_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("revision"))
        )
        return (
            rows.withColumn("revision", revision_rank)
            .filter("revision = 1")
            .drop("revision")
        )

    def compact(self) -> None:
        """Rewrite the partitions that contain revisions, dropping superseded rows."""
        if not self.table.tag("revised"):
            return

        def compact_rows(rows: DataFrame, latest_revisions: DataFrame) -> DataFrame:
            return self._current(rows, latest_revisions).withColumn("revision", lit(0))

        revised_keys = broadcast_if_small(self._newest(self.table.read()))
        self.table.merge(revised_keys, compact_rows, revised=False)

    def _newest(self, rows: DataFrame) -> DataFrame:
        # Parquet statistics let this filter skip files that contain no revisions.
        revisions = rows.filter("revision > 0")
        return revisions.groupBy(*self._key).agg(F.max("revision").alias("newest"))

    def _current(self, rows: DataFrame, latest_revisions: DataFrame) -> DataFrame:
        joined_df = rows.join(latest_revisions, self._key, "left")
        return joined_df.filter("revision = coalesce(newest, 0)").select(
            rows.drop("revision").columns
        )
