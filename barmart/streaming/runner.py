"""Run Structured Streaming jobs from a Parquet file source."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from barmart.sources.schemas import LANDING
from barmart.sources.scratch import scratch_folder
from barmart.sources.table import Table, ticker_bucket_partition
from barmart.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that process micro-batches of landing rows.

    Spark checkpoints its progress in the warehouse and, after a restart, replays the unfinished
    batch with the same batch ID. `apply` must therefore be idempotent.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, input_dir: str, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start streaming from `input_dir`, resuming from the checkpoint if there is one.

        `every` is a trigger interval such as '1 minute'; without it, the query processes all
        available files and stops. `batch_bytes` is an approximate input limit per micro-batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        rate_limits = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return (
            self.warehouse.spark.readStream.schema(LANDING)
            .options(**rate_limits)
            # By default Spark skips files that are more than a week older than the latest file.
            .option("maxFileAge", "36500d")
            .parquet(input_dir)
            .writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation",
                self.warehouse.folder.path(f"progress/{self.name}"),
            )
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, partition_expr: Column | None = None) -> Table:
        return self.warehouse.table(f"live/{self.name}_{name}", partition_expr)

    def table_by_ticker(self, name: str) -> Table:
        """Return a table hash-bucketed by ticker, so a batch rewrites only the affected buckets.

        The bucket count is fixed at the default parallelism of the job's first run.
        """
        folder = self.warehouse.folder
        bucket_count_file = f"progress/{self.name}_buckets"
        if not folder.has(bucket_count_file):
            folder.create_text(
                bucket_count_file,
                str(self.warehouse.spark.sparkContext.defaultParallelism),
            )
        return self.table(
            name, ticker_bucket_partition(int(folder.read_text(bucket_count_file)))
        )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether `batch_id` or a later batch has been committed to the table."""
    last_batch_id = table.tag("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id


def backfill(job: StreamJob, landing_df: DataFrame, recent_days: int = 3) -> DataFrame:
    """Replay landing rows through a job in ingestion order and return its result.

    Historical rows are processed first. The stream then restarts to process the last `recent_days`.
    """
    input_dir = scratch_folder(landing_df.sparkSession, "inbox")
    (latest_micros,) = landing_df.agg(
        zeroifnull(unix_micros(F.max("ingested_at")))
    ).first()
    is_recent = col("ingested_at") > timestamp_micros(lit(latest_micros)) - timedelta(
        recent_days
    )
    for batch_df in (landing_df.filter(~is_recent), landing_df.filter(is_recent)):
        batch_df.write.mode("append").parquet(input_dir)
        job.start(input_dir).awaitTermination()
    return job.result()
