"""Streaming jobs, each backfilled from a stored table with one stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from barmart.queries.inputs import read_landed, read_master
from barmart.sources.inputs import read_input
from barmart.sources.warehouse import Warehouse
from barmart.streaming.boards import CurrentMetrics, MoversBoard
from barmart.streaming.loads import HighWatermarkLoad, LatestBars
from barmart.streaming.monitors import DeliverySessions, QualityMonitor, RevisionAlerts
from barmart.streaming.runner import backfill


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows accepted and dropped by the streaming high-watermark load per raw ticker."""
    return backfill(
        HighWatermarkLoad(Warehouse.temporary(spark)), read_landed(spark, data_dir)
    )


def stream_stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each bar, as maintained by the streaming job."""
    return backfill(
        LatestBars(Warehouse.temporary(spark)), read_landed(spark, data_dir)
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's current metrics, updated for late-arriving bars and corrections."""
    return backfill(
        CurrentMetrics(Warehouse.temporary(spark)), read_landed(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, non-positive, late and duplicate bars per ingestion date."""
    return backfill(
        QualityMonitor(Warehouse.temporary(spark)), read_landed(spark, data_dir)
    )


def stream_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard of the top 20 movers on the latest trading day."""
    leaderboard = MoversBoard(Warehouse.temporary(spark), read_master(spark, data_dir))
    return backfill(leaderboard, read_landed(spark, data_dir))


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's deliveries into sessions to reveal feed outages."""
    return backfill(
        DeliverySessions(Warehouse.temporary(spark)), read_landed(spark, data_dir)
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly closes that differ from a stored bar by more than 0.5%."""
    alerts = RevisionAlerts(Warehouse.temporary(spark), read_landed(spark, data_dir))
    return backfill(alerts, read_input(spark, data_dir, "nightly_extracts"))
