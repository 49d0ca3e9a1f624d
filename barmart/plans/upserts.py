"""Idempotent jobs that update stored tables in place."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barmart.operators.bars import (
    BAR_KEY,
    CLOSE_AND_VOLUME,
    build_daily_bars,
    get_priced_tickers,
)
from barmart.operators.corrections import (
    compute_metric_rows,
    recompute_affected_metrics,
    split_batches,
    resolve_corrections,
)
from barmart.operators.metrics import METRIC_COLUMNS
from barmart.operators.securities import (
    DIMENSION_COLUMNS,
    build_security_history,
    upsert_dimension,
)
from barmart.operators.skew import broadcast_if_small
from barmart.sources.revisions import MergeOnReadTable
from barmart.sources.scratch import materialize
from barmart.sources.table import month_partition
from barmart.sources.warehouse import Warehouse

STABLE_DIMENSION = "marts/dim_security_stable"
SECURITY_HISTORY = "marts/dim_security_history"


def corrected_bars_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("staging/corrected_bars", month_partition("trade_date")),
        BAR_KEY,
    )


def bar_metrics_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("marts/fct_bar_metrics", month_partition("trade_date")), BAR_KEY
    )


def rebuild_bars(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Rebuild the corrected bars table from the landing table."""
    bars = build_daily_bars(landing_df, CLOSE_AND_VOLUME)
    corrected_bars_table(warehouse).replace(bars.withColumn("outcome", lit("kept")))


def upsert_bars(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert batches into the corrected bars, one commit per batch, and return the full table.

    Each commit contains only the bars changed by its batch. The `outcome` column records whether
    a bar was kept, updated or inserted since the last rebuild.
    """
    table = corrected_bars_table(warehouse)
    for batch in split_batches(batches):
        incoming = broadcast_if_small(build_daily_bars(batch, CLOSE_AND_VOLUME))
        table.upsert(resolve_corrections(table.read_keys_of(incoming), incoming))
    return table.read()


def rebuild_metrics(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Rebuild the incremental metrics table from the landing table."""
    bar_metrics_table(warehouse).replace(
        compute_metric_rows(build_daily_bars(landing_df))
    )


def refresh_metrics(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert and return the metric rows whose windows include new or corrected bars."""
    table = bar_metrics_table(warehouse)
    updates = materialize(
        recompute_affected_metrics(table.read(), build_daily_bars(batches))
    )
    table.upsert(updates.drop("reached"))
    return updates.filter("reached").select(*METRIC_COLUMNS)


def apply_corrections(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Upsert corrected bars and metrics, initialising missing tables from the landing table."""
    if not corrected_bars_table(warehouse).table.exists():
        rebuild_bars(warehouse, warehouse.landing.read())
    if not bar_metrics_table(warehouse).table.exists():
        rebuild_metrics(warehouse, warehouse.landing.read())
    upsert_bars(warehouse, batches)
    return refresh_metrics(warehouse, batches)


def compact_corrections(warehouse: Warehouse) -> None:
    """Compact the corrected monthly partitions of bars and metrics, dropping superseded rows."""
    corrected_bars_table(warehouse).compact()
    bar_metrics_table(warehouse).compact()


def update_dimension(
    warehouse: Warehouse, batches: DataFrame, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert new tickers and changes into the stable dimension, preserving surrogate keys.

    The table is initialised from the main dimension, whose keys are reassigned on every run.
    """
    table = warehouse.table(STABLE_DIMENSION)
    existing = (
        table.read() if table.exists() else table.replace(warehouse.dimension.read())
    )
    merged = materialize(
        upsert_dimension(existing, get_priced_tickers(batches), master, changes)
    )
    updates = merged.filter("outcome <> 'kept'").select(*DIMENSION_COLUMNS)
    table.upsert(updates, ["ticker"])
    return merged


def write_security_history(
    warehouse: Warehouse, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite the SCD Type 2 history of security names and sectors."""
    return warehouse.table(SECURITY_HISTORY).replace(
        build_security_history(master, changes)
    )
