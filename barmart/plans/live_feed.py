"""Run the warehouse pipeline from live feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, upper

from barmart.functions.dates import time_slot
from barmart.operators.corrections import split_batches
from barmart.operators.loading import to_landing_schema, with_admitted_flag
from barmart.plans import intake, refresh
from barmart.sources.feed import explode_feed_bars, compute_feed_states
from barmart.sources.scratch import materialize
from barmart.sources.warehouse import Warehouse

FEED_STATES = "audit/feed_states"
RETRY_LIST = "audit/feed_retries"

_SOURCE = "feed"
_DAY_SECONDS = 86_400


def run_from_feed(
    warehouse: Warehouse, responses: DataFrame, master: DataFrame
) -> None:
    """Quarantine invalid responses, load the rest in daily batches, then rebuild and publish once.

    Tickers whose latest call failed are written to the retry list. The run is idempotent: a rerun
    or restart appends only missing rows. Raises QualityError if a check fails.
    """
    parsed = intake.parse_and_quarantine_responses(warehouse, responses)
    states = warehouse.table(FEED_STATES).replace(compute_feed_states(parsed))
    warehouse.table(RETRY_LIST).replace(
        states.filter("feed_state IN ('unserved', 'failing')")
    )
    _load_daily_batches(
        warehouse, explode_feed_bars(parsed).withColumn("ticker", upper("ticker"))
    )
    refresh.build_models(warehouse, master)
    refresh.publish(warehouse)


def _load_daily_batches(warehouse: Warehouse, bars: DataFrame) -> None:
    """Filter all bars by watermark in one pass, then commit one batch per UTC day of feed calls."""
    day_start = timestamp_seconds(time_slot("ingested_at", _DAY_SECONDS) * _DAY_SECONDS)
    batches = bars.withColumns(
        {"fetched_at": col("ingested_at"), "ingested_at": day_start}
    )
    flagged = with_admitted_flag(batches, refresh.get_current_watermarks(warehouse))
    admitted = materialize(flagged.filter("admitted"))
    if not warehouse.landing.exists():
        warehouse.landing.append(to_landing_schema(admitted.limit(0)), source=_SOURCE)
    for batch in split_batches(admitted):
        landing_df = to_landing_schema(
            batch.withColumn("ingested_at", col("fetched_at"))
        )
        warehouse.landing.append(landing_df, source=_SOURCE)
