"""The warehouse pipeline: load, models, quality gate, factor table, exports.

Each step reads the previous step's stored output and writes its own in a single commit, so an
interrupted run can safely be restarted.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, to_date, upper

from barmart.errors import BadRequestError, DuplicateBarError
from barmart.functions.dates import weekday_number, weekday_on_or_before
from barmart.operators import quality
from barmart.operators.bars import BAR_KEY, stage_bars
from barmart.operators.factor import (
    compute_complete_day_exposure,
    count_duplicates_and_securities,
)
from barmart.operators.loading import (
    admitted_rows,
    to_landing_schema,
    compute_watermarks,
)
from barmart.operators.metrics import build_daily_fact
from barmart.operators.securities import build_dimension
from barmart.operators.sizing import is_large
from barmart.sources.schemas import LANDING
from barmart.sources.scratch import materialize
from barmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WATERMARKS = "raw/high_marks"

_EXAMPLES_IN_ERRORS = 5


def run(
    warehouse: Warehouse,
    extract: DataFrame,
    master: DataFrame,
    *,
    full_refresh: bool = False,
    source: str = "extract",
) -> None:
    """Run the pipeline from extract to exports, tagging the outputs with `source`.

    Raises QualityError if a check fails. Landing, staging, dimension and fact then hold the new
    data for inspection, while the factor table and the exports are left unchanged.
    """
    load = load_full if full_refresh else load_incremental
    load(warehouse, extract, source)
    build_models(warehouse, master)
    publish(warehouse)


def publish(warehouse: Warehouse) -> None:
    """Write the factor table and the exports, only if the stored marts pass the quality gate."""
    check_quality(warehouse)
    _write_factor(warehouse)
    export_marts(warehouse)


def filter_extract(
    extract: DataFrame, tickers: Sequence[str], days: int | None
) -> DataFrame:
    """Filter the extract to `tickers` (all if empty) and its last `days` business days.

    Ticker matching is case-insensitive.
    """
    filtered = extract
    if requested := {ticker.upper() for ticker in tickers}:
        filtered = filtered.filter(upper("ticker").isin(requested))
        found = {
            ticker
            for (ticker,) in filtered.select(upper("ticker")).distinct().collect()
        }
        if unknown := sorted(requested - found):
            raise BadRequestError(f"not in the extract: {', '.join(unknown)}")
    if days is not None:
        if days < 1:
            raise BadRequestError(f"the number of days must be at least 1, not {days}")
        day = to_date("date")
        last_day = extract.agg(weekday_on_or_before(F.max(day))).scalar()
        filtered = filtered.filter(weekday_number(day) > last_day - days)
    return filtered


def load_full(
    warehouse: Warehouse, extract: DataFrame, source: str = "extract"
) -> DataFrame:
    """Overwrite the landing table with the extract, including duplicates."""
    log.info("replacing the landing table with %s", source)
    return warehouse.landing.replace(to_landing_schema(extract), source=source)


def load_incremental(
    warehouse: Warehouse, batches: DataFrame, source: str = "extract"
) -> DataFrame:
    """Append the rows dated after their ticker's watermark, and return them.

    The table is created if it does not exist. Reloading the same batches appends nothing.
    """
    log.info("appending the new rows of %s to the landing table", source)
    watermarks = get_current_watermarks(warehouse)
    appended = warehouse.landing.append(
        admitted_rows(batches, watermarks), source=source
    )
    dates = watermarks.selectExpr("ticker", "high_mark AS date").union(
        appended.select("ticker", "date")
    )
    version = warehouse.landing.version()
    warehouse.table(WATERMARKS).replace(
        compute_watermarks(dates), landing_version=version
    )
    return appended


def get_current_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return the landing table's watermarks, scanning it only if it changed since the last load."""
    watermark_table = warehouse.table(WATERMARKS)
    if watermark_table.tag("landing_version") == warehouse.landing.version():
        return watermark_table.read()
    return materialize(compute_watermarks(warehouse.landing.read_or_empty(LANDING)))


def build_models(
    warehouse: Warehouse,
    master: DataFrame,
    on_written: Callable[[str], None] | None = None,
    instead_of_landing: DataFrame | None = None,
) -> None:
    """Rebuild staging, dimension and fact from the landing table, calling `on_written` after each."""
    landing_df = (
        warehouse.landing.read() if instead_of_landing is None else instead_of_landing
    )
    source = warehouse.landing.tag("source")

    def notify_written(name: str, df: DataFrame) -> DataFrame:
        log.info("rebuilt the %s table", name)
        if on_written:
            on_written(name)
        return df

    staged = notify_written(
        "staging", warehouse.staging.replace(stage_bars(landing_df), source=source)
    )
    securities = build_dimension(staged, master)
    dimension = notify_written(
        "dimension", warehouse.dimension.replace(securities, source=source)
    )
    notify_written("fact", write_fact(warehouse, staged, dimension, source=source))


def write_fact(
    warehouse: Warehouse, staged: DataFrame, dimension: DataFrame, **tags
) -> DataFrame:
    """Overwrite the fact table and return the written rows.

    A large fact is already evenly partitioned by ticker, so each task writes its own files for each
    month. This produces more files, but avoids shuffling the widest rows in the pipeline.
    """
    fact = build_daily_fact(staged, dimension)
    return warehouse.fact.replace(fact, rebalance=not is_large(staged), **tags)


def check_quality(warehouse: Warehouse) -> None:
    """Run the five data quality checks on the stored marts; raise QualityError if any fails."""
    quality.enforce_quality_gate(
        quality.check_marts(warehouse.fact.read(), warehouse.dimension.read())
    )
    log.info("the quality gate passed")


def build_factor(warehouse: Warehouse) -> DataFrame:
    """Rebuild the factor table from the stored fact and return it sorted by beta, descending.

    The fact has not been through the quality gate here, so a duplicate ticker and date raises
    DuplicateBarError before anything is written.
    """
    fact = warehouse.fact.read()
    num_duplicates, num_securities = count_duplicates_and_securities(fact)
    if num_duplicates:
        duplicates = (
            fact.groupBy(*BAR_KEY).count().filter("count > 1").orderBy(*BAR_KEY)
        )
        examples = (
            f"{r.ticker} on {r.trade_date}"
            for r in duplicates.take(_EXAMPLES_IN_ERRORS)
        )
        raise DuplicateBarError(
            f"{num_duplicates} fact row(s) repeat a bar, such as {', '.join(examples)}"
        )
    return _write_factor(warehouse, num_securities).orderBy(
        desc_nulls_last("beta"), "ticker"
    )


def export_marts(warehouse: Warehouse) -> None:
    """Overwrite the Parquet exports of the dimension, fact and factor tables."""
    for name, export in warehouse.exports.items():
        table = warehouse.tables[name]
        export.replace(table.read(), table.tag("source") or "")
        log.info("exported the %s table", name)


def _write_factor(warehouse: Warehouse, num_securities: int | None = None) -> DataFrame:
    exposures = compute_complete_day_exposure(warehouse.fact.read(), num_securities)
    return warehouse.factor.replace(exposures, source=warehouse.fact.tag("source"))
