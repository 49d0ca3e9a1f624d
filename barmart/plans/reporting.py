"""Generate reports from the built marts and serve on-demand requests. Neither modifies those marts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from barmart.errors import BadRequestError
from barmart.operators import requests as run_requests
from barmart.operators.bars import build_daily_bars, filter_valid_rows
from barmart.operators.correlation import strongest_pairs
from barmart.operators.coverage import compute_covered_spans
from barmart.operators.reports import (
    MOVER_COLUMNS,
    movers_sort_order,
    movers,
    filter_latest_day,
    format_report_lines,
    get_ticker_series,
)
from barmart.sources.revisions import MergeOnReadTable
from barmart.sources.scratch import materialize
from barmart.sources.warehouse import Warehouse

REPORTED_PAIRS = 5
MOVERS_REPORT = "top_movers"


class Reports(NamedTuple):
    movers: DataFrame
    pairs: DataFrame
    series: DataFrame


def request_exposure_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("marts/fct_request_exposure"), ["request_id"]
    )


def rejected_requests_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse.table("audit/rejected_requests"), ["request_id"])


def read_latest_movers(warehouse: Warehouse) -> DataFrame:
    """Return the latest day's movers, reading only the fact table's latest monthly partition."""
    return movers(
        filter_latest_day(warehouse.fact.read_last_part()), warehouse.dimension.read()
    )


def write_movers(warehouse: Warehouse, movers_df: DataFrame) -> DataFrame:
    """Overwrite the movers report, largest move first, and return its rows."""
    movers_df = materialize(movers_df)
    warehouse.write_report(
        MOVERS_REPORT, movers_df.orderBy(*movers_sort_order()).select(*MOVER_COLUMNS)
    )
    return movers_df


def write_reports(warehouse: Warehouse, ticker: str) -> Reports:
    """Write the latest day's movers, the most correlated pairs and one ticker's series as CSV."""
    fact = warehouse.fact.read()
    movers_df = write_movers(warehouse, read_latest_movers(warehouse))
    pairs = materialize(
        strongest_pairs(fact.filter("daily_return IS NOT NULL"), REPORTED_PAIRS)
    )
    warehouse.write_report("correlated_pairs", pairs)
    series = get_ticker_series(fact, ticker)
    warehouse.write_report("price_series", series)
    return Reports(movers_df, pairs, series)


def print_report(warehouse: Warehouse, ticker: str) -> DataFrame:
    """Write the reports, print the movers, pairs and movers file path, and return the lines."""
    reports = write_reports(warehouse, ticker)
    lines = format_report_lines(reports.movers, reports.pairs)
    for (line,) in lines.orderBy("line_no").select("line").toLocalIterator():
        print(line)
    print(f"\nThe movers were written to {warehouse.report_path(MOVERS_REPORT)}")
    return lines


def size_requests(
    warehouse: Warehouse, landing_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Validate requests, store the rejections, and compute the extract size of each valid request."""
    spans = materialize(compute_covered_spans(filter_valid_rows(landing_df)))
    validated, _ = _validate_and_store_rejections(warehouse, requests, spans)
    return run_requests.compute_extract_sizes(validated, spans)


def serve_requests(
    warehouse: Warehouse, landing_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Run the quality gate and factor model per request, upsert the results by ID, and return them.

    A rejected request is stored with its reason. It does not block other requests or affect the
    results of earlier ones.
    """
    return _process_requests(warehouse, landing_df, requests)[0]


def serve_request(
    warehouse: Warehouse,
    tickers: Sequence[str],
    days: int | None,
    request_id: int | None = None,
) -> DataFrame:
    """Serve one request for `tickers` (all if empty) from the landing table; raise if rejected.

    `request_id` defaults to the highest stored ID plus one.
    """
    if request_id is None:
        request_id = _next_request_id(warehouse)
    request = warehouse.spark.createDataFrame(
        [(request_id, list(tickers), days)],
        "request_id bigint, tickers array<string>, n_days int",
    )
    exposures, rejections = _process_requests(
        warehouse, warehouse.landing.read(), request
    )
    rejection = rejections.first()
    if rejection and rejection.unknown_tickers:
        raise BadRequestError(f"no bars for: {', '.join(rejection.unknown_tickers)}")
    if rejection:
        raise BadRequestError(f"the number of days must be at least 1, not {days}")
    return exposures


def _process_requests(
    warehouse: Warehouse, landing_df: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert and return the exposures and rejections for these requests."""
    histories = materialize(
        run_requests.build_close_histories(build_daily_bars(landing_df))
    )
    validated, rejections = _validate_and_store_rejections(
        warehouse, requests, histories
    )
    exposures = run_requests.compute_request_exposures(validated, histories)
    return request_exposure_table(warehouse).upsert(exposures), rejections


def _validate_and_store_rejections(
    warehouse: Warehouse, requests: DataFrame, universe: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate requests and upsert the rejections; return the validation results and rejections."""
    validated = materialize(run_requests.validate_requests(requests, universe))
    return validated, rejected_requests_table(warehouse).upsert(
        run_requests.get_rejections(validated)
    )


def _next_request_id(warehouse: Warehouse) -> int:
    tables = (
        request_exposure_table(warehouse).table,
        rejected_requests_table(warehouse).table,
    )
    ids = (
        table.read_or_empty("request_id bigint").select("request_id")
        for table in tables
    )
    return DataFrame.union(*ids).select(zeroifnull(F.max("request_id")) + 1).first()[0]
