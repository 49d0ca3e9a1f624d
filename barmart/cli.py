"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barmart.errors import BarmartError, MissingTableError
from barmart.plans import (
    intake,
    live_feed,
    recovery,
    refresh,
    reporting,
    schedule,
    upserts,
)
from barmart.queries.catalog import all_queries
from barmart.session import build_session
from barmart.sources import schemas
from barmart.sources.inputs import read_external_files
from barmart.sources.warehouse import Warehouse
from barmart.streaming.boards import CurrentMetrics, MoversBoard
from barmart.streaming.loads import HighWatermarkLoad, LatestBars
from barmart.streaming.monitors import DeliverySessions, QualityMonitor, RevisionAlerts
from barmart.streaming.runner import StreamJob

log = logging.getLogger("barmart")

WAREHOUSE_VARIABLE = "BARMART_WAREHOUSE"

_SIMPLE_STREAM_JOBS = (
    HighWatermarkLoad,
    LatestBars,
    CurrentMetrics,
    QualityMonitor,
    DeliverySessions,
)
_STREAM_JOBS = {
    job.name: job for job in (*_SIMPLE_STREAM_JOBS, MoversBoard, RevisionAlerts)
}

# Maps each Parquet input option to its read schema and a description for the help text.
_INPUTS = {
    "extract": (schemas.LANDING, "bars"),
    "master": (schemas.SECURITY_MASTER, "the master list of securities"),
    "changes": (schemas.SECURITY_CHANGES, "edits of the master list"),
    "actions": (schemas.CORPORATE_ACTIONS, "split and dividend notices"),
    "responses": (schemas.FEED_RESPONSES, "the live feed's responses"),
    "requests": (schemas.RUN_REQUESTS, "run requests"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 on invalid input or a failed quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except (BarmartError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=40)
    return 0


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Load an extract, rebuild the marts, run quality checks, estimate betas and export."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.run(
        warehouse,
        refresh.filter_extract(_read(spark, args, "extract"), args.tickers, args.days),
        _read(spark, args, "master"),
        full_refresh=args.full_refresh,
        source=args.extract,
    )
    row_counts = (table.read().count() for table in (warehouse.fact, warehouse.factor))
    log.info("published %d fact rows and the betas of %d securities", *row_counts)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the landing table with an extract (first weekday task)."""
    schedule.load_task(Warehouse(spark, args.warehouse), args.extract)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the staging, dimension and fact tables from landing (second weekday task)."""
    schedule.transform_task(Warehouse(spark, args.warehouse), args.master)


def _run_weekday_tasks(spark: SparkSession, args: Namespace) -> None:
    """Run both weekday tasks in order, retrying each on failure."""
    warehouse = Warehouse(spark, args.warehouse)
    schedule.run_weekday_job(warehouse, args.extract, args.master, args.retry_delay)


def _check_quality(spark: SparkSession, args: Namespace) -> None:
    """Run the quality gate on the stored marts."""
    refresh.check_quality(Warehouse(spark, args.warehouse))


def _build_factor_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the factor table from the stored fact table and list it ordered by beta."""
    return refresh.build_factor(Warehouse(spark, args.warehouse))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the movers and most correlated pairs; write them and one ticker's series as CSV."""
    reporting.print_report(Warehouse(spark, args.warehouse), args.ticker)


def _run_universe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality gate and estimate betas for a ticker universe, using it as the market."""
    warehouse = Warehouse(spark, args.warehouse)
    return reporting.serve_request(warehouse, args.tickers, args.days, args.request_id)


def _run_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality gate and estimate betas for every request in a table."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = _read(spark, args, "requests")
    return reporting.serve_requests(warehouse, warehouse.landing.read(), requests)


def _ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Append new bars from live feed responses and quarantine invalid responses."""
    warehouse = Warehouse(spark, args.warehouse)
    bars = intake.ingest_feed(warehouse, _read(spark, args, "responses"))
    refresh.load_incremental(warehouse, bars, args.responses)


def _run_feed_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from live feed responses to exports and list the tickers to retry."""
    responses, master = (_read(spark, args, name) for name in ("responses", "master"))
    live_feed.run_from_feed(Warehouse(spark, args.warehouse), responses, master)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the landing table into valid and quarantined rows."""
    warehouse = Warehouse(spark, args.warehouse)
    intake.validate_rows(warehouse, warehouse.landing.read())


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a repaired landing extract that passes the quality gate and list the repairs."""
    warehouse = Warehouse(spark, args.warehouse)
    actions = _read(spark, args, "actions")
    return intake.repair_landing(warehouse, warehouse.landing.read(), actions)


def _run_repair_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from repaired bars after a quality gate failure, then check and export."""
    actions, master = (_read(spark, args, name) for name in ("actions", "master"))
    recovery.run_repaired(Warehouse(spark, args.warehouse), actions, master)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the landing table without superseded rows, partitioned by month."""
    warehouse = Warehouse(spark, args.warehouse)
    intake.compact_landing(warehouse, warehouse.landing.read())


def _apply_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert late-arriving bars and corrections and list the metric rows that change."""
    warehouse = Warehouse(spark, args.warehouse)
    return upserts.apply_corrections(warehouse, _read(spark, args, "extract"))


def _compact_corrections(spark: SparkSession, args: Namespace) -> None:
    """Compact accumulated corrections into their monthly partitions to keep reads fast."""
    upserts.compact_corrections(Warehouse(spark, args.warehouse))


def _update_securities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stable dimension in place, preserving its ids, and rewrite its history."""
    warehouse = Warehouse(spark, args.warehouse)
    extract, master, changes = (
        _read(spark, args, n) for n in ("extract", "master", "changes")
    )
    upserts.write_security_history(warehouse, master, changes)
    return upserts.update_dimension(warehouse, extract, master, changes)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a streaming job that updates a table from bar files arriving in a directory."""
    job = _create_stream_job(Warehouse(spark, args.warehouse), args)
    job.start(args.inbox, args.every, args.batch_bytes).awaitTermination()
    try:
        return job.result()
    except MissingTableError:
        log.info("no file has arrived in %s yet", args.inbox)
        return None


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _list_unused_dirs(spark: SparkSession, args: Namespace) -> None:
    """List directories from old versions and aborted writes that can be expired."""
    for path in Warehouse(spark, args.warehouse).unused_folders():
        print(path)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return all_queries()[args.name](spark, args.data)


def _read(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    path = getattr(args, name)
    if not path:
        raise BarmartError(f"this job needs --{name}")
    return read_external_files(spark, path, _INPUTS[name][0])


def _create_stream_job(warehouse: Warehouse, args: Namespace) -> StreamJob:
    if args.name == MoversBoard.name:
        return MoversBoard(warehouse, _read(warehouse.spark, args, "master"))
    if args.name == RevisionAlerts.name:
        return RevisionAlerts(warehouse, warehouse.landing.read())
    return _STREAM_JOBS[args.name](warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmart", description="A warehouse of daily price bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, *inputs: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for option in inputs:
            help_text = f"Parquet files of {_INPUTS[option][1]}"
            sub.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return sub

    run = add_command("run", _run_pipeline, "extract", "master")
    run.add_argument(
        "--full-refresh", action="store_true", help="replace instead of appending"
    )
    add_command("load", _load, "extract")
    add_command("transform", _transform, "master")
    weekday = add_command("weekday", _run_weekday_tasks, "extract", "master")
    weekday.add_argument(
        "--retry-delay", type=float, default=schedule.RETRY_DELAY_SECONDS, metavar="SEC"
    )
    add_command("check", _check_quality)
    factor = add_command("factor", _build_factor_table)
    add_command("report", _report).add_argument(
        "--ticker", required=True, help="whose series to write"
    )
    universe = add_command("universe", _run_universe)
    universe.add_argument(
        "--request-id", type=int, help="to store it under (default: the next)"
    )
    serve = add_command("serve", _run_requests, "requests")
    add_command("feed", _ingest_feed, "responses")
    add_command("feed-run", _run_feed_pipeline, "responses", "master")
    add_command("validate", _validate)
    repair = add_command("repair", _repair, "actions")
    add_command("repair-run", _run_repair_pipeline, "actions", "master")
    add_command("compact", _compact)
    correct = add_command("correct", _apply_corrections, "extract")
    add_command("settle", _compact_corrections)
    securities = add_command(
        "securities", _update_securities, "extract", "master", "changes"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, metavar="PATH", help="where the files arrive"
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute' (default: until caught up)"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="per micro-batch (default: all there is)"
    )
    stream.add_argument(
        "--master", metavar="PATH", help="the master list, for the movers board"
    )
    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    add_command("unused", _list_unused_dirs)

    location = os.environ.get(WAREHOUSE_VARIABLE)
    for sub in subparsers.choices.values():
        help_text = f"the warehouse's folder (default: ${WAREHOUSE_VARIABLE})"
        sub.add_argument(
            "--warehouse", default=location, required=not location, help=help_text
        )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of input tables"
    )

    for sub in (run, universe):
        sub.add_argument(
            "--tickers", nargs="*", default=[], help="only these (default: all)"
        )
        sub.add_argument("--days", type=int, help="only the last so many business days")
    for sub in (
        factor,
        universe,
        serve,
        repair,
        correct,
        securities,
        stream,
        sql,
        query,
    ):
        sub.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        sub.add_argument(
            "--output", metavar="PATH", help="write all rows to this new folder"
        )
    return parser
