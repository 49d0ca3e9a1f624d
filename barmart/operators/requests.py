"""Batch processing of run requests, each a list of tickers and a number of business days.

Requests are processed as DataFrame rows rather than in a loop. They are skewed: a few cover the
whole universe, and a third of them may name the same ticker. Lookup tables joined on ticker are
therefore materialized beforehand, which lets adaptive query execution split skewed partitions,
and full histories are fetched with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    every,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barmart.functions.dates import weekday_date, weekday_number, weekday_on_or_before
from barmart.functions.prices import change, is_extreme_return
from barmart.operators.bars import BAR_KEY, get_latest_versions
from barmart.operators.factor import ALPHA_PLACES, BETA_PLACES, fit_market_model
from barmart.operators.skew import salted_join
from barmart.operators.timeline import running_max
from barmart.sources.scratch import materialize

# Lookback in business days for requests that do not specify one.
DEFAULT_DAYS = 600

ACCEPTED = "ok"

# Each request row joins to a ticker's full history, so use far fewer rows per task than usual.
_HISTORIES_PER_TASK = 5_000
_UNIVERSE_SHARDS = 4_096


def validate_requests(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """Validate each request and add its `status`, `unknown` tickers and `first_day`.

    `universe` holds the `last_date` of every ticker that has a bar. A requested ticker must match
    one of them exactly; null tickers count as unknown.
    """
    unknown_tickers = (
        _explode_tickers(requests.select("request_id", "tickers"))
        .join(universe, "ticker", "left_anti")
        .groupBy("request_id")
        .agg(expr("sort_array(collect_list(struct(ticker)).ticker) AS unknown"))
    )
    last_day = universe.agg(weekday_on_or_before(F.max("last_date"))).scalar()
    status = (
        when(col("n_days") < 1, "bad_days")
        .when(isnotnull("unknown"), "unknown_ticker")
        .otherwise(ACCEPTED)
    )
    return requests.join(unknown_tickers, "request_id", "left").select(
        "request_id",
        "tickers",
        (last_day + 1 - coalesce("n_days", lit(DEFAULT_DAYS))).alias("first_day"),
        expr("coalesce(unknown, array()) AS unknown"),
        status.alias("status"),
    )


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their status and unknown tickers."""
    rejected = validated.filter(col("status") != ACCEPTED)
    return rejected.selectExpr("request_id", "status", "unknown AS unknown_tickers")


def compute_extract_sizes(validated: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the bar count, ticker count and date range of each accepted request.

    Counts come from the materialized output of `compute_covered_spans`, without reading the bars.
    """
    accepted = _filter_accepted(validated)
    requested_spans = _explode_tickers(accepted).join(spans, "ticker")
    sizes = (
        requested_spans.unionByName(_expand_to_universe(accepted, spans))
        .filter("last >= first_day")
        .withColumn("first", greatest("first", "first_day"))
        .groupBy("request_id")
        .agg(
            expr("sum(last - first + 1) AS bars"),
            count_distinct("ticker").alias("securities"),
            weekday_date(F.min("first")).alias("first_date"),
            weekday_date(F.max("last")).alias("last_date"),
        )
    )
    default_count = when(col("status") == ACCEPTED, 0)
    return validated.join(sizes, "request_id", "left").select(
        "request_id",
        "status",
        size("unknown").cast("long").alias("unknown_tickers"),
        coalesce("bars", default_count).alias("bar_rows"),
        coalesce("securities", default_count).alias("ticker_count"),
        "first_date",
        "last_date",
    )


def build_close_histories(bars: DataFrame) -> DataFrame:
    """Return each ticker's `last_date`, sorted business day numbers (`days`) and their `closes`."""
    entry = when(isnotnull("day"), struct("day", "close"))
    entries = sort_array(collect_list(entry)).alias("entries")
    return (
        bars.withColumn("day", weekday_number("trade_date"))
        .repartition("ticker")
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last_date"), entries)
        .selectExpr(
            "ticker", "last_date", "entries.day AS days", "entries.close AS closes"
        )
    )


def compute_request_exposures(validated: DataFrame, histories: DataFrame) -> DataFrame:
    """Evaluate the quality gate and fit the factor model for each accepted request.

    Each request uses its own market returns. Closes are shuffled as one array per request and
    ticker, and are exploded only to feed aggregations.
    """
    request_tickers = _resolve_request_tickers(
        _filter_accepted(validated), histories.select("ticker")
    )
    series = materialize(
        salted_join(
            request_tickers, histories, ["ticker"], "inner", _HISTORIES_PER_TASK
        )
        .selectExpr("*", "size(filter(days, day -> day >= first_day)) - 1 AS length")
        .filter("length > 0")
        .selectExpr(
            "request_id",
            "ticker",
            "slice(days, -length, length) AS day",
            "slice(closes, -length, length) AS close",
            "slice(closes, -length - 1, length) AS previous",
        )
        .hint("rebalance", "request_id")
    )
    market_returns = materialize(_compute_request_markets(series))
    returns_with_market = _unpack_returns(
        series.join(market_returns, "request_id")
    ).withColumn("market", expr("get(markets, day - first_day)"))
    fitted = fit_market_model(
        returns_with_market, ["request_id", "ticker", "gate_passed"]
    )
    return fitted.select(
        "request_id",
        "ticker",
        "gate_passed",
        col("return_count").alias("complete_days"),
        when(col("gate_passed"), F.round("beta", BETA_PLACES)).alias("beta"),
        when(col("gate_passed"), F.round("alpha", ALPHA_PLACES)).alias("alpha_daily"),
    )


def get_closes_as_of_request(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest close as of request time and its final value, per request and ticker."""
    normalized_requests = requests.selectExpr(
        "request_id",
        "requested_at AS instant",
        "transform(tickers, t -> upper(t)) AS tickers",
    )
    universe = versions.select("ticker").distinct()
    request_tickers = materialize(
        _resolve_request_tickers(normalized_requests, universe).filter(
            "ticker IS NOT NULL"
        )
    )

    # Clamp earlier ingestion timestamps to the first request time, so most of the history is
    # aggregated to one row per ticker before the shuffle.
    first_requested_at = requests.agg(F.min("requested_at")).scalar()
    events = versions.select(
        "ticker",
        greatest("ingested_at", first_requested_at).alias("instant"),
        struct("trade_date", "ingested_at", "close").alias("value"),
    ).unionByName(request_tickers.select("ticker", "instant"), allowMissingColumns=True)
    as_of_closes = materialize(
        request_tickers.join(
            running_max(events), ["instant", "ticker"], "left"
        ).selectExpr(
            "request_id", "ticker", "so_far.trade_date", "so_far.close AS known_close"
        )
    )
    # Safe to broadcast: there is at most one row per calendar day.
    matched_dates = broadcast(as_of_closes.select("trade_date").distinct())
    latest_versions = get_latest_versions(
        versions.join(matched_dates, "trade_date", "left_semi")
    )
    return salted_join(as_of_closes, latest_versions, BAR_KEY, "left").selectExpr(
        "request_id", *BAR_KEY, "known_close", "close AS final_close"
    )


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") == ACCEPTED).select(
        "request_id", "tickers", "first_day"
    )


def _explode_tickers(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ticker."""
    return requests.withColumn("ticker", explode(array_distinct("tickers"))).drop(
        "tickers"
    )


def _expand_to_universe(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """Join each request with a null or empty ticker list to every row of `universe`.

    Joining on a shard key spreads each request's output across many tasks.
    """
    sharded_universe = universe.withColumn(
        "shard", pmod(xxhash64("ticker"), _UNIVERSE_SHARDS)
    )
    request_shards = requests.filter("tickers IS NULL OR size(tickers) = 0").selectExpr(
        "*", f"explode(sequence(0L, {_UNIVERSE_SHARDS - 1})) AS shard"
    )
    return request_shards.join(sharded_universe, "shard").drop("shard", "tickers")


def _resolve_request_tickers(requests: DataFrame, universe: DataFrame) -> DataFrame:
    return _explode_tickers(requests).unionByName(
        _expand_to_universe(requests, universe)
    )


def _unpack_returns(series: DataFrame) -> DataFrame:
    array_cols = ("day", "close", "previous")
    other_cols = [name for name in series.columns if name not in array_cols]
    exploded = series.select(*other_cols, inline(arrays_zip(*array_cols)))
    return exploded.select(
        *other_cols, "day", change("close", "previous").alias("daily_return")
    )


def _compute_request_markets(series: DataFrame) -> DataFrame:
    """Compute each request's quality gate result and daily market returns.

    The `markets` array starts at `first_day` and holds nulls for incomplete days.
    """
    by_request_day = _unpack_returns(series).groupBy("request_id", "day")
    daily_stats = by_request_day.agg(
        count("*").alias("present"),
        avg("daily_return").alias("market"),
        every(~is_extreme_return("daily_return")).alias("sane"),
    )
    request_stats = daily_stats.groupBy("request_id").agg(
        every("sane").alias("gate_passed"),
        F.min("day").alias("first_day"),
        sort_array(collect_list(struct("day", "present", "market"))).alias("days"),
    )
    # Forward-fill each market return up to the next day with returns, so the array has no gaps.
    forward_fill_sql = """flatten(transform(days, (tally, place) -> array_repeat(
        IF(tally.present = count, tally.market, NULL),
        coalesce(get(days, place + 1).day - tally.day, 1))))"""
    return request_stats.join(
        series.groupBy("request_id").count(), "request_id"
    ).selectExpr(
        "request_id", "gate_passed", "first_day", f"{forward_fill_sql} AS markets"
    )
