"""Repair bars that fail the quality gate and record each change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    map_concat,
    product,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from barmart.functions.prices import (
    PRICE_COLUMNS,
    MAX_ABS_RETURN,
    change,
    is_extreme_return,
)
from barmart.functions.windows import (
    preceding_window,
    ticker_date_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.reshaping import adjust_for_actions, get_effective_actions

# Number of subsequent bars required to confirm a new price level.
CONFIRMING_BARS = 3

# Rounding error from rescaling two closes could push a return at the quality gate's threshold
# over it, so such returns are reduced by this fraction.
_ROUNDING_TOLERANCE = 1e-13

_FINDINGS_SCHEMA = "map<date, struct<repair: string, step: double>>"


def repair_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each bar's `repair` type and the `scale` that adjusts it to the current price level.

    Prices are first adjusted for reported splits. A close that still has an extreme return
    relative to the ticker's last accepted close is classified as:

    - spike: one of the next three closes reverts to near that level; the bar is excluded
    - unconfirmed: fewer than three closes follow; the bar is excluded
    - level_break: the new level persists, e.g. after an unreported split; earlier bars are
      multiplied by its `step`

    `scale` is null for excluded bars, and `repair` is null for bars without an extreme return.
    """
    next_closes = (
        lead("adj_close", n + 1).over(ticker_date_window())
        for n in range(CONFIRMING_BARS)
    )
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    bar = struct("trade_date", *value_cols, "adj_factor", "adj_close", "next_closes")
    classified = (
        adjust_for_actions(bars, _filter_splits(actions))
        .withColumn("next_closes", array(*next_closes))
        .groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("history"))
        .withColumn("findings", _detect_anomalies(col("history")))
        .select("ticker", "findings", inline("history"))
        .select(*bars.columns, "adj_factor", expr("findings[trade_date] AS found"))
    )
    step_factor = product("found.step").over(
        preceding_window(ticker_window().orderBy(desc("trade_date")))
    )
    is_accepted = isnull("found") | isnotnull("found.step")
    scale = when(is_accepted, col("adj_factor") * coalesce(step_factor, lit(1.0)))
    return classified.select(*bars.columns, scale.alias("scale"), "found.*")


def to_extract(repaired: DataFrame) -> DataFrame:
    """Drop excluded bars, then rescale the rest and convert them to the landing schema."""
    scale = col("scale")
    return repaired.filter(scale.isNotNull()).select(
        "ticker",
        col("trade_date").cast("timestamp_ntz").alias("date"),
        *((col(name) * scale).alias(name) for name in PRICE_COLUMNS),
        rint(try_divide("volume", scale)).try_cast("long").alias("volume"),
        "ingested_at",
    )


def get_level_changes(repaired: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the date, `cause` and back-adjustment `factor` of applied splits and level breaks."""
    date_ranges = repaired.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    splits = (
        get_effective_actions(_filter_splits(actions))
        .join(date_ranges, "ticker")
        .filter("ex_date > first_date AND ex_date <= last_date")
        .selectExpr(
            "ticker",
            "ex_date AS trade_date",
            "'split' AS cause",
            "1 / amount AS factor",
        )
    )
    return splits.union(
        repaired.filter("repair = 'level_break'").select(*BAR_KEY, "repair", "step")
    )


def _filter_splits(actions: DataFrame) -> DataFrame:
    return actions.filter("action_type = 'split'")


def _detect_anomalies(history: Column) -> Column:
    """Compare each of a ticker's bars to the last accepted close and return anomalies by date."""

    def make_finding(repair: str | None, step: Column | None) -> Column:
        return struct(lit(repair).alias("repair"), lit(step).alias("step"))

    def update_state(state: Column, bar: Column) -> Column:
        level = state["level"]
        close = bar["adj_close"]
        next_closes = bar["next_closes"]
        bar_return = coalesce(change(close, level), lit(0.0))
        at_threshold = F.abs(bar_return) > MAX_ABS_RETURN - _ROUNDING_TOLERANCE
        finding = (
            when(
                ~is_extreme_return(bar_return),
                when(
                    at_threshold,
                    make_finding(None, 1 + bar_return * _ROUNDING_TOLERANCE),
                ),
            )
            .when(
                exists(next_closes, lambda c: ~is_extreme_return(change(c, level))),
                make_finding("spike", None),
            )
            .when(exists(next_closes, isnull), make_finding("unconfirmed", None))
            .otherwise(make_finding("level_break", try_divide(close, level)))
        )
        updated_findings = map_concat(
            state["findings"], create_map(bar["trade_date"], finding)
        )
        new_level = when(isnull(finding["step"]), level).otherwise(close)
        return when(
            isnull(finding), _make_scan_state(close, state["findings"])
        ).otherwise(_make_scan_state(new_level, updated_findings))

    initial_state = _make_scan_state(
        lit(None).cast("double"), create_map().cast(_FINDINGS_SCHEMA)
    )
    return aggregate(history, initial_state, update_state)["findings"]


def _make_scan_state(level: Column, findings: Column) -> Column:
    return struct(level.alias("level"), findings.alias("findings"))
