"""Forward-fill daily bars, adjust them for corporate actions, and resample them by period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    trunc,
    upper,
    year,
)

from barmart.functions.dates import (
    weekday_date,
    weekday_on_or_after,
    weekday_on_or_before,
)
from barmart.functions.prices import change, is_valid_price, price_or_null
from barmart.functions.windows import (
    ticker_date_window,
    cumulative_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.sizing import repartition_if_large

PERIOD_KINDS = ("week", "month")


def fill_business_days(bars: DataFrame) -> DataFrame:
    """Forward-fill closes for every business day from a ticker's first bar to its last."""
    valid_until = coalesce(
        date_sub(lead("trade_date").over(ticker_date_window()), 1), "trade_date"
    )
    spans = (
        repartition_if_large(bars, "ticker")
        .withColumn("until", valid_until)
        .select(
            "ticker",
            "close",
            col("trade_date").alias("source_date"),
            weekday_on_or_after("trade_date").alias("first"),
            weekday_on_or_before("until").alias("last"),
        )
    )
    return (
        spans.filter("first <= last")
        .withColumn("day", explode(sequence("first", "last")))
        .withColumn("trade_date", weekday_date(col("day")))
        .selectExpr(
            *BAR_KEY, "close", "source_date", "source_date < trade_date AS is_filled"
        )
    )


def get_effective_actions(actions: DataFrame) -> DataFrame:
    """Return the latest valid announcement per uppercased ticker, action type and ex-date."""
    return (
        actions.filter("action_type IN ('split', 'dividend') AND ex_date IS NOT NULL")
        .filter(is_valid_price("amount"))
        .groupBy(upper("ticker").alias("ticker"), "action_type", "ex_date")
        .agg(expr("max(struct(announced_at, action_id, amount)).amount AS amount"))
    )


def adjust_for_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `adj_factor` and `adj_close` for actions between each bar and its ticker's last bar.

    Bars and actions are unioned and sorted per ticker to avoid a range join.
    """
    effective_actions = get_effective_actions(actions).withColumnRenamed(
        "ex_date", "trade_date"
    )
    events = repartition_if_large(
        bars.unionByName(effective_actions, allowMissingColumns=True), "ticker"
    )
    # An action has a null close, so it sorts before the bar on its ex-date.
    forward_window = cumulative_window(ticker_window().orderBy("trade_date", "close"))
    backward_window = cumulative_window(
        ticker_window().orderBy(desc("trade_date"), desc("close"))
    )
    factor = expr("IF(action_type = 'split', 1 / amount, 1 - amount / close_before)")
    applied_factor = expr("IF(factor > 0 AND bars_to_come > 0, factor, 1D)")
    return (
        events.withColumn(
            "close_before", last("close", ignorenulls=True).over(forward_window)
        )
        .withColumns(
            {"factor": factor, "bars_to_come": count("close").over(backward_window)}
        )
        .withColumn("adj_factor", product(applied_factor).over(backward_window))
        .filter("close IS NOT NULL")
        .selectExpr(*bars.columns, "adj_factor", "close * adj_factor AS adj_close")
    )


def roll_up_periods(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars with returns, ignoring invalid opens, highs and lows."""
    valid_prices = {name: price_or_null(name) for name in ("open", "high", "low")}
    period_bars = (
        bars.repartition("ticker")
        .withColumns(valid_prices)
        .withColumn("period_kind", explode(array(*map(lit, PERIOD_KINDS))))
        .groupBy(
            "ticker",
            "period_kind",
            expr("trunc(trade_date, period_kind) AS period_start"),
        )
        .agg(
            expr("min_by(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "trade_date").alias("close"),
            expr("try_sum(IF(volume >= 0, volume, NULL)) AS volume"),
            count("*").alias("bar_count"),
        )
    )
    prev_close = expr(
        "lag(close) OVER (PARTITION BY ticker, period_kind ORDER BY period_start)"
    )
    return period_bars.withColumn("period_return", change("close", prev_close))


def get_month_end_closes(versions: DataFrame) -> DataFrame:
    """Return each ticker's last close of every month.

    Accepts deduplicated bars or all bar versions; either way, the latest version of the last day
    is used. Aggregating directly by month shuffles about 1/20 of the rows.
    """
    last_close = expr("max(struct(trade_date, ingested_at, close)).close AS close")
    return versions.groupBy(
        trunc("trade_date", "month").alias("month_start"), "ticker"
    ).agg(last_close)


def pivot_monthly_returns(monthly_closes: DataFrame) -> DataFrame:
    """Pivot month-end closes to one row per ticker and year, with a return column per month."""
    prev_close = lag("close").over(ticker_window().orderBy("month_start"))
    monthly_returns = [
        expr(
            f"max(close / previous - 1) FILTER (WHERE month(month_start) = {n}) AS m{n:02d}"
        )
        for n in range(1, 13)
    ]
    year_return = change(
        max_by("close", "month_start"), min_by("previous", "month_start")
    )
    return (
        monthly_closes.withColumn("previous", prev_close)
        .groupBy("ticker", year("month_start").alias("trade_year"))
        .agg(*monthly_returns, year_return.alias("year_return"))
    )
