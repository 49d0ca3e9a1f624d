"""Replay the quality gate as of the end of each load day.

Rebuilding the fact table for each day would cost O(days * rows). A new bar version affects only
the adjacent returns, so one pass per ticker computes the daily deltas to the gate's counts.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, unix_date, zeroifnull

from barmart.functions.dates import utc_date
from barmart.functions.prices import MAX_ABS_RETURN
from barmart.functions.windows import cumulative_window
from barmart.operators.bars import BAR_KEY, filter_valid_rows
from barmart.operators.packing import map_series, pack_series

_COUNTS = ("fact_rows", "duplicate_days", "wild_returns", "offending_tickers")


def replay_gate(raw_bars: DataFrame) -> DataFrame:
    """Return the fact table's row and violation counts as of the end of each UTC ingestion day."""
    load_day = unix_date(utc_date("ingested_at")).alias("load_day")
    # Deduplicate frequently polled bars to one version per load day before the shuffle.
    versions = (
        filter_valid_rows(raw_bars.withColumn("spelling", col("ticker")))
        .groupBy(*BAR_KEY, "spelling", load_day)
        .agg(expr("max(struct(ingested_at, close)).close AS close"))
    )
    schema = "load_day int, " + ", ".join(f"{name} long" for name in _COUNTS)
    deltas = map_series(
        pack_series(versions, ("load_day", "spelling", "close")),
        _compute_daily_deltas,
        schema,
    )
    # An unpartitioned window is safe here because its input has only one row per calendar day.
    running_window = cumulative_window(Window.orderBy("load_day"))
    totals = (
        F.sum(zeroifnull(name)).over(running_window).alias(name) for name in _COUNTS
    )
    return (
        deltas.unionByName(raw_bars.select(load_day), allowMissingColumns=True)
        .groupBy("load_day")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        .select(date_from_unix_date("load_day").alias("ingest_date"), *totals)
        .withColumn("gate_passed", col("offending_tickers") == 0)
    )


def _compute_daily_deltas(batch: pd.DataFrame) -> pd.DataFrame:
    """Return the change in each count per load day, summed over the batch's tickers."""
    deltas = []
    for row in batch.itertuples():
        fields = row.load_day, row.day, row.spelling, row.close
        prev_counts = (0,) * len(_COUNTS)
        for load_day, counts in _replay_versions(
            sorted(zip(*(field.tolist() for field in fields)))
        ):
            deltas.append(
                (load_day, *(curr - prev for curr, prev in zip(counts, prev_counts)))
            )
            prev_counts = counts
    deltas_pdf = pd.DataFrame(deltas, columns=["load_day", *_COUNTS])
    return deltas_pdf.groupby("load_day", as_index=False).sum()


def _replay_versions(
    versions: Iterable[tuple[int, int, str, float]],
) -> Iterator[tuple[int, tuple]]:
    """Upsert one ticker's bar versions into a sorted list, yielding counts after each load day."""
    sorted_bars = []
    closes = {}
    bars_per_day = Counter()
    n_duplicates = n_outliers = 0
    for load_day, day_versions in groupby(versions, key=lambda version: version[0]):
        for _, day, raw_ticker, close in day_versions:
            if (day, raw_ticker) in closes:
                index = bisect_left(sorted_bars, (day, closes[day, raw_ticker]))
                n_outliers -= _outlier_count_delta(sorted_bars, index)
                del sorted_bars[index]
            else:
                bars_per_day[day] += 1
                n_duplicates += bars_per_day[day] == 2
            closes[day, raw_ticker] = close
            index = bisect_left(sorted_bars, (day, close))
            sorted_bars.insert(index, (day, close))
            n_outliers += _outlier_count_delta(sorted_bars, index)
        yield load_day, (
            len(sorted_bars),
            n_duplicates,
            n_outliers,
            int(n_duplicates + n_outliers > 0),
        )


def _outlier_count_delta(sorted_bars: list[tuple[int, float]], index: int) -> int:
    """Return the change in the number of extreme returns from including the bar at `index`."""

    def count_outliers(bars: list[tuple[int, float]]) -> int:
        return sum(abs(b[1] / a[1] - 1) > MAX_ABS_RETURN for a, b in pairwise(bars))

    previous = sorted_bars[max(index - 1, 0) : index]
    following = sorted_bars[index + 1 : index + 2]
    return count_outliers([*previous, sorted_bars[index], *following]) - count_outliers(
        previous + following
    )
