"""Execution plan checks for scalability: few shuffles, narrow scans and no slow operators."""

import re

import pytest

from barmart.operators.bars import stage_bars
from barmart.operators.metrics import with_indicators
from barmart.queries import models, prices, quality
from barmart.queries.inputs import read_landed
from tests.comparing import get_query_plan


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"- {operator} ", plan))


def test_staging_partially_aggregates_before_single_shuffle(spark, sample_dir):
    plan = get_query_plan(stage_bars(read_landed(spark, sample_dir)))
    assert count("Exchange", plan) == 1
    assert "partial_max" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        prices.business_day_fill,
        prices.period_bars,
        prices.monthly_return_table,
        prices.wilder_rsi,
        prices.exponential_metrics,
        prices.sma_crossovers,
        prices.sma_rule_backtest,
        prices.security_risk_summary,
        prices.yearly_highs_lows,
        quality.quality_violations,
        quality.stale_price_runs,
    ],
)
def test_per_ticker_query_uses_one_scan_two_shuffles_and_no_python(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir))
    assert (count("FileScan", plan), count("Exchange", plan)) == (1, 2)
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        prices.movers_history,
        prices.adjusted_prices,
        prices.sector_turnover_rollup,
        quality.quality_report,
        quality.wild_return_triage,
    ],
)
def test_query_does_not_force_broadcast_of_large_tables(spark, sample_dir, query):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian", get_query_plan(query(no_broadcast_session, sample_dir))
    )


def test_sector_inference_broadcasts_sector_profiles(spark, sample_dir):
    plan = get_query_plan(models.sector_inference(spark, sample_dir))
    assert "hashpartitioning(trade_date" not in plan
    (date_join,) = re.findall(r"\w+Join \[trade_date.*", plan)
    assert date_join.startswith("BroadcastHashJoin") and "BuildRight" in date_join
