"""Check that operators for large or skewed groups match their single-task equivalents."""

import random
import statistics

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from barmart.operators import ranking, skew, timeline
from tests.building import make_df, utc_timestamp, collect_sorted_rows
from tests.comparing import assert_same_rows, get_query_plan

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture(scope="module")
def spread_out(spark):
    """A session with AQE coalescing disabled, so small data spans partitions like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def values() -> list[tuple[str, int]]:
    rng = random.Random(0)
    return [
        (rng.choice(["HOT", "HOT", *"ABCD"]), rng.randrange(40)) for _ in range(301)
    ]


@pytest.fixture(scope="module")
def events(spread_out):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["HOT", "HOT", *"ABC"]),
            utc_timestamp(rng.randrange(90) / 200),
            n % 17 + n // 40,
        )
        for n in range(400)
    ]
    return make_df(spread_out, "ticker string, instant timestamp, value int", rows)


def test_row_numbers_are_consecutive_across_partitions(spread_out, values):
    df = make_df(spread_out, KEY_VALUE_SCHEMA, values)
    numbered_df = ranking.with_row_number(df, ["key", "value"], "number")
    expected = [(number, *pair) for number, pair in enumerate(sorted(values), 1)]
    assert collect_sorted_rows(numbered_df, "number", "key", "value") == expected


def test_medians_are_exact_for_groups_that_span_partitions(spread_out, values):
    ranked_df = ranking.with_group_position(
        make_df(spread_out, KEY_VALUE_SCHEMA, values), ["key"], ["value"]
    )
    medians_df = ranked_df.groupBy("key").agg(ranking.exact_median("value"))
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(value for row_key, value in values if row_key == key)
        for key, _ in values
    }


def test_find_hot_keys_returns_only_keys_above_threshold(spread_out, values):
    df = make_df(spread_out, KEY_VALUE_SCHEMA, values)
    assert collect_sorted_rows(skew.find_hot_keys(df, ["key"], hot_rows=70)) == [
        ("HOT", 2)
    ]
    assert skew.find_hot_keys(df, ["key"], hot_rows=150) is None


@pytest.mark.parametrize(("max_rows", "marked"), [(301, True), (300, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(
    spread_out, values, max_rows, marked
):
    df = make_df(spread_out, KEY_VALUE_SCHEMA, values)
    assert (
        "broadcast" in get_query_plan(skew.broadcast_if_small(df, max_rows), "extended")
    ) == marked


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spread_out, values, how):
    skewed_df = make_df(spread_out, KEY_VALUE_SCHEMA, [*values, (None, 1)])
    lookup_df = make_df(
        spread_out, "key string, label string", [("HOT", "hot"), ("A", "a"), ("Z", "z")]
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], how, hot_rows=10)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spread_out):
    duplicates_df = spread_out.range(4_000, numPartitions=40).selectExpr(
        "IF(id >= 0, 'HOT', '') AS key"
    )
    lookup_df = make_df(spread_out, KEY_VALUE_SCHEMA, [("HOT", 1)]).hint("merge")
    joined_df = skew.salted_join(
        duplicates_df, lookup_df, ["key"], "left", hot_rows=100
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 4_000 / 2


def test_running_max_propagates_across_time_slices(events):
    rows = collect_sorted_rows(events)

    def get_max(ticker, predicate):
        return max(
            (
                value
                for row_ticker, ts, value in rows
                if row_ticker == ticker and predicate(ts)
            ),
            default=None,
        )

    expected = {
        (t, ts, get_max(t, ts.__gt__), get_max(t, ts.__ge__)) for t, ts, _ in rows
    }
    assert collect_sorted_rows(timeline.running_max(events)) == sorted(expected)


def test_hot_key_version_history_matches_window_implementation(events):
    records_df = events.selectExpr(
        "ticker",
        "IF(value = 3, NULL, instant) AS valid_from",
        "value AS priority",
        "struct(nullif(value % 3, 0) AS level) AS state",
    )
    windowed_df = timeline.build_version_history(records_df, ["ticker"])
    assert_same_rows(
        timeline.build_version_history(records_df, ["ticker"], hot_rows=120),
        windowed_df,
    )
    assert windowed_df.filter(isnull("valid_to")).count() == 4
