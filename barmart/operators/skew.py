"""Choose broadcast and skew-handling strategies from the row counts of a join side or its keys.

The counts only affect where rows are processed, never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from barmart.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

# A key with more rows than this is considered hot and is split across several tasks.
HOT_KEY_THRESHOLD = 100_000

# A key outside the 10,000 most frequent holds under 0.01% of the rows, as does each salt bucket
# of a key that is split 10,000 ways.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000
_SAMPLED_ROWS_PER_BUCKET = 100


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    AQE would also switch to a broadcast join, but only after shuffling the other side.
    """
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def find_hot_keys(df: DataFrame, key: Sequence[str], hot_rows: int) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (`lanes`), or None if there are none.

    Counts are estimated from a sample. The result is capped in size and has a broadcast hint.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / hot_rows)
    num_buckets = ceil(count("*") / (hot_rows * fraction))
    hot_keys = (
        df.select(*key)
        .sample(fraction=fraction, seed=0)
        .groupBy(*key)
        .agg(
            count("*").alias("rows"),
            least(num_buckets, lit(_MAX_SALT_BUCKETS)).alias("lanes"),
        )
        .filter("lanes > 1")
        .orderBy(desc("rows"))
        .limit(_MAX_HOT_KEYS)
        .drop("rows")
    )
    collected = hot_keys.toArrow()
    if not collected.num_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(collected, hot_keys.schema))


def route_by_key_size(
    df: DataFrame,
    key: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply `hot` to rows with hot keys and the cheaper `ordinary` to all other rows."""
    hot_keys = find_hot_keys(df, key, hot_rows)
    if hot_keys is None:
        return ordinary(df)
    ordinary_df, hot_df = (
        df.join(hot_keys, list(key), how) for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(hot(hot_df))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    AQE splits a skewed join only if the skew shows in the byte sizes of two plain shuffles.
    Salting covers the remaining cases: an aggregated lookup side, duplicates that compress to
    almost nothing, or narrow rows that each join to a long array.
    """
    key = list(key)
    hot_keys = find_hot_keys(skewed_df, key, hot_rows)
    if hot_keys is None:
        return skewed_df.join(lookup_df, key, how)
    # The partition ID separates exact duplicates and, unlike a random number, is stable on retry.
    salt = xxhash64(*skewed_df.columns, spark_partition_id())
    num_buckets = coalesce("lanes", lit(1))
    salted = skewed_df.join(hot_keys, key, "left").withColumn(
        "lane", pmod(salt, num_buckets)
    )
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    replicated = lookup_df.join(hot_keys, key, "left").withColumn("lane", all_buckets)
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes"), [*key, "lane"], how)
        .drop("lane")
    )
