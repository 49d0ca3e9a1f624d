"""Infer a security's sector from its market-model residuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    zeroifnull,
)

from barmart.functions.prices import clamp
from barmart.operators.bars import BAR_KEY
from barmart.operators.factor import MIN_RETURNS, with_residuals
from barmart.operators.ranking import with_row_number
from barmart.operators.skew import broadcast_if_small
from barmart.sources.scratch import materialize

# Residuals are clipped to this many standard errors so that no single day dominates.
_MAX_SCORE = 3.0


def infer_sectors(
    returns: DataFrame,
    security_master: DataFrame,
    holdout_every: int = 5,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Predict a sector for unlabelled tickers, and for held-out ones to measure accuracy.

    A sector's profile is the daily mean residual of its training tickers. Each ticker is assigned
    the sector with the most similar profile, or the largest sector if its dates overlap with none.
    Profiles have one row per sector and day, so they are broadcast if small enough to avoid
    shuffling the residuals.
    """
    clipped_residual = clamp(zeroifnull("z_score"), -_MAX_SCORE, _MAX_SCORE).alias(
        "own"
    )
    residuals = materialize(
        with_residuals(returns, min_returns).select(*BAR_KEY, clipped_residual)
    )
    labels = (
        residuals.select("ticker").distinct().join(security_master, "ticker", "left")
    )
    labelled_first = [isnull("sector"), "ticker"]
    numbered = with_row_number(
        labels.select("ticker", "sector"), labelled_first, "number"
    )
    is_training = isnotnull("sector") & (col("number") % holdout_every != 0)
    lookup = broadcast_if_small(numbered)
    training = lookup.filter(is_training)
    to_predict = numbered.filter(~is_training)

    profiles = broadcast_if_small(
        residuals.join(training, "ticker")
        .groupBy("trade_date", "sector")
        .agg(avg("own").alias("profile"))
    )
    # Normalise by the profile's L2 norm only, so matches with more overlapping days weigh more.
    similarity = expr(
        "try_divide(sum(own * profile), sqrt(sum(profile * profile))) AS likeness"
    )
    best_matches = (
        residuals.join(lookup.filter(~is_training), "ticker", "left_semi")
        .join(profiles, "trade_date")
        .groupBy("ticker", "sector")
        .agg(similarity)
        .groupBy("ticker")
        .agg(expr("max(struct(round(likeness, 9), sector)).sector AS closest"))
    )
    largest_sector = (
        training.groupBy("sector")
        .count()
        .selectExpr("max(struct(count, sector)).sector")
    )
    return to_predict.join(best_matches, "ticker", "left").select(
        "ticker",
        col("sector").alias("master_sector"),
        coalesce("closest", largest_sector.scalar()).alias("predicted_sector"),
    )
