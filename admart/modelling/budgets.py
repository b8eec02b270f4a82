"""Spend response curves and budget optimisation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    when,
)

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import (
    clamp,
    comparable_ratio,
    coalesce_zero,
    sum_where,
    sums,
)
from admart.functions.columns import all_not_null, all_positive
from admart.operators.frames import cast_money_to_double
from admart.runtime import materialize

_TOLERANCE = 1e-12


def _aggregate_converting_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Sum spend and conversions by non-null keys, keeping groups where both are positive."""
    totals = (
        df.filter(all_not_null(*keys)).groupBy(*keys).agg(*sums("spend", "conversions"))
    )
    return totals.filter(all_positive("spend", "conversions"))


def fit_response_curves(df: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit log conversions = intercept + elasticity * log spend to each campaign's daily totals.

    An elasticity near 1 means that conversions still scale in proportion to spend.
    """
    x, y = log("spend"), log("conversions")
    has_variance = F.min("conversions") < F.max("conversions")
    curves = (
        _aggregate_converting_groups(df, *CAMPAIGN_KEYS, "ad_date")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            count("*").cast("int").alias("day_count"),
            when(has_variance, regr_intercept(y, x))
            .otherwise(F.max(y))
            .alias("intercept"),
            when(has_variance, regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
            when(has_variance, regr_r2(y, x)).alias("r_squared"),
            (F.min("spend") < F.max("spend")).alias("has_slope"),
        )
    )
    return curves.filter(col("has_slope") & (col("day_count") >= min_days)).drop(
        "has_slope"
    )


def reallocate_budget(
    df: DataFrame, least: float = 0.5, most: float = 1.5
) -> DataFrame:
    """Reallocate a fixed total budget across campaigns to maximise conversions.

    Conversions are assumed to grow with the square root of the budget, and each campaign's budget
    stays between `least` and `most` times its spend. At the optimum, marginal returns are equal
    across all campaigns that are not at a bound. Each campaign's scaling factor is therefore a
    shared multiplier times (conversions / spend)^2, clamped to the bounds.
    """
    if not 0 < least <= 1 <= most:
        raise ValueError("The limits must satisfy 0 < least <= 1 <= most.")
    squared_efficiency = comparable_ratio("conversions", "spend") ** 2
    campaigns = materialize(
        _aggregate_converting_groups(df, *CAMPAIGN_KEYS).withColumn(
            "merit", squared_efficiency
        )
    )
    multiplier = _solve_budget_multiplier(campaigns, least, most)
    factor = clamp(col("merit") * multiplier, least, most)
    return cast_money_to_double(campaigns).select(
        *CAMPAIGN_KEYS,
        "spend",
        "conversions",
        (col("spend") * factor).alias("new_budget"),
        (col("conversions") * sqrt(factor)).alias("expected_conversions"),
    )


def _solve_budget_multiplier(
    campaigns: DataFrame, min_factor: float, max_factor: float
) -> float:
    """Solve for the multiplier that preserves the total budget, with one aggregation per iteration.

    The total is piecewise linear in the multiplier, so Newton's method reaches the exact solution
    in a few iterations. Falls back to bisection when a step would leave the current bracket.
    """
    weighted_merit = col("spend") * col("merit")
    low, high, multiplier = campaigns.agg(
        min_factor / F.max("merit"),
        max_factor / F.min("merit"),
        F.sum("spend") / F.sum(weighted_merit),
    ).first()
    if multiplier is None:
        return 1.0

    while not math.isclose(low, high, rel_tol=_TOLERANCE):
        raw_factor = col("merit") * multiplier
        in_bounds = raw_factor.between(min_factor, max_factor)
        spend_at_min, spend_at_max, unclamped_spend, slope = campaigns.agg(
            coalesce_zero(sum_where(raw_factor < min_factor, "spend")).cast("double"),
            coalesce_zero(sum_where(raw_factor > max_factor, "spend")).cast("double"),
            coalesce_zero(sum_where(in_bounds, "spend")).cast("double"),
            coalesce_zero(sum_where(in_bounds, weighted_merit)),
        ).first()
        available = (
            unclamped_spend
            + spend_at_min * (1 - min_factor)
            - spend_at_max * (max_factor - 1)
        )
        if math.isclose(multiplier * slope, available, rel_tol=_TOLERANCE):
            break
        low, high = (
            (multiplier, high) if multiplier * slope < available else (low, multiplier)
        )
        newton_estimate = available / slope if slope else math.inf
        multiplier = (
            newton_estimate if low < newton_estimate < high else math.sqrt(low * high)
        )
    return multiplier
