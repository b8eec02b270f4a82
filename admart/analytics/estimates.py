"""Sketch-based approximations of metrics whose exact computation would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from admart.feeds import GRAIN
from admart.functions.calendar import calendar_day_window, month_start
from admart.functions.columns import all_not_null, all_positive
from admart.functions.metrics import RATIOS
from admart.functions.sketches import distinct_sketch
from admart.operators.frames import explode_records

COST_RATIOS = ("cpc", "cpm", "cpa")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_active_ad_groups(
    df: DataFrame, window_lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate the distinct ad groups with spend in each trailing window, per platform and day.

    Builds one HyperLogLog sketch per day, then unions the daily sketches over each window.
    """
    daily_sketches = (
        df.filter(all_not_null(*GRAIN) & all_positive("spend"))
        .groupBy("platform", "ad_date")
        .agg(
            count("*").alias("row_count"),
            distinct_sketch("campaign_id", "ad_group_id").alias("sketch"),
        )
    )
    estimates = {
        f"ad_groups_{length}d": hll_sketch_estimate(
            hll_union_agg("sketch").over(
                calendar_day_window("platform").rangeBetween(1 - length, 0)
            )
        )
        for length in window_lengths
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def estimate_cost_quantiles(df: DataFrame) -> DataFrame:
    """Per platform and month: the spread of what clicks, impressions and conversions cost."""
    costs = [
        {"metric": lit(name), "cost": RATIOS[name].column()} for name in COST_RATIOS
    ]
    quantiles = percentile_approx("cost", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        df.filter(all_not_null("ad_date") & all_positive("spend"))
        .select("platform", month_start(), explode_records(costs))
        .filter(all_positive("cost"))
        .groupBy("platform", "month_start", "metric")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
