"""The five dashboard rollups.

Inputs are the summaries from `admart.operators.summaries`: `days` is `platform_day_totals` and
`campaigns` is `campaign_totals`. Keys and attributes are derived from the grouping columns, so they
are computed once per group and no dimension join is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from admart.feeds import GOOGLE
from admart.functions.arithmetic import safe_divide, sums
from admart.functions.calendar import date_key
from admart.functions.columns import all_not_null
from admart.functions.keys import platform_key
from admart.functions.metrics import (
    CORE_MEASURES,
    EFFICIENCY_RATIOS,
    RATIOS,
    metric_columns,
)
from admart.operators.star import campaign_attributes, platform_attributes
from admart.operators.summaries import SUMMARY_MEASURES

# Metrics of the campaign and platform-day rollups, in column order.
ROLLUP_METRICS = (
    *CORE_MEASURES,
    "conversion_value",
    "video_views",
    "social_engagements",
    *EFFICIENCY_RATIOS,
    "aov",
    "revenue_per_click",
    "cpv",
    "vtr",
    "hook_rate",
    "hold_rate",
    "video_completion_rate",
    "social_engagement_rate",
)
PLATFORM_METRICS = tuple(name for name in ROLLUP_METRICS if name != "revenue_per_click")
HEADLINE_METRICS = (*CORE_MEASURES, "conversion_value", "ctr", "cpa", "roas")


def spend_share(*partition_by: str) -> Column:
    """Return a row's share of its group's spend, or of total spend if no columns are given.

    This uses a window, so apply it only to groups with few rows, such as platforms or objectives.
    """
    return safe_divide("spend", F.sum("spend").over(Window.partitionBy(*partition_by)))


def overall_rollup(days: DataFrame) -> DataFrame:
    """Build the single-row scorecard.

    `blended_roas` divides the revenue tracked by one platform by the spend of all platforms, so it
    understates the return. `google_roas` is the like-for-like figure.
    """
    is_google = col("platform") == GOOGLE.platform
    totals = days.agg(
        *sums(*CORE_MEASURES, "conversion_value"),
        F.sum(when(is_google, col("conversion_value")).otherwise(0)).alias(
            "google_revenue"
        ),
        F.sum(when(is_google, col("spend")).otherwise(0)).alias("google_spend"),
    )
    return totals.select(
        col("spend").alias("total_spend"),
        col("conversions").alias("total_conversions"),
        col("impressions").alias("total_impressions"),
        col("clicks").alias("total_clicks"),
        col("conversion_value").alias("total_revenue"),
        *[
            RATIOS[name].column().alias(f"blended_{name}")
            for name in ("cpa", "ctr", "cpc")
        ],
        safe_divide("google_revenue", "google_spend").alias("google_roas"),
        RATIOS["roas"].column().alias("blended_roas"),
    )


def platform_rollup(days: DataFrame) -> DataFrame:
    """Return each platform's metrics for the whole period, with its share of total spend."""
    platforms = days.groupBy("platform").agg(*sums(*SUMMARY_MEASURES))
    return platforms.select(
        *platform_attributes(),
        *metric_columns(PLATFORM_METRICS),
        spend_share().alias("spend_pct_of_total"),
    )


def platform_day_rollup(days: DataFrame) -> DataFrame:
    """Return each platform's daily metrics and share of daily spend, excluding null dates."""
    return days.filter(all_not_null("ad_date")).select(
        platform_key(),
        date_key("ad_date").alias("date_key"),
        "platform",
        "ad_date",
        *metric_columns(ROLLUP_METRICS),
        spend_share("ad_date").alias("spend_pct_of_day"),
    )


def campaign_rollup(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's metrics for the whole period, with its share of total spend.

    The grand total is a scalar subquery, because a window would move every campaign into one task.
    As a result, `campaigns` is read twice.
    """
    total_spend = campaigns.agg(F.sum("spend")).scalar()
    return campaigns.select(
        *campaign_attributes(),
        *metric_columns(ROLLUP_METRICS),
        safe_divide("spend", total_spend).alias("spend_pct_of_total"),
    )


def objective_rollup(campaigns: DataFrame) -> DataFrame:
    """Return each campaign objective's metrics across platforms, with its share of total spend."""
    objectives = campaigns.groupBy("campaign_objective").agg(*sums(*SUMMARY_MEASURES))
    return objectives.select(
        "campaign_objective",
        *metric_columns(HEADLINE_METRICS),
        spend_share().alias("spend_pct_of_total"),
    )
