"""Metrics by platform, objective and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_format,
    grouping,
    lit,
    row_number,
    when,
)

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import safe_divide, sum_where, sums
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null
from admart.functions.metrics import CORE_MEASURES, ratio_columns
from admart.functions.names import classify_objective
from admart.operators.frames import cast_money_to_double

EVERY_VALUE, UNDATED = "ALL", "undated"

_MEASURES = (*CORE_MEASURES, "conversion_value")


def aggregate_campaign_months(df: DataFrame) -> DataFrame:
    """Sum measures per campaign and month, and add the campaign's objective.

    Undated rows are grouped under a null month. A single scan provides both the sums and the names
    used to classify the objective. `tracked_spend` is the spend of rows that report revenue, and
    `is_first` flags exactly one row per campaign.
    """
    name_totals = df.groupBy(*CAMPAIGN_KEYS, month_start(), "campaign_name").agg(
        *sums(*_MEASURES),
        sum_where(all_not_null("conversion_value"), "spend").alias("tracked_spend")
    )
    monthly_totals = name_totals.groupBy(*CAMPAIGN_KEYS, "month_start").agg(
        F.max("campaign_name").alias("campaign_name"),
        *sums(*_MEASURES, "tracked_spend")
    )
    month_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("month_start")
    lifetime_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    campaign_cols = {
        "campaign_name": F.max("campaign_name").over(lifetime_window),
        "is_first": row_number().over(month_window) == 1,
    }
    return monthly_totals.withColumns(campaign_cols).select("*", classify_objective())


def compute_subtotals(df: DataFrame) -> DataFrame:
    """Compute a metrics cube over platform, objective and month, with subtotals labelled ALL.

    A campaign has one platform and one objective, so it can only be double-counted across months.
    Counting its first month gives exact distinct counts, so the cube can run on a small
    pre-aggregated table.
    """
    month = coalesce(date_format("month_start", "yyyy-MM"), lit(UNDATED)).alias(
        "ad_month"
    )
    segment_totals = (
        aggregate_campaign_months(df)
        .groupBy("platform", "campaign_objective", month)
        .agg(
            count("*").alias("running"),
            count_if("is_first").alias("new"),
            *sums(*_MEASURES)
        )
    )
    dimensions = ("platform", "campaign_objective", "ad_month")
    campaign_count = when(grouping("ad_month") == 1, F.sum("new")).otherwise(
        F.sum("running")
    )
    cube = segment_totals.cube(*dimensions).agg(
        campaign_count.alias("campaign_count"), *sums(*_MEASURES)
    )
    dimension_cols = [
        coalesce(name, lit(EVERY_VALUE)).alias(name) for name in dimensions
    ]
    metric_cols = (
        "campaign_count",
        "spend",
        "conversions",
        *ratio_columns("ctr", "cpa", "roas"),
    )
    return cast_money_to_double(cube.select(*dimension_cols, *metric_cols))


def compute_revenue_coverage(df: DataFrame) -> DataFrame:
    """Compute the share of spend with tracked revenue, and ROAS, by objective and month."""
    totals = (
        aggregate_campaign_months(df)
        .filter(all_not_null("month_start"))
        .groupBy("campaign_objective", "month_start")
        .agg(
            *sums("spend", "tracked_spend"), F.sum("conversion_value").alias("revenue")
        )
    )
    return cast_money_to_double(totals).withColumns(
        {
            "coverage": safe_divide("tracked_spend", "spend"),
            "tracked_roas": safe_divide("revenue", "tracked_spend"),
            "blended_roas": safe_divide("revenue", "spend"),
        }
    )
