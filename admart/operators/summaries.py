"""Aggregations of report rows, including the two summaries used by all dimensions and rollups.

Each dimension and rollup is derived from either the platform-day totals or the campaign totals.
A full build therefore reads the feeds three times instead of nine: once for the fact table and
once for each summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import to_money_decimal, sums
from admart.functions.metrics import (
    CORE_MEASURES,
    MONEY_MEASURES,
    SOCIAL_MEASURES,
    social_engagements,
)
from admart.functions.names import classify_objective

_REPORTED_MEASURES = (
    *CORE_MEASURES,
    "conversion_value",
    "video_views",
    "video_watch_25",
    "video_watch_100",
)

SUMMARY_MEASURES = (*_REPORTED_MEASURES, "social_engagements")
SUMMARY_INPUTS = (*GRAIN, *_REPORTED_MEASURES, *SOCIAL_MEASURES)


def measure_sums(rows: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Return exact sums of additive measures, whether money is stored as decimal or double."""
    dtypes = dict(rows.dtypes)

    def resolve_measure(name: str) -> Column | str:
        if name == "social_engagements" and name not in dtypes:
            return social_engagements()
        if name in MONEY_MEASURES and dtypes[name] == "double":
            return to_money_decimal(name)
        return name

    return [F.sum(resolve_measure(name)).alias(name) for name in measures]


def platform_day_totals(rows: DataFrame) -> DataFrame:
    """Aggregate by platform and day, including null dates. Output size is bounded by the date range."""
    return rows.groupBy("platform", "ad_date").agg(
        *measure_sums(rows, SUMMARY_MEASURES)
    )


def campaign_totals(rows: DataFrame) -> DataFrame:
    """Return each campaign's name, objective, ad group count, active date range and totals.

    A renamed campaign uses its lexicographically greatest name, not its latest. `max` on a string
    forces a sort aggregate, so rows are first reduced with a hash aggregate by ad group and name.
    """
    subtotals = rows.groupBy(*AD_GROUP_KEYS, "campaign_name").agg(
        F.min("ad_date").alias("first_active_date"),
        F.max("ad_date").alias("last_active_date"),
        *measure_sums(rows, SUMMARY_MEASURES),
    )
    campaigns = subtotals.groupBy(*CAMPAIGN_KEYS).agg(
        F.max("campaign_name").alias("campaign_name"),
        count_distinct("ad_group_id").alias("ad_group_count"),
        F.min("first_active_date").alias("first_active_date"),
        F.max("last_active_date").alias("last_active_date"),
        *sums(*SUMMARY_MEASURES),
    )
    return campaigns.select("*", classify_objective())


def summarise_campaigns(rows: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return a lightweight `campaign_totals`: name, objective, row count and the requested sums."""
    subtotals = rows.groupBy(*CAMPAIGN_KEYS, "campaign_name").agg(
        count("*").alias("row_count"), *measure_sums(rows, measures)
    )
    campaigns = subtotals.groupBy(*CAMPAIGN_KEYS).agg(
        F.max("campaign_name").alias("campaign_name"), *sums("row_count", *measures)
    )
    return campaigns.select("*", classify_objective())
