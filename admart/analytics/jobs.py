"""Jobs that run the analyses on the raw feeds in `source_dir`."""

from pyspark.sql import DataFrame, SparkSession

from admart.analytics import (
    delivery,
    estimates,
    naming,
    rankings,
    segments,
    trends,
    watchlists,
)
from admart.feeds import FACEBOOK, GOOGLE, TIKTOK
from admart.plans.model import MARTS_LAYER
from admart.sources.tables import read_ad_rows
from admart.sources.warehouse import Warehouse


def kpi_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute metrics for every combination of the platform, objective and month filters."""
    return segments.compute_subtotals(read_ad_rows(spark, source_dir))


def revenue_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of spend with tracked revenue, and compare tracked and blended ROAS."""
    return segments.compute_revenue_coverage(read_ad_rows(spark, source_dir))


def campaign_objective(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every campaign name by keyword, showing which match multiple objectives."""
    return naming.classify_campaign_names(read_ad_rows(spark, source_dir))


def campaign_name_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 campaign name history, to attribute spend to the name used at the time."""
    versions = naming.build_name_history(read_ad_rows(spark, source_dir))
    return Warehouse(spark, warehouse_dir).replace(
        MARTS_LAYER, "dim_campaign_history", versions
    )


def same_campaign_across_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match campaigns by name across platforms, and flag the platform with the lowest CPA."""
    return naming.find_cross_platform_names(read_ad_rows(spark, source_dir))


def name_word_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report performance by campaign name word, showing gaps in the objective rules."""
    return naming.aggregate_by_name_word(read_ad_rows(spark, source_dir))


def campaign_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link campaigns across renames, relaunches and platforms, and aggregate each family."""
    return naming.build_campaign_families(read_ad_rows(spark, source_dir))


def campaign_roas_leaders(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Rank each month's best and worst Google campaigns by return on ad spend."""
    return rankings.rank_campaigns_by_roas(
        read_ad_rows(spark, source_dir, [GOOGLE]), places
    ).drop("platform")


def campaign_efficiency_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each campaign a quadrant by CPA and CTR, relative to its platform."""
    return rankings.assign_efficiency_quadrants(read_ad_rows(spark, source_dir))


def spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all ad groups by spend, to show how concentrated spend and conversions are."""
    return rankings.compute_spend_concentration(read_ad_rows(spark, source_dir))


def monthly_spend_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project each platform's monthly spend to month end and compare it with the previous month."""
    return trends.compute_spend_pacing(read_ad_rows(spark, source_dir))


def rolling_campaign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each campaign's rolling KPIs over the trailing 7 and 28 days."""
    return trends.compute_rolling_kpis(read_ad_rows(spark, source_dir))


def week_over_week_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute week-over-week changes in each ad group's spend and CPA."""
    return trends.compute_weekly_changes(read_ad_rows(spark, source_dir))


def efficiency_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each month's change in conversions per unit of spend."""
    return trends.decompose_efficiency_changes(read_ad_rows(spark, source_dir))


def launch_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track ad group cohorts by week since launch, to measure performance decay."""
    return trends.build_launch_cohorts(read_ad_rows(spark, source_dir))


def video_retention_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report viewer retention by video quartile for each TikTok campaign."""
    return delivery.compute_video_retention(read_ad_rows(spark, source_dir, [TIKTOK]))


def frequency_fatigue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how Facebook CTR declines as ad frequency increases."""
    return delivery.compute_frequency_fatigue(
        read_ad_rows(spark, source_dir, [FACEBOOK])
    )


def quality_score_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report Google spend and cost metrics by quality score."""
    return delivery.compute_costs_by_quality_score(
        read_ad_rows(spark, source_dir, [GOOGLE])
    )


def impression_share_headroom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each Google campaign's results at 100% impression share."""
    return delivery.estimate_search_headroom(read_ad_rows(spark, source_dir, [GOOGLE]))


def wasted_spend_streaks(
    spark: SparkSession, source_dir: str, min_days: int = 7
) -> DataFrame:
    """Find ad groups with consecutive days of spend and zero conversions."""
    return watchlists.find_zero_conversion_streaks(
        read_ad_rows(spark, source_dir), min_days
    )


def spend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days on which a campaign's spend is far above or below its trailing median."""
    return watchlists.detect_spend_anomalies(read_ad_rows(spark, source_dir))


def approx_active_ad_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate for each day the number of ad groups with spend in the trailing 7 and 28 days."""
    return estimates.estimate_active_ad_groups(read_ad_rows(spark, source_dir))


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give monthly benchmarks for the cost of clicks, impressions and conversions."""
    return estimates.estimate_cost_quantiles(read_ad_rows(spark, source_dir))
