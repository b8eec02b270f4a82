"""Analyses of platform-specific measures: video, reach and search signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, when

from admart.feeds import AD_GROUP_KEYS
from admart.functions.arithmetic import (
    coalesce_zero,
    safe_divide,
    sum_where,
    sums,
    sums_or_zero,
)
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null, alias_columns, all_positive
from admart.functions.metrics import CORE_MEASURES, WATCH_MEASURES, ratio_columns
from admart.operators.frames import cast_money_to_double
from admart.operators.rollups import spend_share
from admart.quality.rules import FUNNEL_RULES, QUALITY_SCALE

MAX_FREQUENCY_BUCKET = 6


def compute_video_retention(df: DataFrame) -> DataFrame:
    """Compute each campaign's viewer retention per video quartile and identify the weakest step."""
    count_cols = ("impressions", "video_views", *WATCH_MEASURES)
    campaign_totals = (
        df.filter(all_not_null("campaign_id", *count_cols))
        .groupBy("campaign_id")
        .agg(*sums(*count_cols), *sums_or_zero("spend"))
    )
    retention_rates = {
        int(name.removeprefix("video_watch_")): safe_divide(name, FUNNEL_RULES[name])
        for name in WATCH_MEASURES
    }
    step_structs = [
        when(rate.isNotNull(), struct(rate.alias("share"), lit(step).alias("step")))
        for step, rate in retention_rates.items()
    ]
    return campaign_totals.select(
        "campaign_id",
        "impressions",
        "video_views",
        *ratio_columns("vtr"),
        *alias_columns(
            {f"keep_{step}": rate for step, rate in retention_rates.items()}
        ),
        safe_divide("spend", "video_watch_100").alias("cost_per_completion"),
        least(*step_structs)["step"].alias("weakest_step"),
    )


def compute_frequency_fatigue(df: DataFrame) -> DataFrame:
    """Compute CTR per frequency band and its lift over the ad sets' baseline CTR.

    High-frequency ad sets differ from the others. `ctr_lift` controls for this by comparing a
    band's clicks with those expected from the same ad sets' CTR across all bands.
    """
    impressions = col("impressions")
    is_valid = col("reach").between(1, impressions) & col("clicks").between(
        0, impressions
    )
    band = least(expr("impressions div reach"), lit(MAX_FREQUENCY_BUCKET)).cast("int")
    ad_set_bands = (
        df.filter(all_not_null(*AD_GROUP_KEYS) & is_valid)
        .groupBy(*AD_GROUP_KEYS, band.alias("frequency_band"))
        .agg(count("*").alias("row_count"), *sums("impressions", "clicks"))
    )
    ad_set_window = Window.partitionBy(*AD_GROUP_KEYS)
    baseline_ctr = safe_divide(
        F.sum("clicks").over(ad_set_window), F.sum("impressions").over(ad_set_window)
    )
    band_totals = (
        ad_set_bands.withColumn("expected_clicks", impressions * baseline_ctr)
        .groupBy("frequency_band")
        .agg(
            count("*").alias("ad_set_count"),
            *sums("row_count", "impressions", "clicks", "expected_clicks"),
        )
    )
    return band_totals.select(
        "frequency_band",
        "row_count",
        "ad_set_count",
        "impressions",
        "clicks",
        *ratio_columns("ctr"),
        "expected_clicks",
        safe_divide("clicks", "expected_clicks").alias("ctr_lift"),
    )


def _has_quality_score() -> Column:
    return col("quality_score").between(QUALITY_SCALE.low, QUALITY_SCALE.high)


def compute_costs_by_quality_score(df: DataFrame) -> DataFrame:
    """Compute spend, spend share and KPIs by month and quality score (0 if missing or invalid)."""
    score = when(_has_quality_score(), col("quality_score")).otherwise(0).cast("int")
    totals = (
        df.filter(all_not_null("ad_date"))
        .groupBy(month_start(), score.alias("score"))
        .agg(count("*").alias("row_count"), *sums(*CORE_MEASURES, "conversion_value"))
    )
    output_cols = (
        "month_start",
        "score",
        "row_count",
        "spend",
        *ratio_columns("ctr", "cpc", "cpa", "roas"),
    )
    return cast_money_to_double(
        totals.select(*output_cols, spend_share("month_start").alias("spend_share"))
    )


def estimate_search_headroom(df: DataFrame) -> DataFrame:
    """Estimate each campaign's impression share and its results at 100% share.

    Shares and scores cannot be averaged directly. Each row is first divided by its own impression
    share, and quality scores are weighted by impressions.
    """
    share = col("search_impression_share")
    impressions = col("impressions")
    has_score = _has_quality_score()

    def sum_at_full_share(name: str) -> Column:
        return F.sum(safe_divide(coalesce_zero(name), share))

    estimates = {
        "eligible_impressions": sum_at_full_share("impressions"),
        "impression_share": safe_divide(
            F.sum(impressions), sum_at_full_share("impressions")
        ),
        "full_share_spend": sum_at_full_share("spend"),
        "full_share_conversions": sum_at_full_share("conversions"),
        "weighted_quality_score": safe_divide(
            sum_where(has_score, impressions.cast("double") * col("quality_score")),
            sum_where(has_score, impressions),
        ),
    }
    return cast_money_to_double(
        df.filter(
            all_not_null("campaign_id")
            & all_positive(impressions, share)
            & (share <= 1)
        )
        .groupBy("campaign_id")
        .agg(
            *sums_or_zero("impressions", "spend", "conversions"),
            *alias_columns(estimates),
        )
    )
