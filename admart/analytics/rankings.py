"""Campaign and ad group rankings and comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, row_number, when

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS
from admart.functions.arithmetic import (
    comparable_ratio,
    safe_divide,
    sums,
    sums_or_zero,
)
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null, all_positive
from admart.functions.metrics import CORE_MEASURES
from admart.operators.frames import cast_money_to_double, explode_records
from admart.operators.ordering import with_running_totals

# An ad group gets the first tier whose threshold exceeds the cumulative spend percentage before it.
SPEND_TIERS = {"A": 80, "B": 95}
LAST_TIER = "C"


def rank_campaigns_by_roas(
    df: DataFrame, top_n: int = 10, min_spend: int = 100
) -> DataFrame:
    """Return the `top_n` best and worst campaigns by ROAS for each platform and month.

    Spark also applies the `row_number` limit before the shuffle, so a month's task receives only
    the top rows of each input partition.
    """
    eligible_campaigns = (
        df.filter(all_not_null("ad_date", "campaign_id"))
        .groupBy(*CAMPAIGN_KEYS, month_start())
        .agg(*sums("spend"), F.sum("conversion_value").alias("revenue"))
        .filter((col("spend") >= min_spend) & all_not_null("revenue"))
        .withColumn("roas", comparable_ratio("revenue", "spend"))
    )
    sort_scores = [
        {"side": lit("best"), "score": -col("roas")},
        {"side": lit("worst"), "score": col("roas")},
    ]
    rank_window = Window.partitionBy("platform", "month_start", "side")
    rank = row_number().over(rank_window.orderBy("score", desc("spend"), "campaign_id"))
    ranked = eligible_campaigns.select("*", explode_records(sort_scores)).withColumn(
        "place", rank
    )
    return cast_money_to_double(ranked.filter(col("place") <= top_n)).select(
        "platform",
        "month_start",
        "side",
        "place",
        "campaign_id",
        "spend",
        "revenue",
        "roas",
    )


def assign_efficiency_quadrants(df: DataFrame) -> DataFrame:
    """Assign each campaign a quadrant by comparing its CPA and CTR with its platform's."""
    campaign_totals = (
        df.filter(all_not_null("campaign_id", *CORE_MEASURES))
        .groupBy(*CAMPAIGN_KEYS)
        .agg(*sums(*CORE_MEASURES))
        .filter(all_positive("impressions", "spend", "conversions"))
    )
    ctr = safe_divide("clicks", "impressions")
    cpa = comparable_ratio("spend", "conversions")
    platform_benchmarks = (
        campaign_totals.groupBy("platform")
        .agg(*sums(*CORE_MEASURES))
        .select("platform", ctr.alias("platform_ctr"), cpa.alias("platform_cpa"))
    )
    low_cpa = cpa <= col("platform_cpa")
    high_ctr = ctr >= col("platform_ctr")
    quadrant = (
        when(low_cpa & high_ctr, "strong")
        .when(low_cpa, "cheap")
        .when(high_ctr, "clicked")
    )
    return campaign_totals.join(broadcast(platform_benchmarks), "platform").select(
        *CAMPAIGN_KEYS,
        col("spend").cast("double"),
        ctr.alias("ctr"),
        cpa.alias("cpa"),
        "platform_ctr",
        "platform_cpa",
        quadrant.otherwise("weak").alias("quadrant"),
    )


def compute_spend_concentration(df: DataFrame) -> DataFrame:
    """Rank ad groups globally by spend, with cumulative shares and an ABC tier."""
    ad_group_totals = (
        df.filter(all_not_null(*AD_GROUP_KEYS))
        .groupBy(*AD_GROUP_KEYS)
        .agg(*sums_or_zero("spend", "conversions"))
        .filter(all_positive("spend"))
    )
    ranked = with_running_totals(
        ad_group_totals,
        order=[desc("spend"), *AD_GROUP_KEYS],
        values={"rows": lit(1), "spend": "spend", "conversions": "conversions"},
    )
    preceding_spend = col("running_spend") - col("spend")
    tier_exprs = [
        when(preceding_spend * 100 < col("total_spend") * percentage, tier)
        for tier, percentage in SPEND_TIERS.items()
    ]
    return ranked.select(
        *AD_GROUP_KEYS,
        col("spend").cast("double"),
        col("running_rows").alias("spend_rank"),
        safe_divide("running_spend", "total_spend").alias("running_spend_share"),
        safe_divide("running_conversions", "total_conversions").alias(
            "running_conversion_share"
        ),
        coalesce(*tier_exprs, lit(LAST_TIER)).alias("tier"),
    )
