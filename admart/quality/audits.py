"""Audits of report rows for rate mismatches, reporting gaps, and orphaned or inconsistent IDs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    lower,
    regexp_replace,
    row_number,
    sort_array,
    when,
)

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, FACEBOOK, GOOGLE, GRAIN
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null
from admart.functions.metrics import RATIOS, Ratio
from admart.operators.conform import RawFeeds, conform
from admart.operators.frames import explode_records, union_all
from admart.operators.joins import lookup_join, with_group_totals
from admart.runtime import materialize


@dataclass(frozen=True)
class ReportedRate:
    """A platform-reported rate and its tolerance against the recomputed value."""

    column: str
    recomputed: Ratio
    allowed_gap: float

    def comparison(self) -> dict[str, Column]:
        """Return the metric name, absolute difference (null if not comparable) and tolerance."""
        abs_diff = F.abs(col(self.column) - self.recomputed.column())
        return {
            "metric": lit(self.column),
            "gap": when(col(self.recomputed.denominator) > 0, abs_diff),
            "allowed_gap": lit(self.allowed_gap),
        }


_FREQUENCY = Ratio(
    "frequency", "impressions", "reach", "impressions per person reached"
)

# The tolerance is one unit in the last decimal place that the platform reports.
REPORTED_RATES = {
    FACEBOOK: (ReportedRate("frequency", _FREQUENCY, 0.01),),
    GOOGLE: (
        ReportedRate("ctr", RATIOS["ctr"], 0.0001),
        ReportedRate("avg_cpc", RATIOS["cpc"], 0.01),
    ),
}


def count_rate_mismatches(raw_feeds: RawFeeds) -> DataFrame:
    """Count mismatches between reported and recomputed rates by platform, metric and month."""
    comparisons_df = union_all(
        conform(feed, raw_feeds[feed])
        .filter(all_not_null("ad_date"))
        .select(
            "platform",
            month_start(),
            explode_records(rate.comparison() for rate in rates),
        )
        for feed, rates in REPORTED_RATES.items()
    )
    gap = col("gap")
    return (
        comparisons_df.filter(all_not_null("gap"))
        .groupBy("platform", "metric", "month_start")
        .agg(
            count("*").alias("compared_rows"),
            count_if(isnan(gap) | (gap > col("allowed_gap"))).alias("mismatched_rows"),
            F.max(when(~isnan(gap), gap)).alias("max_gap"),
        )
    )


def find_reporting_gaps(ads_df: DataFrame) -> DataFrame:
    """Find date gaps per ad group and count the outage days, when the whole feed has no data.

    An ad group's distinct dates are bounded by the calendar and fit in an array, so one shuffle is
    enough. Numbering each platform's reporting dates lets outage days be counted by subtraction,
    which avoids a range join.
    """
    reported_df = ads_df.filter(all_not_null(*GRAIN))
    ad_group_dates_df = reported_df.groupBy(*AD_GROUP_KEYS).agg(
        sort_array(collect_set("ad_date")).alias("days")
    )
    next_dates = F.slice("days", 2, array_size("days"))
    date_pairs = arrays_zip(col("days").alias("before"), next_dates.alias("after"))
    gaps_df = (
        ad_group_dates_df.select(*AD_GROUP_KEYS, inline(date_pairs))
        .withColumn("missing_days", datediff("after", "before") - 1)
        .filter(col("missing_days") > 0)
    )

    date_index = row_number().over(Window.partitionBy("platform").orderBy("ad_date"))
    feed_dates_df = (
        reported_df.select("platform", "ad_date")
        .distinct()
        .withColumn("number", date_index)
    )
    for boundary in ("before", "after"):
        index_df = broadcast(
            feed_dates_df.toDF("platform", boundary, f"number_{boundary}")
        )
        gaps_df = gaps_df.join(index_df, ["platform", boundary])

    days_with_reports = col("number_after") - col("number_before") - 1
    return gaps_df.select(
        *AD_GROUP_KEYS,
        date_add("before", 1).alias("gap_start"),
        date_sub("after", 1).alias("gap_end"),
        "missing_days",
        (col("missing_days") - days_with_reports).alias("outage_days"),
    )


def find_orphan_revisions(ads_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Find revisions whose campaign or date is not in the raw data, once per missing dimension."""
    revisions_df = restated_df.select(
        "platform", "revision_id", "ad_date", "campaign_id"
    ).distinct()
    campaigns_df = (
        ads_df.select(*CAMPAIGN_KEYS).distinct().withColumn("dim_campaign", lit(True))
    )
    dates_df = ads_df.select("ad_date").distinct().withColumn("dim_date", lit(True))
    joined_df = lookup_join(revisions_df, campaigns_df, CAMPAIGN_KEYS).join(
        broadcast(dates_df), "ad_date", "left"
    )

    missing_dimensions = [
        when(all_not_null(column) & isnull(dimension), dimension)
        for dimension, column in (
            ("dim_campaign", "campaign_id"),
            ("dim_date", "ad_date"),
        )
    ]
    missing_in = explode(array_compact(array(*missing_dimensions))).alias("missing_in")
    return joined_df.select(
        "platform", "revision_id", missing_in, "ad_date", "campaign_id"
    )


def find_campaign_id_variants(ads_df: DataFrame) -> DataFrame:
    """Find campaign IDs that differ only in case, surrounding whitespace or leading zeros."""
    normalized_id = regexp_replace(lower("campaign_id"), r"\A\s*0*|\s+\z", "").alias(
        "plain_id"
    )
    campaigns_df = (
        ads_df.filter(all_not_null("campaign_id"))
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.sum("spend").cast("double").alias("spend"),
            F.min("ad_date").alias("first_date"),
            F.max("ad_date").alias("last_date"),
        )
    )
    variant_counts_df = with_group_totals(
        materialize(campaigns_df.select("*", normalized_id)),
        ["platform", "plain_id"],
        {"spellings": (F.sum, lit(1))},
        spread_by=["campaign_id"],
    )
    return variant_counts_df.filter(col("spellings") > 1)
