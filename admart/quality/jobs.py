"""Jobs that report, audit and quarantine invalid data in the tables under `source_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from admart.feeds import GRAIN, PLATFORMS
from admart.operators.conform import ad_rows
from admart.operators.frames import cast_money_to_double, union_all
from admart.quality import audits, file_audits, listings, profile
from admart.quality.checks import AcceptedValues
from admart.quality.quarantine import SPLIT_COUNTS_SCHEMA, QUARANTINE_LAYER, split_feed
from admart.runtime import in_parallel, create_local_dataframe
from admart.sources.deliveries import read_deliveries
from admart.sources.tables import (
    DELIVERIES_TABLE,
    read_ad_rows,
    read_raw_feeds,
    read_restated_rows,
)
from admart.sources.warehouse import Warehouse


def dq_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every required key or core measure that is missing from a report row."""
    return listings.find_missing_values(read_ad_rows(spark, source_dir))


def dq_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every measure and ratio outside its allowed range."""
    return listings.find_out_of_range_values(read_ad_rows(spark, source_dir))


def dq_funnel_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every funnel rule violation, such as more clicks than impressions."""
    return listings.find_funnel_violations(read_ad_rows(spark, source_dir))


def dq_duplicate_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicates at the ad group and date grain, with their double-counted spend."""
    raw_feeds = read_raw_feeds(spark, source_dir)
    return union_all(
        listings.find_duplicate_grains(feed, df) for feed, df in raw_feeds.items()
    )


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate fact keys, distinguishing duplicate rows from collisions of distinct IDs."""
    return listings.find_duplicate_keys(read_ad_rows(spark, source_dir))


def dq_unknown_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """List delivery folders that are never loaded because they match no known platform."""
    check = AcceptedValues(DELIVERIES_TABLE, "platform", PLATFORMS)
    unknown_platform_df = check.offenders(
        {DELIVERIES_TABLE: read_deliveries(spark, source_dir).files}
    )
    return unknown_platform_df.groupBy("platform").agg(
        count("*").alias("file_count"),
        F.min("file_id").alias("first_file_id"),
        F.max("delivered_at").cast("date").alias("last_delivery_date"),
    )


def dq_orphan_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List restated rows that would have no matching campaign or date after a merge."""
    restated_df = read_restated_rows(spark, source_dir)
    return audits.find_orphan_revisions(read_ad_rows(spark, source_dir), restated_df)


def dq_lookalike_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List formatting variants of campaign IDs, which the marts count as separate campaigns."""
    return audits.find_campaign_id_variants(read_ad_rows(spark, source_dir))


def quarantine_bad_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows with a reason, so a few bad records do not block a release.

    The warehouse's `accepted` layer can then be used as a source directory, and marts built from
    it pass every check.
    """
    raw_feeds = read_raw_feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    splits = in_parallel(
        spark, lambda feed: split_feed(feed, raw_feeds[feed], warehouse), raw_feeds
    )
    split_counts_df = create_local_dataframe(
        spark, [split.balance for split in splits.values()], SPLIT_COUNTS_SCHEMA
    )
    warehouse.write(QUARANTINE_LAYER, "balance", split_counts_df)
    quarantined = {feed: split.quarantined for feed, split in splits.items()}
    return cast_money_to_double(
        ad_rows(quarantined, extra=["reason"]).select(*GRAIN, "spend", "reason")
    )


def reported_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare platform-reported rates with rates recomputed from their measures, by month."""
    return audits.count_rate_mismatches(
        read_raw_feeds(spark, source_dir, audits.REPORTED_RATES)
    )


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each ad group's date range, distinguishing feed outages from pauses."""
    return audits.find_reporting_gaps(read_ad_rows(spark, source_dir))


def header_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find files with header drift before a positional load misreads their columns."""
    return file_audits.detect_header_drift(read_deliveries(spark, source_dir))


def redelivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what each redelivery changed, before a truncated file replaces a complete one."""
    return file_audits.classify_redeliveries(read_deliveries(spark, source_dir))


def metric_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the metric dictionary, showing which platforms actually populate each metric."""
    return profile.profile_metric_availability(read_ad_rows(spark, source_dir))


def approx_feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the raw feeds in one scan per feed, without shuffling values."""
    return union_all(
        profile.profile_columns(raw_df).select(
            lit(feed.raw_table).alias("table_name"), "*"
        )
        for feed, raw_df in read_raw_feeds(spark, source_dir).items()
    )
