"""Restatement history. `raw_df` holds the raw rows and `restated_df` holds the revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    equal_null,
    isnull,
    last_day,
    lit,
    struct,
    when,
)

from admart.feeds import GRAIN
from admart.functions.arithmetic import coalesce_zero, safe_divide, sum_where, sums
from admart.functions.calendar import month_start
from admart.functions.columns import all_of, all_not_null, alias_columns
from admart.operators.frames import cast_money_to_double
from admart.operators.joins import lookup_join
from admart.operators.ordering import with_neighbours
from admart.operators.sieve import Sieve
from admart.restatements.revisions import (
    VERSION_ORDER,
    deduplicate_revisions,
    has_grain,
    latest_revision_struct,
)

TRACKED_MEASURES = ("spend", "conversions")


def build_change_log(raw_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return one row per revision, with the previous values and the time it was superseded."""
    revisions_df = deduplicate_revisions(restated_df, TRACKED_MEASURES)
    versions_df = with_neighbours(
        revisions_df, GRAIN, VERSION_ORDER, ["received_at", *TRACKED_MEASURES]
    )
    raw_totals_df = raw_df.filter(has_grain()).groupBy(*GRAIN).agg(_raw_totals())

    is_first = col("position") == 1
    previous_values = {
        f"previous_{name}": when(is_first, col("raw")[name]).otherwise(
            col("previous")[name]
        )
        for name in TRACKED_MEASURES
    }
    is_unchanged = all_of(
        equal_null(name, f"previous_{name}") for name in TRACKED_MEASURES
    )
    change_type = when(is_first & isnull("raw"), "insert").when(
        is_unchanged, "unchanged"
    )
    change_log_df = lookup_join(versions_df, raw_totals_df, GRAIN).select(
        "*", *alias_columns(previous_values)
    )
    return cast_money_to_double(
        change_log_df.select(
            "platform",
            "revision_id",
            "ad_date",
            "campaign_id",
            "ad_group_id",
            col("position").cast("int").alias("version_no"),
            "received_at",
            col("next.received_at").alias("superseded_at"),
            change_type.otherwise("update").alias("change_type"),
            "previous_spend",
            "spend",
            "previous_conversions",
            "conversions",
        )
    )


def _raw_totals() -> Column:
    return struct(*sums(*TRACKED_MEASURES)).alias("raw")


def compute_monthly_snapshots(
    raw_df: DataFrame, restated_df: DataFrame, closing_day: int = 4
) -> DataFrame:
    """Compute monthly platform totals as first reported, at month close, and after all revisions.

    A month closes at the start of `closing_day` of the following month. Both inputs are aggregated
    to one row per grain key, so a single join yields all three snapshots.
    """
    close_date = date_add(last_day("ad_date"), closing_day)
    is_before_close = col("received_at").cast("date") < close_date
    revisions_df = (
        restated_df.filter(has_grain())
        .groupBy(*GRAIN)
        .agg(
            latest_revision_struct(TRACKED_MEASURES, among=is_before_close).alias(
                "at_close"
            ),
            latest_revision_struct(TRACKED_MEASURES).alias("latest"),
        )
    )
    raw_totals_df = (
        raw_df.filter(all_not_null("ad_date")).groupBy(*GRAIN).agg(_raw_totals())
    )

    snapshots = {
        "first": col("raw"),
        "closed": coalesce("at_close", "raw"),
        "final": coalesce("latest", "raw"),
    }
    totals = {
        f"{snapshot}_{name}": coalesce_zero(F.sum(version[name]))
        for name in TRACKED_MEASURES
        for snapshot, version in snapshots.items()
    }
    joined_df = raw_totals_df.join(revisions_df, list(GRAIN), "full")
    return cast_money_to_double(
        joined_df.groupBy("platform", month_start()).agg(*alias_columns(totals))
    )


def profile_revision_lag(raw_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Count revisions by platform and lag in days, with the cumulative share of finalized keys.

    A grain key's latest revision always has its maximum lag, so counting keys at that lag avoids
    ranking the revisions. Raw rows that were never revised are filtered out at the scan.
    """
    lag_days = datediff(col("received_at").cast("date"), "ad_date").alias("lag_days")
    grain_lags_df = (
        deduplicate_revisions(restated_df)
        .groupBy(*GRAIN, lag_days)
        .agg(count("*").alias("revisions"))
        .withColumn("last_lag", F.max("lag_days").over(Window.partitionBy(*GRAIN)))
    )
    prefiltered_df = Sieve.of(restated_df, GRAIN).caught(raw_df)
    reported_keys_df = (
        prefiltered_df.select(*GRAIN).distinct().withColumn("was_reported", lit(True))
    )
    profile_df = (
        grain_lags_df.join(reported_keys_df, list(GRAIN), "left")
        .groupBy("platform", "lag_days")
        .agg(
            F.sum("revisions").alias("revision_count"),
            coalesce_zero(sum_where(isnull("was_reported"), "revisions")).alias(
                "late_row_count"
            ),
            count_if(col("lag_days") == col("last_lag")).alias("final_count"),
        )
    )
    platform_window = Window.partitionBy("platform")
    cumulative_count = F.sum("final_count").over(platform_window.orderBy("lag_days"))
    cumulative_share = safe_divide(
        cumulative_count, F.sum("final_count").over(platform_window)
    )
    return profile_df.withColumn("settled_share", cumulative_share)
