"""Incrementally refresh the platform-day rollup by date partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from admart.functions.columns import all_not_null
from admart.operators.frames import cast_money_to_double
from admart.operators.rollups import platform_day_rollup
from admart.operators.summaries import SUMMARY_INPUTS, platform_day_totals
from admart.restatements.merge import RESTATED_LAYER
from admart.restatements.revisions import apply_revisions
from admart.sources.warehouse import Warehouse

ROLLUP_TABLE = "agg_platform_day"


def build_restated_rollup(raw_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Apply revisions and build the platform-day rollup, repartitioned by date for writing."""
    daily_df = platform_day_totals(
        apply_revisions(raw_df.select(*SUMMARY_INPUTS), restated_df)
    )
    rollup_df = cast_money_to_double(platform_day_rollup(daily_df))
    # AQE would otherwise coalesce this small result into one task that writes every file serially.
    return rollup_df.repartition(
        raw_df.sparkSession.sparkContext.defaultParallelism, "ad_date"
    )


def store_rollup(
    warehouse: Warehouse, raw_df: DataFrame, restated_df: DataFrame
) -> None:
    """Write the full rollup, partitioned by date."""
    warehouse.write(
        RESTATED_LAYER,
        ROLLUP_TABLE,
        build_restated_rollup(raw_df, restated_df),
        ["ad_date"],
    )


def build_changed_days_filter(changes_df: DataFrame) -> Column:
    """Build an `ad_date` filter for the changed dates, which are few enough to collect."""
    days = (
        changes_df.filter(all_not_null("ad_date"))
        .select("ad_date")
        .distinct()
        .collect()
    )
    return col("ad_date").isin([day.isoformat() for (day,) in days])


def refresh_rollup(
    warehouse: Warehouse, raw_df: DataFrame, restated_df: DataFrame, date_filter: Column
) -> DataFrame:
    """Overwrite the partitions matching `date_filter` and return the full stored table.

    `raw_df` and `restated_df` must hold the full history. Each day is recomputed for all platforms,
    because their shares of daily spend depend on each other. It is recomputed from the inputs
    rather than the table, so an interrupted or completed refresh is safe to rerun.
    """
    rollup_df = build_restated_rollup(
        raw_df.filter(date_filter), restated_df.filter(date_filter)
    )
    warehouse.replace_partitions(RESTATED_LAYER, ROLLUP_TABLE, rollup_df, ["ad_date"])
    return warehouse.read(RESTATED_LAYER, ROLLUP_TABLE, rollup_df.schema)
