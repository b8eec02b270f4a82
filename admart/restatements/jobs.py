"""Jobs that combine the raw and restated feeds in `source_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from admart.feeds import GRAIN
from admart.functions.calendar import period_start
from admart.functions.metrics import CORE_MEASURES
from admart.restatements import history, refresh
from admart.restatements.merge import RESTATED_LAYER, RestatedFact
from admart.restatements.revisions import has_grain
from admart.sources.intake import FileChangeTracker
from admart.sources.tables import read_ad_rows, read_restated_rows
from admart.sources.warehouse import Warehouse


def upsert_restatements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_by: str = "year",
    partition_by: str = "month",
) -> DataFrame:
    """Upsert revisions into the fact table, keeping the latest version of each ad-group day.

    The first run does a full load from the raw feeds. Later runs ingest only new files and rewrite
    only the affected partitions. Revisions are batched by the year, quarter, month, week or day
    they were received; fewer batches mean fewer rewrites. Revisions with a null grain column are
    written to `restated/unusable_revisions`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tracker = FileChangeTracker(
        warehouse, "restated_fact", source_dir, layout=partition_by
    )
    raw_df = read_ad_rows(spark, source_dir)
    restated_df = read_restated_rows(spark, source_dir)
    fact = RestatedFact(warehouse, partition_by)
    if tracker.needs_full_load:
        tracker.start_over()
        fact.load(raw_df)
        pending_df = restated_df
    else:
        fact.reload(tracker.new_rows(), raw_df, restated_df)
        pending_df = tracker.new_revisions()

    warehouse.write(
        RESTATED_LAYER, "unusable_revisions", restated_df.filter(~has_grain())
    )
    batch_key = period_start(col("received_at").cast("date"), batch_by)
    for (batch_start,) in sorted(pending_df.select(batch_key).distinct().collect()):
        fact.merge(pending_df.filter(batch_key == batch_start))
    tracker.commit()

    output_columns = (
        *GRAIN,
        "merge_action",
        "revision_id",
        *CORE_MEASURES,
        "conversion_value",
        "cpa",
    )
    return fact.read().select(*output_columns)


def refresh_platform_days(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    new_since: str = "2025-01-01",
) -> DataFrame:
    """Incrementally refresh the platform-day rollup with revisions received since `new_since`.

    The first run writes the rollup as it was before that cutoff, then overwrites the days affected
    by later revisions. Later runs overwrite the days found in new raw or restated files, regardless
    of when their rows were received. `refreshed` flags the days with revisions since the cutoff.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tracker = FileChangeTracker(warehouse, "restated_rollup", source_dir)
    raw_df = read_ad_rows(spark, source_dir)
    restated_df = read_restated_rows(spark, source_dir).filter(has_grain())
    is_new = col("received_at") >= lit(new_since).cast("timestamp_ntz")
    is_refreshed = refresh.build_changed_days_filter(restated_df.filter(is_new))
    if tracker.needs_full_load:
        tracker.start_over()
        refresh.store_rollup(warehouse, raw_df, restated_df.filter(~is_new))
        date_filter = is_refreshed
    else:
        revised_dates_df = tracker.new_revisions().filter(has_grain()).select("ad_date")
        date_filter = refresh.build_changed_days_filter(
            tracker.new_rows().select("ad_date").union(revised_dates_df)
        )

    rollup_df = refresh.refresh_rollup(warehouse, raw_df, restated_df, date_filter)
    tracker.commit()
    metrics = ("spend", "conversions", "cpa", "spend_pct_of_day")
    return rollup_df.select(
        "platform", "ad_date", *metrics, is_refreshed.alias("refreshed")
    )


def restatement_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the audit trail of restatements: what each changed and how long it was current."""
    restated_df = read_restated_rows(spark, source_dir)
    return history.build_change_log(read_ad_rows(spark, source_dir), restated_df)


def month_close_as_of(
    spark: SparkSession, source_dir: str, closing_day: int = 4
) -> DataFrame:
    """Return monthly totals as first reported, as of month close, and as restated."""
    restated_df = read_restated_rows(spark, source_dir)
    return history.compute_monthly_snapshots(
        read_ad_rows(spark, source_dir), restated_df, closing_day
    )


def revision_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile revision arrival lag to help choose the lookback window for refreshes."""
    restated_df = read_restated_rows(spark, source_dir)
    return history.profile_revision_lag(read_ad_rows(spark, source_dir), restated_df)
