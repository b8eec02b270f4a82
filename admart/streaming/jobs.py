"""Streaming jobs that process all available files in `source_dir` and return the resulting table.

When rerun with the same `warehouse_dir`, a job reads only the files added since its last run.
`files_per_batch` limits the number of files in each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from admart.feeds import CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import sums
from admart.functions.metrics import CORE_MEASURES
from admart.operators.conform import ad_rows
from admart.operators.frames import cast_money_to_double
from admart.sources.warehouse import Warehouse
from admart.streaming.campaigns import Flights, SpendAlerts
from admart.streaming.daily import PlatformDays, QualityMonitor
from admart.streaming.ingest import DistinctRows, ReportFiles
from admart.streaming.revisions import LatestRevisions
from admart.streaming.runner import FILES_PER_BATCH, StreamSources, run_available_now


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    row_count = count("*").alias("row_count")
    return cast_money_to_double(
        rows.groupBy(*keys).agg(row_count, *sums("spend", "conversions"))
    )


def stream_report_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load each incoming CSV report once and aggregate the raw tables by platform and day."""
    table = ReportFiles(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).deliveries())
    )
    return _totals(ad_rows(table.read()), "platform", "ad_date")


def stream_drop_repeats(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Store deduplicated report rows and aggregate them by campaign."""
    table = DistinctRows(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).raw_feeds())
    )
    return _totals(table.read(), *CAMPAIGN_KEYS)


def stream_platform_days(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the dashboard's daily platform metrics, accepting arbitrarily late rows."""
    table = PlatformDays(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).ad_rows())
    )
    return table.read()


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count invalid rows per platform and day, and quarantine them as they arrive."""
    table = QualityMonitor(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).ad_rows())
    )
    return table.read()


def stream_latest_revisions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest revision of every restated ad-group day."""
    table = LatestRevisions(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).restated_rows())
    )
    output_columns = (*GRAIN, "revision_id", "revision_count", *CORE_MEASURES)
    return cast_money_to_double(table.read().select(*output_columns))


def stream_campaign_flights(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Group each campaign's spend into flights, merging flights when late rows close a gap."""
    table = Flights(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).ad_rows())
    )
    return cast_money_to_double(table.read())


def stream_spend_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise alerts when monthly spend reaches a threshold, and correct them as rows arrive."""
    table = SpendAlerts(Warehouse(spark, warehouse_dir))
    run_available_now(
        table.writers(StreamSources(spark, source_dir, files_per_batch).ad_rows())
    )
    return cast_money_to_double(table.read())
