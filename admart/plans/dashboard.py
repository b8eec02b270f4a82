"""End-to-end batch pipeline from delivered report files to dashboard exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from admart.operators.rollups import HEADLINE_METRICS
from admart.plans.checks import FULL_REPORT, QUALITY_LAYER, store_checked_marts
from admart.plans.export import export_marts
from admart.plans.loads import AUDIT_LAYER, load_whole_files
from admart.plans.model import FACT, build_feed_views, publish_views
from admart.quality.report import all_passed
from admart.runtime import materialize
from admart.sources.csv_records import LOADED
from admart.sources.deliveries import get_latest_file_ids, read_deliveries
from admart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUPERSEDED = "superseded"


def files_to_dashboard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery of each report, then build, validate and export the marts.

    The export runs only if all data quality checks pass. Headline metrics by platform are returned
    either way. Superseded, aborted and misfiled files are recorded in `audit/files_left_out`.
    """
    deliveries = read_deliveries(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    latest_deliveries = deliveries.only(
        materialize(get_latest_file_ids(deliveries.files))
    )
    load = load_whole_files(latest_deliveries, warehouse)
    warehouse.write(
        AUDIT_LAYER,
        "files_left_out",
        _find_unloaded_files(deliveries.files, load.files),
    )

    marts, quality_report = store_checked_marts(load.raw, warehouse)
    publish_views({**build_feed_views(load.raw), **marts})
    if all_passed(quality_report):
        export_marts(marts, warehouse)
    else:
        report_path = warehouse.path(QUALITY_LAYER, FULL_REPORT)
        logger.warning(
            "Nothing was exported because checks failed; see %s", report_path
        )

    fact_counts_df = (
        marts[FACT].groupBy("platform_key").agg(count("*").alias("fact_rows"))
    )
    headline_df = marts["agg_platform"].join(broadcast(fact_counts_df), "platform_key")
    return headline_df.select(
        "platform", "fact_rows", *HEADLINE_METRICS, "spend_pct_of_total"
    )


def _find_unloaded_files(files: DataFrame, attempted_df: DataFrame) -> DataFrame:
    status_df = attempted_df.select(
        "file_id", col("status").alias("reason"), "first_bad_line"
    )
    return (
        files.drop("refusal")
        .join(status_df, "file_id", "left")
        .fillna({"reason": SUPERSEDED})
        .filter(col("reason") != LOADED)
    )
