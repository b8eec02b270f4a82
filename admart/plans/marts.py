"""Jobs that publish the full data model or individual relations.

Each job reads the raw feeds in `source_dir`. Tables are overwritten in `warehouse_dir` and
returned as stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from admart.feeds import FACEBOOK, FEEDS, GOOGLE, TIKTOK, UNIFIED_VIEW, Feed
from admart.functions.metrics import CORE_MEASURES, EFFICIENCY_RATIOS
from admart.operators.conform import ad_rows, stage
from admart.operators.star import StarSchema
from admart.plans.model import (
    INTERMEDIATE_LAYER,
    MARTS,
    MARTS_LAYER,
    STAGING_LAYER,
    compute_control_totals,
    build_feed_views,
    publish_views,
    store_marts,
)
from admart.sources.tables import read_ad_rows, read_with_stored_schema, read_raw_feeds
from admart.sources.warehouse import Warehouse

DASHBOARD_COLUMNS = (
    "platform",
    "platform_category",
    "reports_revenue",
    "ad_date",
    "year",
    "month",
    "week_of_year",
    "is_weekend",
    "campaign_id",
    "campaign_name",
    "campaign_objective",
    "ad_group_id",
    *CORE_MEASURES,
    "conversion_value",
)
WEEKLY_ATTRIBUTES = (
    "week_start",
    "is_weekend",
    "platform_category",
    "campaign_objective",
)
WEEKLY_METRICS = (*CORE_MEASURES, "conversion_value", *EFFICIENCY_RATIOS)


def build_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    seeded: bool = False,
    database: str | None = None,
    partition_fact_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the full model and return the row count and spend of each published relation.

    All four views and nine tables are registered in the session. If `database` is given, the
    tables are also registered in that catalog database. Raw tables must match their declared
    types unless `seeded` is set, in which case staging casts them.
    """
    if seeded:
        raw_feeds = {
            feed: read_with_stored_schema(spark, source_dir, feed) for feed in FEEDS
        }
    else:
        raw_feeds = read_raw_feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    relations = build_feed_views(raw_feeds) | store_marts(
        ad_rows(raw_feeds), warehouse, MARTS, partition_fact_by
    )
    publish_views(relations)
    if database:
        warehouse.register(MARTS_LAYER, MARTS, database)

    is_mart = col("relation").isin(*MARTS)
    is_unified = col("relation") == UNIFIED_VIEW
    layer = when(is_mart, MARTS_LAYER).when(is_unified, INTERMEDIATE_LAYER)
    return compute_control_totals(relations).select(
        "relation",
        layer.otherwise(STAGING_LAYER).alias("layer"),
        when(is_mart, "table").otherwise("view").alias("stored_as"),
        "row_count",
        "spend",
    )


def _publish_staging(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    staged_df = stage(feed, read_with_stored_schema(spark, source_dir, feed))
    publish_views({feed.staging_view: staged_df})
    return staged_df


def stg_facebook_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the Facebook feed with standard names and types, mapping ad sets to ad groups."""
    return _publish_staging(spark, source_dir, FACEBOOK)


def stg_google_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the Google feed with standard names and types, dropping its reported click rates."""
    return _publish_staging(spark, source_dir, GOOGLE)


def stg_tiktok_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the TikTok feed with standard names and types, including video and social counts."""
    return _publish_staging(spark, source_dir, TIKTOK)


def int_ads_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the union of all feeds, with nulls for measures a platform does not report."""
    views = build_feed_views(read_raw_feeds(spark, source_dir))
    publish_views(views)
    return views[UNIFIED_VIEW]


def _build_and_store_mart(
    name: str, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    ads_df = read_ad_rows(spark, source_dir)
    return store_marts(ads_df, Warehouse(spark, warehouse_dir), [name])[name]


def fct_ad_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table: every report row with its surrogate keys and 17 ratios."""
    return _build_and_store_mart("fct_ad_performance", spark, source_dir, warehouse_dir)


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: calendar attributes for each reported date."""
    return _build_and_store_mart("dim_date", spark, source_dir, warehouse_dir)


def dim_platform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the platform dimension: category and reporting attributes of platforms with data."""
    return _build_and_store_mart("dim_platform", spark, source_dir, warehouse_dir)


def dim_campaign(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the campaign dimension: name, objective, active date range and lifetime totals."""
    return _build_and_store_mart("dim_campaign", spark, source_dir, warehouse_dir)


def agg_overall(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the single-row rollup of account totals and blended ratios."""
    return _build_and_store_mart("agg_overall", spark, source_dir, warehouse_dir)


def agg_platform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write totals, ratios and share of spend by platform."""
    return _build_and_store_mart("agg_platform", spark, source_dir, warehouse_dir)


def agg_platform_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily totals and ratios by platform, for trend charts."""
    return _build_and_store_mart("agg_platform_day", spark, source_dir, warehouse_dir)


def agg_campaign(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write totals, ratios and share of total spend by campaign."""
    return _build_and_store_mart("agg_campaign", spark, source_dir, warehouse_dir)


def agg_objective(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write spend and performance by campaign objective."""
    return _build_and_store_mart("agg_objective", spark, source_dir, warehouse_dir)


def star_join(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = DASHBOARD_COLUMNS
) -> DataFrame:
    """Join the fact table to its dimensions and select `columns`, keeping one row per fact row."""
    return StarSchema.of(read_ad_rows(spark, source_dir)).join(columns)


def kpi_rollup(
    spark: SparkSession,
    source_dir: str,
    attributes: Sequence[str] = WEEKLY_ATTRIBUTES,
    metrics: Sequence[str] = WEEKLY_METRICS,
) -> DataFrame:
    """Aggregate `metrics` by any `attributes` of the star schema.

    Rows with a null date are used to resolve campaign names but are excluded from the totals.
    """
    return (
        StarSchema.of(read_ad_rows(spark, source_dir))
        .dated()
        .roll_up(attributes, metrics)
    )
