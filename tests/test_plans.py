"""Test the query plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from admart.analytics.jobs import campaign_efficiency_quadrants, campaign_roas_leaders
from admart.feeds import GOOGLE
from admart.operators import rollups
from admart.operators.conform import ad_rows
from admart.operators.star import date_dimension, performance_fact
from admart.operators.summaries import campaign_totals, platform_day_totals
from admart.plans.marts import kpi_rollup, star_join
from admart.quality.jobs import dq_orphan_revisions, dq_unknown_platforms
from admart.restatements.jobs import restatement_change_log
from admart.sources.tables import read_ad_rows
from tests.compare import get_physical_plan
from tests.data import make_ad_row, make_revision, write_source

# Makes Spark treat a few kilobytes the way it would treat gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture
def rows(spark, small_dir):
    return read_ad_rows(spark, small_dir)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed multi-file source where one ad-group day has nearly all rows and revisions."""
    source_dir = tmp_path_factory.mktemp("hot")
    for part in range(4):
        ids = range(part * 2000, (part + 1) * 2000)
        overrides = [
            {"campaign": "hot" if i % 100 else str(i), "spend": i} for i in ids
        ]
        revisions = [
            make_revision(i, "2024-03-09", **fields)
            for i, fields in zip(ids, overrides)
        ]
        write_source(
            source_dir, [make_ad_row(**fields) for fields in overrides], revisions
        )
    return str(source_dir)


def test_performance_fact_has_no_shuffle(rows):
    assert "Exchange" not in get_physical_plan(performance_fact(rows))


def test_filters_prune_other_feeds_and_are_pushed_down(rows):
    plan = get_physical_plan(
        rows.filter("platform = 'tiktok' AND ad_date = DATE '2024-06-01'")
    )
    assert "raw_tiktok_ads" in plan and "raw_google_ads" not in plan
    assert "EqualTo(date,2024-06-01)" in plan


def test_scans_prune_unused_columns(spark, small_dir, rows):
    assert get_scanned_columns(date_dimension(platform_day_totals(rows))) == {"date"}
    assert "content" not in get_scanned_columns(dq_unknown_platforms(spark, small_dir))
    assert get_scanned_columns(star_join(spark, small_dir, ["day_name", "clicks"])) == {
        "date",
        "clicks",
    }


def count_table_scans(df: DataFrame, table: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", get_physical_plan(df)))


def test_star_queries_scan_each_feed_once_or_twice(spark, small_dir):
    assert count_table_scans(kpi_rollup(spark, small_dir), GOOGLE.raw_table) == 1
    assert count_table_scans(star_join(spark, small_dir), GOOGLE.raw_table) == 2


def test_campaign_spend_share_avoids_global_window(rows):
    assert "Window" not in get_physical_plan(
        rollups.campaign_rollup(campaign_totals(rows))
    )


def test_roas_leaders_apply_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        campaign_roas_leaders(spark, small_dir)
    )


def test_platform_totals_reuse_campaign_totals_exchange(spark, small_dir):
    quadrants_df = campaign_efficiency_quadrants(spark, small_dir)
    quadrants_df.collect()
    assert "ReusedExchange" in get_physical_plan(quadrants_df)
