"""Test feed staging and the union of feeds into the unified schema."""

import dataclasses
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from admart.feeds import FEEDS, GOOGLE, MONEY, UNIFIED_COLUMNS
from admart.operators.conform import ad_rows, stage
from admart.plans.marts import stg_google_ads
from admart.sources.tables import read_raw_feeds
from tests.compare import assert_same_rows
from tests.data import make_ad_row, values


def cast_columns_to_string(df):
    return df.select(*[col(name).cast("string") for name in df.columns])


@pytest.mark.parametrize("feed", FEEDS, ids=repr)
def test_string_and_typed_columns_stage_identically(spark, awkward_dir, feed):
    raw_df = read_raw_feeds(spark, awkward_dir)[feed]
    assert_same_rows(stage(feed, cast_columns_to_string(raw_df)), stage(feed, raw_df))


def test_staging_job_reads_string_columns_and_creates_temp_view(
    spark, awkward_dir, warehouse
):
    raw_df = read_raw_feeds(spark, awkward_dir)[GOOGLE]
    warehouse.write("text", GOOGLE.raw_table, cast_columns_to_string(raw_df))
    stg_google_ads(spark, warehouse.folder("text"))
    assert spark.catalog.getTable("stg_google_ads").isTemporary
    assert_same_rows(spark.table("stg_google_ads"), stage(GOOGLE, raw_df))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "column, value",
    [
        *[("clicks", value) for value in ("many", 2.7, "5.5", 1e19)],
        *[("date", value) for value in ("2023-02-29", "2024", "2024-03-04 rubbish")],
        *[("cost", value) for value in ("$1", "1d")],
    ],
)
def test_staging_raises_on_invalid_cast(spark, source, configure, ansi, column, value):
    configure({"spark.sql.ansi.enabled": ansi})
    raw_df = read_raw_feeds(spark, source([make_ad_row()]))[GOOGLE].withColumn(
        column, lit(value)
    )
    with pytest.raises(
        PySparkException, match=f"raw_google_ads.{column} cannot be read"
    ):
        stage(GOOGLE, raw_df).collect()


@pytest.mark.parametrize("feed", FEEDS, ids=repr)
def test_staging_preserves_money_precision_and_accepts_integral_doubles_as_counts(
    spark, source, feed
):
    raw_df = read_raw_feeds(spark, source([make_ad_row(feed.platform)]))[feed]

    def stage_value(column, value):
        return stage(
            feed, raw_df.withColumn(feed.raw_names[column], lit(value))
        ).first()[column]

    for raw_value, amount in {
        "1.23456789": 1.23456789,
        0.00004: 0.00004,
        "4e-5": 0.00004,
    }.items():
        assert stage_value("spend", raw_value) == amount
    assert math.isnan(stage_value("spend", "NaN"))
    for raw_value, count in {
        5.0: 5,
        "5.0": 5,
        1e7: 10**7,
        str(2**63 - 1): 2**63 - 1,
    }.items():
        assert stage_value("clicks", raw_value) == count
    for invalid_date in ("2024", "2024-03-04 rubbish"):
        with pytest.raises(PySparkException, match="cannot be read as date"):
            stage_value("ad_date", invalid_date)


def test_unreported_measures_are_null(spark, source):
    rows = [
        make_ad_row("google", conversion_value=5),
        make_ad_row("tiktok", likes=0),
        make_ad_row("facebook", reach=7),
    ]
    unified_df = ad_rows(read_raw_feeds(spark, source(rows)))
    assert unified_df.dtypes == list(UNIFIED_COLUMNS.items())
    assert values(unified_df, "platform", "conversion_value", "likes", "reach") == [
        ("facebook", None, None, 7),
        ("google", 5, None, None),
        ("tiktok", None, 0, None),
    ]


def test_new_platform_requires_only_feed_definition(spark, source):
    radio_feed = dataclasses.replace(
        GOOGLE, platform="radio", columns={"date": "date", "cost": MONEY}
    )
    raw_df = read_raw_feeds(spark, source([make_ad_row(spend=3)]))[GOOGLE].select(
        "date", "cost"
    )
    assert values(ad_rows({radio_feed: raw_df}), "platform", "spend", "clicks") == [
        ("radio", 3, None)
    ]
