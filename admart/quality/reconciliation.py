"""Reconcile marts against their source rows.

The check suite validates each table's constraints, so it would pass a mart that is stale or
missing a file. Comparing row counts and totals with the feeds for each platform catches both.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    lit,
    struct,
    when,
)

from admart.feeds import PLATFORMS
from admart.functions.arithmetic import to_money_decimal, sums
from admart.functions.columns import all_not_null
from admart.functions.keys import surrogate_key
from admart.functions.metrics import CORE_MEASURES, MONEY_MEASURES
from admart.operators.frames import explode_records, union_all
from admart.operators.summaries import summarise_campaigns, platform_day_totals
from admart.runtime import materialize

RECONCILED_MEASURES = (*CORE_MEASURES, "conversion_value")
ROW_COUNT, ALL_PLATFORMS = "row_count", "ALL"

# Marts store monetary totals as doubles, which have about 15 significant digits.
TOLERANCE = 1e-13

_RECONCILIATION_KEYS = ("mart", "platform", "measure")


class _MeasureMapping(NamedTuple):
    """A mart's measure-to-column mapping, and whether it is reconciled per platform."""

    columns: Mapping[str, str] = {name: name for name in RECONCILED_MEASURES}
    by_platform: bool = True


RECONCILED_MARTS = {
    "fct_ad_performance": _MeasureMapping(),
    "dim_date": _MeasureMapping({}, by_platform=False),
    "dim_platform": _MeasureMapping({}),
    "dim_campaign": _MeasureMapping(
        {"spend": "total_spend", "conversions": "total_conversions"}
    ),
    "agg_overall": _MeasureMapping(
        {name: f"total_{name}" for name in CORE_MEASURES}
        | {"conversion_value": "total_revenue"},
        by_platform=False,
    ),
    "agg_platform": _MeasureMapping(),
    "agg_platform_day": _MeasureMapping(),
    "agg_campaign": _MeasureMapping(),
    "agg_objective": _MeasureMapping(by_platform=False),
}


def reconcile(source_df: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare mart totals with source totals, returning one row per mart, platform and measure.

    The platform is ALL for marts with no platform breakdown, and `row_count` is included as a
    measure. A mart missing from `marts` has null totals and fails.
    """
    expected_df = union_all(
        _totals(
            name,
            summary_df,
            col("platform"),
            row_count,
            {m: m for m in RECONCILED_MEASURES},
        )
        for name, (summary_df, row_count) in _build_expectations(source_df).items()
    ).withColumnRenamed("total", "feed_total")

    key = col("platform_key")
    platform_names = [
        when(key == surrogate_key(lit(platform)), platform) for platform in PLATFORMS
    ]
    actuals = [
        _totals(
            name,
            mart_df,
            coalesce(*platform_names, key),
            count("*"),
            RECONCILED_MARTS[name].columns,
        )
        for name, mart_df in marts.items()
    ]
    actuals = union_all(actuals) if actuals else expected_df.limit(0)
    comparison_df = expected_df.join(
        actuals.toDF(*_RECONCILIATION_KEYS, "mart_total"),
        list(_RECONCILIATION_KEYS),
        "full",
    )

    is_close = F.abs(col("mart_total") - col("feed_total")) <= TOLERANCE * F.abs(
        "feed_total"
    )
    totals_match = coalesce(is_close, equal_null("feed_total", "mart_total"))
    return comparison_df.withColumn(
        "passed", totals_match & col("mart").isin(list(marts))
    )


def _build_expectations(source_df: DataFrame) -> dict[str, tuple[DataFrame, Column]]:
    """Map each mart to a summary of its source rows and its expected row count expression."""
    daily_df = materialize(platform_day_totals(source_df))
    campaigns_df = materialize(
        summarise_campaigns(source_df, RECONCILED_MEASURES)
        .groupBy("platform", "campaign_objective")
        .agg(count("*").alias("campaigns"), *sums("row_count", *RECONCILED_MEASURES))
    )
    return {
        "fct_ad_performance": (campaigns_df, F.sum("row_count")),
        "dim_date": (daily_df, count_distinct(struct("ad_date"))),
        "dim_platform": (daily_df, lit(1)),
        "dim_campaign": (campaigns_df, F.sum("campaigns")),
        "agg_overall": (daily_df, lit(1)),
        "agg_platform": (daily_df, lit(1)),
        "agg_platform_day": (daily_df.filter(all_not_null("ad_date")), count("*")),
        "agg_campaign": (campaigns_df, F.sum("campaigns")),
        "agg_objective": (campaigns_df, count_distinct("campaign_objective")),
    }


def _totals(
    mart: str,
    df: DataFrame,
    platform: Column,
    row_count: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    mapping = RECONCILED_MARTS[mart]
    totals = {ROW_COUNT: row_count}
    for measure in mapping.columns:
        column = columns[measure]
        totals[measure] = F.sum(
            to_money_decimal(column) if measure in MONEY_MEASURES else column
        )
    unpivoted_totals = explode_records(
        {"measure": lit(measure), "total": total.cast("double")}
        for measure, total in totals.items()
    )
    if mapping.by_platform:
        totals_df = df.groupBy(platform.alias("platform")).agg(unpivoted_totals)
    else:
        totals_df = df.agg(unpivoted_totals).withColumn("platform", lit(ALL_PLATFORMS))
    return totals_df.withColumn("mart", lit(mart)).select(
        *_RECONCILIATION_KEYS, "total"
    )
