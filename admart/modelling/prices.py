"""Impression price index, adjusted for changes in campaign mix."""

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    map_keys,
    struct,
    try_element_at,
)

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import sums
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null, all_positive
from admart.functions.metrics import ratio_columns
from admart.runtime import materialize

Prices = Mapping[tuple[str, str], float]


def price_index(df: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Compute each platform's monthly price level, relative to its first month.

    Spend is modelled as impressions * campaign factor * monthly price, using iterative proportional
    fitting. Each campaign's months are first collected into one row, so an iteration is a single
    scan that shuffles only one aggregate per platform and month. Only the collected prices are
    passed between iterations, so the query plan does not grow.
    """
    month_struct = struct(
        col("month_start").cast("string").alias("month"), "impressions", "spend"
    )
    campaigns_df = materialize(
        df.filter(
            all_not_null("ad_date", "campaign_id")
            & all_positive("spend", "impressions")
        )
        .groupBy(*CAMPAIGN_KEYS, month_start())
        .agg(*sums("impressions", "spend"))
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.sum("spend").alias("campaign_spend"),
            collect_list(month_struct).alias("months"),
        )
        .drop("campaign_id")
    )

    expected_spend = aggregate(
        "months",
        lit(0.0),
        lambda acc, x: acc + x.impressions * _price_for_month(x.month),
    )
    campaign_factor = (col("campaign_spend") / expected_spend).alias("factor")
    price = (F.sum("spend") / F.sum(col("impressions") * col("factor"))).alias("price")
    prices: Prices = {}
    for _ in range(num_iterations):
        prices_df = (
            _with_prices(campaigns_df, prices)
            .select("platform", "months", campaign_factor)
            .selectExpr("platform", "factor", "inline(months)")
            .groupBy("platform", "month")
            .agg(price)
        )
        prices = {(row.platform, row.month): row.price for row in prices_df.collect()}

    monthly_df = (
        campaigns_df.select("platform", inline("months"))
        .groupBy("platform", "month")
        .agg(count("*").alias("campaign_count"), *sums("spend", "impressions"))
    )
    first_month = array_min(map_keys("prices"))
    return _with_prices(monthly_df, prices).select(
        "platform",
        col("month").cast("date").alias("month_start"),
        "campaign_count",
        *ratio_columns("cpm"),
        (_price_for_month(col("month")) / _price_for_month(first_month)).alias(
            "price_index"
        ),
    )


def _with_prices(df: DataFrame, prices: Prices) -> DataFrame:
    """Add a `prices` column: a literal month-to-price map for the row's platform."""
    prices_by_platform = defaultdict(dict)
    for (platform, month), price in prices.items():
        prices_by_platform[platform][month] = price
    price_map = from_json(
        lit(json.dumps(prices_by_platform)), "map<string, map<string, double>>"
    )
    return df.withColumn("prices", try_element_at(price_map, "platform"))


def _price_for_month(month: Column) -> Column:
    """Look up a month's price, defaulting to 1 if it has not been fitted yet."""
    return coalesce(try_element_at("prices", month), lit(1.0))
