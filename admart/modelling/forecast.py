"""Forecast next week's daily spend for each active campaign.

The forecast is the campaign's recent spend level times its platform's day-of-week factor. The level
is an exponentially weighted mean, with spikes and outages clipped to a range around the median.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    ceil,
    col,
    datediff,
    explode,
    greatest,
    lit,
    median,
    percentile,
    weekday,
)

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import clamp, safe_divide
from admart.functions.columns import all_not_null, all_positive
from admart.runtime import materialize

HISTORY_DAYS = 28
HALF_LIFE_DAYS = 4

# Daily spend is clipped to [median / factor, median * factor], using the campaign's median.
OUTLIER_FACTOR = 1.5

# The weighted median requires integer weights, so fractional weights are scaled by this factor.
_WEIGHT_SCALE = 1000


def backtest(df: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast the last `horizon_days` days from earlier data and join the actual spend.

    `baseline_spend` is a naive baseline: the campaign's mean spend over the same history window.
    """
    valid_df = df.filter(all_not_null("ad_date", "campaign_id", "spend"))
    max_date = valid_df.agg(F.max("ad_date")).first()[0] or date.max
    cutoff = max_date - timedelta(days=horizon_days)
    daily_df = materialize(
        valid_df.filter(col("ad_date") > cutoff - timedelta(days=HISTORY_DAYS))
        .groupBy(*CAMPAIGN_KEYS, "ad_date")
        .agg(F.sum("spend").cast("double").alias("spend"))
    )
    actual_df = daily_df.filter(col("ad_date") > cutoff).withColumnRenamed(
        "spend", "actual_spend"
    )
    joined_df = forecast(daily_df, cutoff, horizon_days).join(
        actual_df, [*CAMPAIGN_KEYS, "ad_date"], "left"
    )
    return joined_df.select(
        *CAMPAIGN_KEYS, "ad_date", "actual_spend", "forecast_spend", "baseline_spend"
    )


def forecast(daily_df: DataFrame, cutoff: date, horizon_days: int = 7) -> DataFrame:
    """Forecast spend for campaigns with data on the cutoff date, given their daily `spend`."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEYS)
    history_df = daily_df.withColumn("age", datediff(lit(cutoff), "ad_date"))
    history_df = history_df.filter(col("age").between(0, HISTORY_DAYS - 1))
    weekday_factors_df = (
        history_df.withColumn("typical", median("spend").over(campaign_window))
        .filter(all_positive("typical"))
        .groupBy("platform", weekday("ad_date").alias("weekday"))
        .agg(
            avg(safe_divide(_clip_outliers("spend"), "typical")).alias("weekday_factor")
        )
    )

    weight = ceil(_WEIGHT_SCALE * F.pow(lit(0.5), col("age") / HALF_LIFE_DAYS))
    levels_df = (
        _with_weekday_factors(history_df, weekday_factors_df)
        .withColumn("adjusted", greatest("spend", lit(0.0)) / col("weekday_factor"))
        .withColumn(
            "typical", percentile("adjusted", 0.5, weight).over(campaign_window)
        )
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            (F.sum(_clip_outliers("adjusted") * weight) / F.sum(weight)).alias("level"),
            avg("spend").alias("baseline_spend"),
            bool_or(col("age") == 0).alias("is_running"),
        )
        .filter("is_running")
    )
    future_dates = [
        lit(cutoff + timedelta(days=offset + 1)) for offset in range(horizon_days)
    ]
    future_df = _with_weekday_factors(
        levels_df.withColumn("ad_date", explode(array(*future_dates))),
        weekday_factors_df,
    )
    forecast_spend = (col("level") * col("weekday_factor")).alias("forecast_spend")
    return future_df.select(*CAMPAIGN_KEYS, "ad_date", forecast_spend, "baseline_spend")


def _clip_outliers(col_name: str) -> Column:
    return clamp(
        col_name, col("typical") / OUTLIER_FACTOR, col("typical") * OUTLIER_FACTOR
    )


def _with_weekday_factors(df: DataFrame, weekday_factors_df: DataFrame) -> DataFrame:
    df = df.withColumn("weekday", weekday("ad_date"))
    joined_df = df.join(broadcast(weekday_factors_df), ["platform", "weekday"], "left")
    return joined_df.fillna({"weekday_factor": 1.0})
