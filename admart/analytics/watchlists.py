"""Detection of wasted or anomalous spend that needs review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    row_number,
    sort_array,
    unix_date,
    when,
)

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import UNITS_PER_CURRENCY, sums, to_money_units
from admart.functions.calendar import calendar_day_window
from admart.functions.columns import prevent_inlining, all_not_null, all_positive
from admart.operators.frames import cast_money_to_double


def find_zero_conversion_streaks(df: DataFrame, min_days: int = 7) -> DataFrame:
    """Find ad group streaks of at least `min_days` consecutive days with spend and 0 conversions."""
    zero_conversion_days = (
        df.filter(all_not_null(*GRAIN))
        .groupBy(*GRAIN)
        .agg(*sums("spend", "conversions"))
        .filter(all_positive("spend") & (col("conversions") == 0))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    streak_id = unix_date("ad_date") - row_number().over(
        calendar_day_window(*AD_GROUP_KEYS)
    )
    streaks = (
        zero_conversion_days.withColumn("streak", streak_id)
        .groupBy(*AD_GROUP_KEYS, "streak")
        .agg(
            F.min("ad_date").alias("streak_start"),
            F.max("ad_date").alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
            *sums("spend"),
        )
    )
    return cast_money_to_double(
        streaks.filter(col("streak_days") >= min_days).drop("streak")
    )


def detect_spend_anomalies(
    df: DataFrame, lookback_days: int = 28, min_history: int = 14, factor: int = 3
) -> DataFrame:
    """Find days when a campaign's spend is more than `factor` times above or below its trailing median.

    To keep comparisons exact, amounts use integer money units and the two middle values are summed
    (giving twice the median) rather than averaged.
    """
    lookback_window = calendar_day_window(*CAMPAIGN_KEYS).rangeBetween(
        -lookback_days, -1
    )
    middle_values_sum = expr(
        "get(history, (history_days - 1) div 2) + get(history, history_days div 2)"
    )
    spend_with_baseline = (
        df.filter(all_not_null("ad_date", "campaign_id", "spend"))
        .groupBy(*CAMPAIGN_KEYS, "ad_date")
        .agg(to_money_units(F.sum("spend")).alias("units"))
        .withColumn("earlier", collect_list("units").over(lookback_window))
        .withColumn("history_days", array_size("earlier"))
        .filter(col("history_days") >= min_history)
        .withColumn("history", prevent_inlining(sort_array("earlier")))
        .withColumn("twice_usual", middle_values_sum)
    )
    twice_spend = col("units") * 2
    twice_median = col("twice_usual")
    is_spike = twice_spend > twice_median * factor
    is_drop = twice_spend * factor < twice_median
    return spend_with_baseline.filter(
        all_positive(twice_median) & (is_spike | is_drop)
    ).select(
        *CAMPAIGN_KEYS,
        "ad_date",
        (col("units") / UNITS_PER_CURRENCY).alias("spend"),
        "history_days",
        (twice_median / (2 * UNITS_PER_CURRENCY)).alias("usual_spend"),
        (twice_spend / twice_median).alias("spend_ratio"),
        when(is_spike, "spike").otherwise("drop").alias("direction"),
    )
