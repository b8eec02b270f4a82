"""Performance trends over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    lag,
    last_day,
    lead,
    lit,
    month,
    sequence,
    struct,
    when,
    year,
)

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import (
    coalesce_zero,
    safe_divide,
    sum_where,
    sums,
    sums_or_zero,
)
from admart.functions.calendar import calendar_day_window, month_start, week_start
from admart.functions.columns import all_not_null, alias_columns, all_positive
from admart.functions.metrics import CORE_MEASURES, ratio_columns
from admart.operators.frames import cast_money_to_double


def compute_spend_pacing(df: DataFrame) -> DataFrame:
    """Compute each platform's gap-filled daily spend, with a run-rate projection for the month."""
    daily_spend = (
        df.filter(all_not_null("ad_date"))
        .groupBy("platform", col("ad_date").alias("reported_day"))
        .agg(*sums_or_zero("spend"))
    )
    day_window = Window.partitionBy("platform").orderBy("reported_day")
    next_reported_day = lead("reported_day").over(day_window)
    gap_filled = (
        daily_spend.withColumn(
            "until", coalesce(date_sub(next_reported_day, 1), "reported_day")
        )
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("until", "reported_day")))
        )
        .select(
            "platform",
            date_add("reported_day", "offset").alias("ad_date"),
            (col("offset") == 0).alias("reported"),
            when(col("offset") == 0, col("spend")).otherwise(0).alias("spend"),
        )
    )

    month_index = year("ad_date") * 12 + month("ad_date")
    mtd_window = Window.partitionBy("platform", month_index).orderBy("ad_date")
    prev_month_window = (
        Window.partitionBy("platform").orderBy(month_index).rangeBetween(-1, -1)
    )
    mtd_spend = F.sum("spend").over(mtd_window)
    prev_month_spend = F.sum("spend").over(prev_month_window)
    daily_mean = safe_divide(mtd_spend, dayofmonth("ad_date"))
    projections = gap_filled.select(
        "*",
        mtd_spend.alias("month_to_date"),
        (daily_mean * dayofmonth(last_day("ad_date"))).alias("projected_month"),
        prev_month_spend.alias("previous_month"),
    )
    pace = safe_divide("projected_month", "previous_month")
    return cast_money_to_double(projections.withColumn("pace", pace))


def compute_rolling_kpis(
    df: DataFrame, window_lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute KPIs over trailing calendar-day windows for each campaign and reported day.

    The output also includes the number of reported days in the longest window.
    """
    measures = (*CORE_MEASURES, "conversion_value")
    daily_groups = df.filter(all_not_null("ad_date", "campaign_id")).groupBy(
        *CAMPAIGN_KEYS, "ad_date"
    )
    rolling_cols, output_cols = {}, []
    for length in window_lengths:
        suffix = f"_{length}d"
        rolling_cols |= {
            name + suffix: _rolling_sum(col(name), length) for name in measures
        }
        if length == max(window_lengths):
            rolling_cols["days" + suffix] = _rolling_sum(lit(1), length).cast("int")
            output_cols.append("days" + suffix)
        output_cols += [
            "spend" + suffix,
            *ratio_columns("ctr", "cpa", "roas", suffix=suffix),
        ]
    rolling_totals = daily_groups.agg(*sums(*measures)).withColumns(rolling_cols)
    return cast_money_to_double(
        rolling_totals.select(*CAMPAIGN_KEYS, "ad_date", *output_cols)
    )


def _rolling_sum(value: Column, window_days: int) -> Column:
    """Sum `value` over the trailing `window_days` days; null if there are no non-null values.

    Uses the difference of two cumulative sums, because Spark recomputes a sliding frame for every
    row but evaluates a cumulative frame incrementally.
    """
    current_window, lagged_window = (
        calendar_day_window(*CAMPAIGN_KEYS).rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -window_days)
    )
    total, count = F.sum(value), F.count(value)
    difference = total.over(current_window) - coalesce_zero(total.over(lagged_window))
    return when(count.over(current_window) > count.over(lagged_window), difference)


def compute_weekly_changes(df: DataFrame) -> DataFrame:
    """Compare each ad group's spend and CPA week over week. A missing prior week gives nulls."""
    weekly = df.filter(all_not_null(*GRAIN)).groupBy(*AD_GROUP_KEYS, week_start())
    weekly = cast_money_to_double(weekly.agg(*sums("spend", "conversions"))).select(
        "*", *ratio_columns("cpa")
    )
    week_window = Window.partitionBy(*AD_GROUP_KEYS).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    metrics = ("spend", "cpa")
    return weekly.withColumns(
        {
            f"previous_{name}": when(is_consecutive, lag(name).over(week_window))
            for name in metrics
        }
    ).withColumns(
        {f"{name}_ratio": safe_divide(name, f"previous_{name}") for name in metrics}
    )


def decompose_efficiency_changes(df: DataFrame) -> DataFrame:
    """Split each month's change in a platform's yield (conversions / spend) into four effects.

    Campaigns active in both months contribute the rate effect (changes in their own yields) and
    the mix effect (budget shifts between them). Launched and stopped campaigns account for the rest.
    """
    campaign_months = (
        df.filter(all_not_null("ad_date", "campaign_id"))
        .groupBy(*CAMPAIGN_KEYS, month_start())
        .agg(*sums_or_zero("spend", "conversions"))
        .filter(all_positive("spend"))
    )
    month_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("month_start")
    active_prev_month = (
        lag("month_start").over(month_window).eqNullSafe(add_months("month_start", -1))
    )
    active_next_month = (
        lead("month_start").over(month_window).eqNullSafe(add_months("month_start", 1))
    )
    current_yield = safe_divide("conversions", "spend")
    campaign_history = campaign_months.withColumns(
        {
            "ran_before": active_prev_month,
            "runs_on": active_next_month,
            "spend_before": lag("spend").over(month_window),
            "yield_before": lag(current_yield).over(month_window),
        }
    )

    # Spend share * yield = conversions / total monthly spend, so each effect can be summed
    # as conversions here and divided by monthly spend afterwards.
    is_continuing = col("ran_before")
    prev_spend = col("spend_before")
    conversion_aggs = {
        "gained": sum_where(
            is_continuing, prev_spend * (current_yield - col("yield_before"))
        ),
        "at_old_budgets": sum_where(is_continuing, prev_spend * current_yield),
        "continued": sum_where(is_continuing, "conversions"),
        "launched": sum_where(~is_continuing, "conversions"),
        "ending": sum_where(~col("runs_on"), "conversions"),
    }
    platform_months = campaign_history.groupBy("platform", "month_start").agg(
        *sums("spend", "conversions"),
        *[coalesce_zero(total).alias(name) for name, total in conversion_aggs.items()],
    )
    month_summary = struct("month_start", "spend", "conversions", "ending")
    platform_months = platform_months.withColumn(
        "before",
        lag(month_summary).over(Window.partitionBy("platform").orderBy("month_start")),
    )
    yield_at_prev_mix = safe_divide("at_old_budgets", "before.spend")
    effects = {
        "previous_yield": safe_divide("before.conversions", "before.spend"),
        "current_yield": current_yield,
        "rate_effect": safe_divide("gained", "before.spend"),
        "mix_effect": safe_divide("continued", "spend") - yield_at_prev_mix,
        "launch_effect": safe_divide("launched", "spend"),
        "stop_effect": safe_divide(-col("before.ending"), "before.spend"),
    }
    is_consecutive = col("before.month_start") == add_months("month_start", -1)
    return platform_months.filter(is_consecutive).select(
        "platform", "month_start", *alias_columns(effects)
    )


def build_launch_cohorts(df: DataFrame) -> DataFrame:
    """Compute active ad group counts and KPIs by platform, launch month and weeks since launch."""
    daily_totals = (
        df.filter(all_not_null(*GRAIN)).groupBy(*GRAIN).agg(*sums(*CORE_MEASURES))
    )
    age_week = floor(datediff("ad_date", "launch") / 7).cast("int").alias("age_week")
    ad_group_weeks = (
        daily_totals.withColumn(
            "launch", F.min("ad_date").over(Window.partitionBy(*AD_GROUP_KEYS))
        )
        .groupBy(*AD_GROUP_KEYS, month_start("launch").alias("cohort_month"), age_week)
        .agg(*sums(*CORE_MEASURES))
    )
    cohort_weeks = ad_group_weeks.groupBy("platform", "cohort_month", "age_week").agg(
        F.count("*").alias("active_ad_groups"), *sums(*CORE_MEASURES)
    )
    # Every ad group is active in its first week, so that week's count is the size of the cohort.
    cohort_size = F.max("active_ad_groups").over(
        Window.partitionBy("platform", "cohort_month")
    )
    return cast_money_to_double(cohort_weeks).select(
        "platform",
        "cohort_month",
        "age_week",
        cohort_size.alias("cohort_size"),
        "active_ad_groups",
        "spend",
        *ratio_columns("ctr", "cpa"),
    )
