"""Daily conversion predictions per ad group.

The prediction is the day's clicks times the overall conversion rate times one factor per level of
`LEVELS`. Each factor is the posterior mean of a gamma-Poisson model: the group's observed
conversions over those expected from coarser levels, shrunk toward 1 when data is sparse. A new ad
group therefore falls back to its campaign, and a new campaign to its platform and objective.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, datediff, least, lit

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import coalesce_zero, safe_divide, sums
from admart.functions.calendar import is_weekend
from admart.functions.columns import all_not_null
from admart.functions.names import classify_objective
from admart.modelling.trials import is_valid_trial
from admart.operators.joins import lookup_join
from admart.runtime import materialize

# Levels from coarse to fine, with prior strength (expected conversions that give data 50% weight).
LEVELS = {
    ("platform", "is_weekend"): 20,
    ("platform", "campaign_objective"): 20,
    CAMPAIGN_KEYS: 5,
    AD_GROUP_KEYS: 10,
}

# Half-life of the time decay applied to training data, to account for ad fatigue.
HALF_LIFE_DAYS = 45

_LOW_CARDINALITY_COLUMNS = {"platform", "is_weekend", "campaign_objective"}


def predict_held_out(df: DataFrame, held_out_days: int = 28) -> DataFrame:
    """Predict daily ad group conversions for the last `held_out_days`, training on earlier days.

    `baseline_conversions` is a naive baseline: clicks times the platform's rate in training.
    """
    valid_df = df.filter(is_valid_trial() & all_not_null("ad_date"))
    max_date = valid_df.agg(F.max("ad_date")).first()[0] or date.max
    split_date = lit(max_date - timedelta(days=held_out_days - 1))

    train_df = materialize(
        _aggregate_history(valid_df.filter(col("ad_date") < split_date), split_date)
    )
    test_df = (
        valid_df.filter(col("ad_date") >= split_date)
        .groupBy(*GRAIN)
        .agg(
            F.max("campaign_name").alias("campaign_name"),
            *sums("clicks", "conversions"),
        )
        .select("*", classify_objective(), is_weekend())
    )

    platform_rates = train_df.groupBy("platform").agg(
        _rate("conversions", "clicks").alias("usual_rate")
    )
    test_df = test_df.join(broadcast(platform_rates), "platform", "left")
    overall_rate = train_df.agg(
        coalesce_zero(_rate("recent_conversions", "recent_clicks"))
    ).first()[0]
    train_df, test_df = (
        split_df.withColumn("rate", lit(overall_rate))
        for split_df in (train_df, test_df)
    )
    for keys, prior in LEVELS.items():
        expected = F.sum(col("recent_clicks") * col("rate"))
        factor = (F.sum("recent_conversions") + prior) / (expected + prior)
        factors = materialize(train_df.groupBy(*keys).agg(factor.alias("factor")))
        if _LOW_CARDINALITY_COLUMNS.issuperset(keys):
            factors = broadcast(factors)
        train_df, test_df = (
            _apply_rate_factors(split_df, factors, keys)
            for split_df in (train_df, test_df)
        )

    return test_df.select(
        *GRAIN,
        "clicks",
        "conversions",
        (col("clicks") * least("rate", lit(1.0))).alias("predicted_conversions"),
        (col("clicks") * coalesce_zero("usual_rate")).alias("baseline_conversions"),
    )


def _aggregate_history(train_df: DataFrame, split_date: Column) -> DataFrame:
    """Pre-aggregate the training data to a few rows per ad group, used to fit all levels."""
    weight = F.pow(lit(0.5), datediff(split_date, "ad_date") / HALF_LIFE_DAYS)
    count_cols = ("clicks", "conversions")
    decayed_sums = [
        F.sum(col(name) * weight).alias(f"recent_{name}") for name in count_cols
    ]
    totals = train_df.groupBy(*AD_GROUP_KEYS, "campaign_name", is_weekend()).agg(
        *sums(*count_cols), *decayed_sums
    )
    return totals.select("*", classify_objective()).drop("campaign_name")


def _rate(conversions_col: str, clicks_col: str) -> Column:
    return safe_divide(F.sum(conversions_col), F.sum(clicks_col))


def _apply_rate_factors(
    df: DataFrame, factors: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    rate = col("rate") * coalesce("factor", lit(1.0))
    return lookup_join(df, factors, join_keys).withColumn("rate", rate).drop("factor")
