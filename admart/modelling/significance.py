"""Statistical significance tests and bootstrap confidence intervals."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from admart.feeds import AD_GROUP_KEYS, CAMPAIGN_KEYS, GRAIN
from admart.functions.arithmetic import safe_divide, sums, to_money_units
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null, all_positive
from admart.modelling.trials import aggregate_ad_group_trials
from admart.operators.joins import with_group_totals
from admart.runtime import materialize

BOOTSTRAP_BLOCKS = 8192
MIN_CONVERTING_AD_GROUPS = 30

_UNIFORM_STEPS = 2**32
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def run_ad_group_z_tests(df: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run a two-proportion z-test of each ad group's CVR against the rest of its campaign."""
    aggregations = {
        "all_clicks": (F.sum, "clicks"),
        "all_conversions": (F.sum, "conversions"),
    }
    trials_df = materialize(aggregate_ad_group_trials(df))
    ad_groups_df = with_group_totals(
        trials_df, CAMPAIGN_KEYS, aggregations, ["ad_group_id"]
    )

    clicks = col("clicks")
    rest_clicks = col("all_clicks") - col("clicks")
    rate = safe_divide("conversions", clicks)
    rest_rate = safe_divide(col("all_conversions") - col("conversions"), rest_clicks)
    pooled_rate = safe_divide("all_conversions", "all_clicks")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / clicks + 1 / rest_clicks)
    )
    z_scores_df = ad_groups_df.filter(all_positive(rest_clicks)).select(
        *AD_GROUP_KEYS,
        "clicks",
        rate.alias("cvr"),
        rest_rate.alias("rest_cvr"),
        safe_divide(rate - rest_rate, standard_error).alias("z_score"),
    )
    z_score = col("z_score")
    verdict = when(z_score >= critical_z, "better").when(
        z_score <= -critical_z, "worse"
    )
    return z_scores_df.withColumn("verdict", verdict.otherwise("unclear"))


def bootstrap_cpa_intervals(
    df: DataFrame, confidence: float = 0.9, num_replicates: int = 500
) -> DataFrame:
    """Bootstrap confidence intervals for each platform's monthly CPA, resampling by ad group.

    Uses the Poisson bootstrap over hashed blocks (Chamandy et al., "Estimating uncertainty for
    massive data streams", 2012). Ad groups are aggregated into a fixed number of blocks, so the
    resampling cost is bounded regardless of data volume. Weights are derived from hashes and sums
    use integer units, so the result is deterministic.
    """
    month_keys = ("platform", "month_start")
    is_valid = all_not_null(*GRAIN) & (col("spend") >= 0) & (col("conversions") >= 0)
    block_id = pmod(xxhash64(*AD_GROUP_KEYS), lit(BOOTSTRAP_BLOCKS)).alias("block")
    blocks_df = (
        df.filter(is_valid)
        .groupBy(*AD_GROUP_KEYS, month_start())
        .agg(*sums("spend", "conversions"))
        .groupBy(*month_keys, block_id)
        .agg(
            count("*").alias("ad_groups"),
            count_if(all_positive("conversions")).alias("converting"),
            *[
                to_money_units(F.sum(name)).alias(name)
                for name in ("spend", "conversions")
            ],
        )
        .withColumn("seed", xxhash64(*month_keys, "block"))
        # Blocks are small but CPU-intensive; repartition so Spark does not run them in one task.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "seed")
    )

    # Replicate 0 is the observed data, without resampling.
    is_observed = col("replicate") == 0
    weight = when(is_observed, 1).otherwise(
        _poisson_weight(xxhash64("seed", "replicate"))
    )
    spend, conversions = (
        F.sum(col(name) * col("weight")) for name in ("spend", "conversions")
    )
    replicates_df = (
        blocks_df.withColumn(
            "replicate", explode(sequence(lit(0), lit(num_replicates)))
        )
        .withColumn("weight", weight)
        .groupBy(*month_keys, "replicate")
        .agg(
            *sums("ad_groups", "converting"),
            safe_divide(spend, conversions).alias("cpa"),
        )
    )

    def get_observed_value(col_name: str) -> Column:
        return F.max(when(is_observed, col(col_name)))

    tail_prob = (1 - confidence) / 2
    bounds = when(
        get_observed_value("converting") >= MIN_CONVERTING_AD_GROUPS,
        percentile(when(~is_observed, col("cpa")), [tail_prob, 1 - tail_prob]),
    )
    return replicates_df.groupBy(*month_keys).agg(
        get_observed_value("ad_groups").alias("ad_group_count"),
        get_observed_value("cpa").alias("cpa"),
        bounds[0].alias("cpa_low"),
        bounds[1].alias("cpa_high"),
    )


def _poisson_weight(hash_col: Column) -> Column:
    """Convert a hash to a Poisson(1) sample using inverse transform sampling."""
    uniform = hash_col.bitwiseAND(_UNIFORM_STEPS - 1)
    cases = [
        when(uniform < int(cumulative_prob * _UNIFORM_STEPS), k)
        for k, cumulative_prob in enumerate(_POISSON_CDF)
    ]
    return coalesce(*cases, lit(len(cases)))
