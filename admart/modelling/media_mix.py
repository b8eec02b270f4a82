"""Media mix model that estimates incremental conversions per channel (platform and objective).

Platform attribution includes conversions that would have happened anyway, and spend is confounded
with demand. The model therefore fits first-party conversions per market and day as a non-negative
baseline plus each channel's response with carry-over and saturation (Sun et al., "Geo-level
Bayesian hierarchical media mix modeling", 2017). Each market has its own level and each day its own
demand factor, so channel effects are identified only by how a market deviates from the others when
its spend does. See `admart.modelling.market_response` for the formula.

A single model is fitted to all markets and days, regardless of data volume. Each iteration is one
Spark pass over the markets, and the driver only collects sums whose size is bounded by the number
of days and channels.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
    xxhash64,
    zip_with,
)

from admart.functions.arithmetic import coalesce_zero, safe_divide, sum_where
from admart.functions.columns import all_not_null
from admart.modelling.market_response import (
    ParameterLayout,
    carry_over,
    predicted,
    summed,
)
from admart.operators.joins import lookup_join
from admart.operators.star import StarSchema
from admart.runtime import materialize, create_local_dataframe

CHANNEL = ("platform", "campaign_objective")
HOLDOUT_MARKET_MODULUS = 4

# Prior standard deviations of log demand: day of week, trend and seasonality, and daily noise.
# The seasonal prior is wide so that sharp peaks count as demand and do not bias channel effects.
WEEKDAY_SPREAD = 0.3
SEASON_SPREAD = 1.5
DAY_SPREAD = 0.01
SEASON_DAYS = 120
# Prior standard deviations of (log max effect, log half saturation, logit carry-over) and of the
# market size exponents.
SHAPE_SPREADS, POWER_SPREAD = (2.0, 1.0, 1.5), 0.5
# Prior for the combined max effect of all channels, as a fraction of mean daily conversions.
PRIOR_CEILING_SHARE = 0.5
MIN_NOISE = 0.01

MAX_STEPS = 60
# Convergence tolerance: a smaller expected gain in log posterior does not justify another pass.
MIN_IMPROVEMENT = 0.1
Z_SCORE_90 = 1.645

EFFECT_SCHEMA = """
    platform string, campaign_objective string, spend double, reported_conversions double,
    incremental_conversions double, incremental_low double, incremental_high double,
    incremental_cpa double, marginal_cpa double, carry_over double, half_saturation_spend double,
    baseline_conversions double, incremental_share double
"""
BACKTEST_SCHEMA = """
    market_id bigint, ad_date date, conversions double, modelled double, season_only double
"""


@dataclass(frozen=True)
class MediaMixResult:
    """Estimated channel effects and backtest predictions for the held-out observations.

    Each effect has a 90% credible interval, which is wide when the data is uninformative. Its share
    is relative to all modelled conversions; `baseline_conversions` is the non-incremental remainder
    and is the same in every row. Half saturation is given as daily spend in an average-size market.
    """

    effects: DataFrame
    backtest: DataFrame


def fit_media_mix(
    ads_df: DataFrame,
    ad_group_markets_df: DataFrame,
    market_conversions_df: DataFrame,
    holdout_days: int = 28,
) -> MediaMixResult:
    """Fit the model to ad report rows and conversion counts by `market_id` and `date`.

    An ad group's spend is split evenly across its markets. Ad groups without a market and markets
    without conversion data are excluded. The backtest fit holds out the last `holdout_days` days
    for about a quarter of the markets, selected by hash.
    """
    spark = ads_df.sparkSession
    conversions_df = materialize(
        _aggregate_market_conversions(market_conversions_df, holdout_days)
    )
    market_ids_df = conversions_df.select("market_id").distinct()
    spend_df = materialize(
        _aggregate_market_spend(ads_df, ad_group_markets_df).join(
            market_ids_df, "market_id"
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("spend", "conversions")]
    channels = sorted(
        spend_df.groupBy(*CHANNEL)
        .agg(*sum_exprs, avg("spend").alias("usual"))
        .collect()
    )
    if not channels:
        return MediaMixResult(
            *(
                create_local_dataframe(spark, [], schema)
                for schema in (EFFECT_SCHEMA, BACKTEST_SCHEMA)
            )
        )

    calendar_df = conversions_df.select("day").union(spend_df.select("day")).distinct()
    days = sorted(row.day for row in calendar_df.collect())
    mean_conversions = max(conversions_df.agg(avg("conversions")).first()[0], 1)
    layout = ParameterLayout(np.array(days), len(channels), mean_conversions)
    markets_df = materialize(_collect_market_series(conversions_df, spend_df, channels))
    posterior = _Posterior(markets_df, layout, *_build_prior(layout, channels))

    backtest_fit = posterior.climb(posterior.prior_mean, trial=True)
    final_fit = posterior.climb(backtest_fit.parameters, trial=False)
    predictions_df = markets_df.mapInArrow(
        partial(predicted, layout, backtest_fit.parameters),
        "market_id bigint, day bigint, modelled double",
    )
    effects_df = create_local_dataframe(
        spark, _estimate_channel_effects(final_fit, layout, channels), EFFECT_SCHEMA
    )
    return MediaMixResult(
        effects_df, _with_seasonal_baseline(conversions_df, predictions_df)
    )


def build_single_market_tables(ads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build fallback market tables with a single market and platform-reported conversions.

    Incremental effects are only weakly identified from one market, so expect wide intervals.
    """
    market_id = lit(0).cast("bigint").alias("market_id")
    grouped_by_date = ads_df.groupBy(market_id, col("ad_date").alias("date"))
    return (
        ads_df.select("platform", "ad_group_id", market_id).distinct(),
        grouped_by_date.agg(F.sum("conversions").alias("conversions")),
    )


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by eigendecomposition. `rhs` can be a vector or a matrix.

    `np.linalg.solve` and `inv` are not safe here. Some OpenBLAS builds deadlock in their threaded
    LU factorisation once the process has forked, and starting a Spark session forks it.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors / eigenvalues) @ (eigenvectors.T @ rhs)


def _aggregate_market_conversions(
    market_conversions_df: DataFrame, holdout_days: int
) -> DataFrame:
    valid_df = market_conversions_df.filter(
        all_not_null("market_id", "date", "conversions")
    )
    last_day = valid_df.agg(F.max(unix_date("date"))).scalar()
    is_holdout_market = xxhash64("market_id") % HOLDOUT_MARKET_MODULUS == 0
    return (
        valid_df.distinct()
        .groupBy("market_id", unix_date("date").alias("day"))
        .agg(F.sum("conversions").cast("double").alias("conversions"))
        .withColumn(
            "held_out", is_holdout_market & (col("day") > last_day - holdout_days)
        )
    )


def _aggregate_market_spend(
    ads_df: DataFrame, ad_group_markets_df: DataFrame
) -> DataFrame:
    join_keys = ["platform", "ad_group_id"]
    measures = ["spend", "conversions"]
    targeting_df = ad_group_markets_df.select(*join_keys, "market_id").distinct()
    targeting_df = lookup_join(
        targeting_df,
        targeting_df.groupBy(*join_keys).agg(count("*").alias("markets")),
        join_keys,
    )
    daily_df = (
        StarSchema.of(ads_df)
        .dated()
        .roll_up([*CHANNEL, "ad_group_id", "ad_date"], measures)
    )
    return (
        lookup_join(daily_df, targeting_df, join_keys, "inner")
        .groupBy("market_id", *CHANNEL, unix_date("ad_date").alias("day"))
        .agg(
            *[
                coalesce_zero(F.sum(safe_divide(name, "markets"))).alias(name)
                for name in measures
            ]
        )
    )


def _collect_market_series(
    conversions_df: DataFrame, spend_df: DataFrame, channels: list[Row]
) -> DataFrame:
    """Collect `counts` and `spend` arrays per market, each at most days * channels long."""
    channel_names = lit(["/".join(channel[:2]) for channel in channels])
    channel_idx = (array_position(channel_names, concat_ws("/", *CHANNEL)) - 1).alias(
        "channel"
    )
    conversion_structs_df = conversions_df.select(
        "market_id", struct("day", "conversions", "held_out").alias("counts")
    )
    spend_structs_df = spend_df.select(
        "market_id", struct("day", channel_idx, "spend").alias("spend")
    )
    return (
        conversion_structs_df.unionByName(spend_structs_df, allowMissingColumns=True)
        .groupBy("market_id")
        .agg(*[collect_list(name).alias(name) for name in ("counts", "spend")])
    )


def _build_prior(
    layout: ParameterLayout, channels: list[Row]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and precision matrix of the Gaussian prior."""
    day_lags = np.abs(layout.days[:, None] - layout.days)
    demand_covariance = (
        WEEKDAY_SPREAD**2 * (day_lags % 7 == 0)
        + SEASON_SPREAD**2 * np.exp(-day_lags / SEASON_DAYS)
        + DAY_SPREAD**2 * (day_lags == 0)
    )
    stddevs = np.append(np.repeat(SHAPE_SPREADS, len(channels)), [POWER_SPREAD] * 2)
    precision = np.diag(np.append(np.zeros(len(day_lags)), stddevs**-2))
    precision[: len(day_lags), : len(day_lags)] = solve_symmetric(
        demand_covariance, np.eye(len(day_lags))
    )

    mean = np.zeros(len(precision))
    _, log_max_effect, log_half_sat, _, size_exponents = layout.split(mean)
    log_max_effect += np.log(
        PRIOR_CEILING_SHARE * layout.usual_conversions / len(channels)
    )
    log_half_sat += np.log([max(channel.usual, 1) for channel in channels])
    size_exponents += 0.5
    return mean, precision


@dataclass(frozen=True)
class _PosteriorEvaluation:
    """The negative log posterior at the given parameters, with its quadratic approximation."""

    parameters: np.ndarray
    cost: float
    descent: np.ndarray
    curvature: np.ndarray
    sums: dict[str, np.ndarray]


@dataclass(frozen=True)
class _Posterior:
    markets: DataFrame
    layout: ParameterLayout
    prior_mean: np.ndarray
    prior_precision: np.ndarray

    def climb(
        self, initial_parameters: np.ndarray, trial: bool
    ) -> _PosteriorEvaluation:
        """Find the maximum a posteriori (MAP) estimate using Levenberg-Marquardt."""
        best = self._at(initial_parameters, trial)
        damping = 1.0
        for _ in range(MAX_STEPS):
            step = solve_symmetric(
                best.curvature + damping * np.eye(len(initial_parameters)), best.descent
            )
            if step @ best.descent / 2 < MIN_IMPROVEMENT:
                break
            # Reject steps above 1 in log space (a factor of e), where the approximation fails.
            candidate = (
                self._at(best.parameters + step, trial)
                if np.abs(step).max() <= 1
                else best
            )
            best, damping = (
                (candidate, damping / 8)
                if candidate.cost < best.cost
                else (best, damping * 4)
            )
        return best

    def _at(self, parameters: np.ndarray, trial: bool) -> _PosteriorEvaluation:
        partial_sums_df = self.markets.mapInArrow(
            partial(summed, self.layout, parameters, trial),
            "name string, row bigint, values array<double>",
        )
        sums = _sum_partial_matrices(partial_sums_df)
        num_obs, sum_squares, _ = sums["errors"][0]
        noise_variance = sum_squares / max(num_obs, 1) + MIN_NOISE**2
        offset = parameters - self.prior_mean
        prior_grad = self.prior_precision @ offset
        cost = (num_obs * np.log(noise_variance) + offset @ prior_grad) / 2
        hessian = sums["curvature"] / noise_variance + self.prior_precision
        return _PosteriorEvaluation(
            parameters,
            cost,
            sums["gradient"][0] / noise_variance - prior_grad,
            hessian,
            sums,
        )


def _sum_partial_matrices(partial_sums_df: DataFrame) -> dict[str, np.ndarray]:
    """Sum the per-partition matrices element-wise and collect the results to the driver."""

    def add_arrays(acc: Column, row: Column) -> Column:
        return zip_with(acc, row, lambda x, y: coalesce_zero(x) + y)

    array_sum = aggregate(
        collect_list("values"), array().cast("array<double>"), add_arrays
    )
    totals_df = partial_sums_df.groupBy("name", "row").agg(array_sum.alias("values"))
    matrices = groupby(sorted(totals_df.collect()), itemgetter("name"))
    return {
        name: np.array([row["values"] for row in matrix]) for name, matrix in matrices
    }


def _estimate_channel_effects(
    fit: _PosteriorEvaluation, layout: ParameterLayout, channels: list[Row]
) -> list[tuple]:
    shape_grads = fit.sums["by_shape"]
    baseline = fit.sums["baseline"].item()
    incremental = shape_grads[0]
    marginal = -shape_grads[1]
    jacobian = np.hstack([np.diag(grad) for grad in shape_grads])
    shape_slice = slice(len(layout.days), len(layout.days) + jacobian.shape[1])
    covariance = solve_symmetric(fit.curvature, np.eye(len(fit.curvature)))
    variances = np.diag(jacobian @ covariance[shape_slice, shape_slice] @ jacobian.T)
    # Autocorrelated residuals reduce the effective sample size, so widen the intervals.
    _, sum_squares, sum_lag_products = fit.sums["errors"][0]
    autocorrelation = np.clip(sum_lag_products / (sum_squares or 1), 0, 0.95)
    margins = Z_SCORE_90 * np.sqrt(
        variances * (1 + autocorrelation) / (1 - autocorrelation)
    )

    _, _, log_half_sat, logit_carry, _ = layout.split(fit.parameters)
    effects = []
    for i, channel in enumerate(channels):
        interval = max(incremental[i] - margins[i], 0.0), incremental[i] + margins[i]
        cpas = [
            channel.spend / lift if lift else None
            for lift in (incremental[i], marginal[i])
        ]
        curve_params = carry_over(logit_carry[i]), np.exp(log_half_sat[i])
        share = incremental[i] / (baseline + incremental.sum() or 1)
        effects.append(
            (
                *channel[:4],
                incremental[i],
                *interval,
                *cpas,
                *curve_params,
                baseline,
                share,
            )
        )
    return effects


def _with_seasonal_baseline(
    conversions_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Add a baseline that ignores ad spend: the market's mean times the daily seasonal index."""
    is_train = ~col("held_out")
    market_means_df = (
        conversions_df.filter(is_train)
        .groupBy("market_id")
        .agg(avg("conversions").alias("usual"))
    )
    with_means_df = conversions_df.join(market_means_df, "market_id")
    seasonal_index = safe_divide(
        sum_where(is_train, "conversions"), sum_where(is_train, "usual")
    )
    seasonal_index_df = with_means_df.groupBy("day").agg(
        coalesce(seasonal_index, lit(1.0)).alias("index")
    )
    return (
        with_means_df.join(predictions_df, ["market_id", "day"])
        .join(broadcast(seasonal_index_df), "day")
        .select(
            "market_id",
            date_from_unix_date("day").alias("ad_date"),
            "conversions",
            "modelled",
            (col("usual") * col("index")).alias("season_only"),
        )
    )
