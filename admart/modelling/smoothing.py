"""Empirical Bayes smoothing of conversion rates, with a beta prior fitted per platform.

The beta-binomial log-likelihood is a sum of three terms that each depend on one ad group count:
conversions, non-converting clicks and total clicks. The fit therefore needs only three histograms.
Their bins are log-spaced, so 64-bit counts produce at most a few thousand bins.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    log1p,
    stddev_pop,
)

from admart.modelling.trials import aggregate_ad_group_trials
from admart.operators.frames import explode_records
from admart.runtime import materialize, create_local_dataframe

PRIOR_RANGE = (0.01, 100_000.0)

# Bins are 0.5% wide, so every count up to 200 gets its own bin.
BINS_PER_LOG_UNIT = 200


class Histogram:
    """Binned counts. Each bin is approximated by two points with the same mean and variance."""

    def __init__(self, bins: Iterable[Row]):
        mean, stddev, size = np.array(
            sorted((row.mean, row.spread, row.size) for row in bins)
        ).T
        self._values = np.concatenate([mean - stddev, mean + stddev])
        self._weights = np.concatenate([size, size]) / (2 * size.sum())

    def mean(self) -> float:
        return float(self._weights @ self._values)

    def mean_log_rise(self, start: float) -> float:
        """Return the mean log rising factorial, lgamma(start + x) - lgamma(start), over counts x."""
        return float(self._weights @ _log_gamma(self._values + start)) - math.lgamma(
            start
        )


def compute_smoothed_rates(df: DataFrame) -> DataFrame:
    """Compute each ad group's posterior mean conversion rate under its platform's prior."""
    trials = materialize(aggregate_ad_group_trials(df))
    priors = create_local_dataframe(
        df.sparkSession,
        [
            (platform, *fit_prior(histograms))
            for platform, histograms in _build_histograms(trials).items()
        ],
        "platform string, prior_alpha double, prior_beta double",
    )
    alpha = col("prior_alpha")
    beta = col("prior_beta")
    smoothed_cvr = (col("conversions") + alpha) / (col("clicks") + alpha + beta)
    return trials.join(broadcast(priors), "platform").withColumn(
        "smoothed_cvr", smoothed_cvr
    )


def _build_histograms(trials: DataFrame) -> dict[str, dict[str, Histogram]]:
    clicks = col("clicks")
    conversions = col("conversions")
    counts = {"hits": conversions, "misses": clicks - conversions, "clicks": clicks}
    records = [{"kind": lit(kind), "value": value} for kind, value in counts.items()]
    bins = (
        trials.select("platform", explode_records(records))
        .groupBy("platform", "kind", floor(log1p("value") * BINS_PER_LOG_UNIT))
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("spread"),
        )
    )
    bins_by_platform = defaultdict(lambda: defaultdict(list))
    for row in bins.collect():
        bins_by_platform[row.platform][row.kind].append(row)
    return {
        platform: {kind: Histogram(rows) for kind, rows in bins_by_kind.items()}
        for platform, bins_by_kind in bins_by_platform.items()
    }


def fit_prior(histograms: Mapping[str, Histogram]) -> tuple[float, float]:
    """Find the maximum-likelihood alpha and beta in `PRIOR_RANGE` by compass search in log space.

    The search starts from the best of several prior strengths at the pooled rate. Diagonal steps
    change the strength while holding the rate constant, which follows the likelihood ridge.
    """

    def log_likelihood(prior: np.ndarray) -> float:
        alpha, beta = prior
        log_numerator = histograms["hits"].mean_log_rise(alpha) + histograms[
            "misses"
        ].mean_log_rise(beta)
        return log_numerator - histograms["clicks"].mean_log_rise(alpha + beta)

    def select_best_prior(candidates: Iterable[np.ndarray]) -> tuple[float, np.ndarray]:
        clipped = (np.clip(prior, *PRIOR_RANGE) for prior in candidates)
        return max(
            ((log_likelihood(prior), prior) for prior in clipped),
            key=lambda pair: pair[0],
        )

    pooled_rate = histograms["hits"].mean() / histograms["clicks"].mean()
    score, prior = select_best_prior(
        np.outer(np.logspace(-2, 7, 19), [pooled_rate, 1 - pooled_rate])
    )
    directions = np.array(
        [direction for direction in product((-1, 0, 1), repeat=2) if any(direction)]
    )
    step = 0.5
    while step > 1e-4:
        next_score, next_prior = select_best_prior(prior * np.exp(step * directions))
        if next_score > score + 1e-9:
            score, prior, step = next_score, next_prior, min(2 * step, 0.5)
        else:
            step /= 4
    return float(prior[0]), float(prior[1])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive values with Stirling's series, shifting by 8 for accuracy."""
    shifted = values + 8
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    stirling = (
        (shifted - 0.5) * np.log(shifted) - shifted + math.log(2 * math.pi) / 2 + series
    )
    return stirling - np.log(math.prod(values + offset for offset in range(8)))
