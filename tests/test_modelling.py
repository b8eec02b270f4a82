"""Test fitted models against brute-force references and synthetic ground truth."""

import math
import random
import subprocess
import sys
from decimal import Decimal

import numpy as np
import pytest

from admart.modelling import budgets, jobs, profiles, significance, smoothing
from admart.modelling.media_mix import build_single_market_tables, fit_media_mix
from admart.runtime import create_local_dataframe
from admart.sources.tables import MARKET_SCHEMAS, read_ad_rows
from tests.compare import run_sql
from tests.data import make_ad_row, day, make_ad_df, values


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cpa_intervals_match_ad_group_bootstrap(spark, folder):
    months = run_sql(
        folder,
        """
        SELECT platform, month_start, list(paid), list(won)
        FROM (SELECT platform, date_trunc('month', ad_date)::DATE AS month_start, campaign_id,
                     ad_group_id, sum(spend)::DOUBLE AS paid, sum(conversions) AS won
              FROM ad_rows
              WHERE ad_date IS NOT NULL AND campaign_id || ad_group_id IS NOT NULL
                AND spend >= 0 AND conversions >= 0
              GROUP BY ALL ORDER BY ALL)
        GROUP BY ALL ORDER BY ALL
        """,
    ).fetchall()
    actual = values(jobs.cpa_confidence_intervals(spark, folder))
    assert [row[:3] for row in actual] == [(*row[:2], len(row[2])) for row in months]
    for (*_, cpa, low, high), (*_, spend, conversions) in zip(actual, months):
        spend = np.array(spend)
        conversions = np.array(conversions)
        assert cpa == (
            pytest.approx(spend.sum() / conversions.sum())
            if conversions.any()
            else None
        )
        if np.count_nonzero(conversions) < 30:
            assert (low, high) == (None, None)
            continue
        samples = np.random.default_rng(0).integers(len(spend), size=(5000, len(spend)))
        bootstrap_cpas = spend[samples].sum(axis=1) / conversions[samples].sum(axis=1)
        assert 0.01 < (bootstrap_cpas < low).mean() < 0.12
        assert 0.88 < (bootstrap_cpas < high).mean() < 0.99

    assert (
        values(
            significance.bootstrap_cpa_intervals(
                read_ad_rows(spark, folder).repartition(5)
            )
        )
        == actual
    )


def test_cpa_intervals_are_accurate_with_more_ad_groups_than_blocks(spark):
    rng = np.random.default_rng(1)
    count = 3 * significance.BOOTSTRAP_BLOCKS
    spend = rng.lognormal(4, 1, count).round()
    conversions = rng.poisson(3, count)
    rows = [
        make_ad_row(group=str(i), spend=spend[i], conversions=conversions[i])
        for i in range(count)
    ]
    actual = significance.bootstrap_cpa_intervals(make_ad_df(spark, rows)).first()
    samples = (rng.integers(count, size=count) for _ in range(2000))
    bootstrap_cpas = np.array(
        [spend[idx].sum() / conversions[idx].sum() for idx in samples]
    )
    assert actual.ad_group_count == count
    assert 0.02 < (bootstrap_cpas < actual.cpa_low).mean() < 0.08
    assert 0.92 < (bootstrap_cpas < actual.cpa_high).mean() < 0.98


def log_likelihood(trials, alpha: float, beta: float) -> float:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    terms = [
        log_beta(conversions + alpha, clicks - conversions + beta)
        for clicks, conversions in trials
    ]
    return sum(terms) / len(terms) - log_beta(alpha, beta)


def assert_optimal_priors(rates_df):
    for _, ad_groups in rates_df.toPandas().groupby("platform"):
        trials = list(zip(ad_groups.clicks, ad_groups.conversions))
        ((alpha, beta),) = set(zip(ad_groups.prior_alpha, ad_groups.prior_beta))
        assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 100_000
        grid, scale_factors = np.logspace(-2, 5, 22), (0.8, 0.97, 1, 1.03, 1.25)
        candidates = [(a, b) for a in grid for b in grid]
        candidates += [
            (alpha * a, beta * b) for a in scale_factors for b in scale_factors
        ]
        best = max(
            log_likelihood(trials, *np.clip(prior, 0.01, 100_000))
            for prior in candidates
        )
        assert log_likelihood(trials, alpha, beta) > best - 0.001
        expected = (ad_groups.conversions + alpha) / (ad_groups.clicks + alpha + beta)
        np.testing.assert_allclose(ad_groups.smoothed_cvr, expected)


def test_prior_fits_at_least_as_well_as_grid_search(spark, folder):
    assert_optimal_priors(jobs.smoothed_conversion_rates(spark, folder))


def test_prior_is_optimal_at_parameter_bounds(spark):
    cases = {
        "never": [(50, 0), (900, 0)],
        "always": [(50, 50), (3, 3)],
        "all or nothing": [(40, 40), (40, 0), (7, 0)],
        "one rate": [
            (10**7 + 20 * step, 500_000 + step) for step in range(0, 30_000, 1000)
        ],
        "single click": [(1, 1), (1, 0), (1, 0)],
    }
    rows = [
        make_ad_row(platform, group=str(i), clicks=clicks, conversions=conversions)
        for platform, trials in cases.items()
        for i, (clicks, conversions) in enumerate(trials)
    ]
    assert_optimal_priors(smoothing.compute_smoothed_rates(make_ad_df(spark, rows)))


def assert_optimal_budgets(plan):
    plan = plan.toPandas()
    squared_efficiency = (plan.conversions / plan.spend) ** 2
    low, high = 1e-40, 1e40
    for _ in range(200):
        mid = math.sqrt(low * high)
        budget = plan.spend * (mid * squared_efficiency).clip(0.5, 1.5)
        low, high = (mid, high) if budget.sum() < plan.spend.sum() else (low, mid)
    np.testing.assert_allclose(plan.new_budget, budget, rtol=1e-9)
    expected = plan.conversions * np.sqrt(budget / plan.spend)
    np.testing.assert_allclose(plan.expected_conversions, expected, rtol=1e-9)


def test_budgets_match_bisection_solution(spark, folder):
    assert_optimal_budgets(jobs.budget_reallocation(spark, folder))


@pytest.mark.parametrize(
    "campaigns",
    [
        [(10, 1)],
        [(10, 1), (10, 100)],
        [(10, 1), (20, 2), (30, 3)],
        [("0.0001", 1000), (10**9, 1), (5, 5)],
        [(2**exponent, 3) for exponent in range(30)],
    ],
)
def test_budgets_are_optimal_in_edge_cases(spark, campaigns):
    rows = [
        make_ad_row(campaign=str(i), spend=spend, conversions=conversions)
        for i, (spend, conversions) in enumerate(campaigns)
    ]
    assert_optimal_budgets(budgets.reallocate_budget(make_ad_df(spark, rows)))


def test_two_campaign_budget_split_maximises_conversions(spark):
    rows = [
        make_ad_row(spend=100, conversions=10),
        make_ad_row("tiktok", spend=100, conversions=12),
    ]
    splits = np.linspace(50, 150, 10_001)
    best = splits[np.argmax(10 * np.sqrt(splits) + 12 * np.sqrt(200 - splits))]
    actual = values(budgets.reallocate_budget(make_ad_df(spark, rows)), "new_budget")
    assert actual == pytest.approx([best, 200 - best], abs=0.01)


def test_price_index_matches_row_level_fit(spark, folder):
    ads = run_sql(
        folder,
        """
        SELECT platform, campaign_id, date_trunc('month', ad_date) AS month_start,
               spend::DOUBLE AS spend, impressions
        FROM ad_rows
        WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND spend > 0 AND impressions > 0
        """,
    ).df()

    def spend_per_weighted_impression(weights, key):
        group_keys = [ads.platform, ads[key]]
        weighted_impressions = (
            (ads.impressions * weights).groupby(group_keys).transform("sum")
        )
        return ads.spend.groupby(group_keys).transform("sum") / weighted_impressions

    ads["price"] = 1.0
    for _ in range(20):
        ads["price"] = spend_per_weighted_impression(
            spend_per_weighted_impression(ads.price, "campaign_id"), "month_start"
        )
    months = ads.groupby(["platform", "month_start"])
    prices = months.price.first()
    expected_index = prices / prices.groupby("platform").transform("first")

    actual = (
        jobs.market_price_index(spark, folder)
        .sort("platform", "month_start")
        .toPandas()
    )
    np.testing.assert_allclose(actual.price_index, expected_index)
    np.testing.assert_allclose(
        actual.cpm, 1000 * months.spend.sum() / months.impressions.sum()
    )
    assert list(actual.campaign_count) == list(months.campaign_id.nunique())


def test_segments_are_compact_and_match_nearest_centroid(spark, folder):
    actual = jobs.segment_ad_groups(spark, folder).toPandas()
    log_features = np.log(actual[["ctr", "cpm", "cvr"]].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(actual.segment) == set(range(6))
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert ((points - centroids[actual.segment]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_identical_points_share_segment_with_few_distinct_points(spark, distinct):
    rows = [
        make_ad_row(
            group=f"{point}/{scale}",
            impressions=1000 * scale,
            clicks=100 * scale,
            spend=Decimal("0.1") * 3**point * scale,
            conversions=scale,
        )
        for point in range(distinct)
        for scale in range(1, 300 if point == 0 else 4)
    ]
    pairs = set(values(profiles.segment(make_ad_df(spark, rows)), "cpm", "segment"))
    assert len(pairs) == distinct
    assert {segment for _, segment in pairs} == set(range(min(distinct, 6)))


def make_synthetic_markets(spark, market_count: int):
    """Return synthetic media mix tables, true incremental conversions and total conversions.

    TikTok drives conversions with a lag. Google has no effect but receives all the attribution.
    Baseline demand accounts for three quarters of conversions, and spend tracks that demand,
    including its peak.
    """
    rng = random.Random(2)
    ad_rows = []
    targeting_rows = []
    conversion_rows = []
    incremental = 0.0
    for market in range(market_count):
        market_size = rng.uniform(0.5, 3)
        adstock = 100 * market_size
        targeting_rows += [
            (market, platform, str(market)) for platform in ("tiktok", "google")
        ]
        for offset in range(120):
            peak = 0.8 * math.exp(-((offset - 70) ** 2) / 30)
            demand = market_size * (1 + 0.2 * (offset % 7 > 4) + peak)
            spend = {
                platform: round(demand * rng.uniform(20, 180))
                for platform in ("tiktok", "google")
            }
            adstock = 0.6 * adstock + 0.4 * spend["tiktok"]
            effect = 200 * market_size * adstock / (adstock + 100 * market_size)
            incremental += effect
            observed = round((300 * demand + effect) * rng.gauss(1, 0.01))
            conversion_rows.append(
                (len(conversion_rows), market, day(offset), observed)
            )
            attributed = {"google": observed, "tiktok": 0}
            ad_rows += [
                make_ad_row(
                    platform,
                    day(offset),
                    group=str(market),
                    spend=amount,
                    conversions=attributed[platform],
                )
                for platform, amount in spend.items()
            ]
    total = sum(row[3] for row in conversion_rows)
    raw_conversion_rows = [
        *conversion_rows,
        *conversion_rows[:50],
        (-1, None, None, None),
    ]
    tables = zip((targeting_rows * 2, raw_conversion_rows), MARKET_SCHEMAS.values())
    return (
        [
            make_ad_df(spark, ad_rows),
            *(create_local_dataframe(spark, *table) for table in tables),
        ],
        incremental,
        total,
    )


def test_media_mix_recovers_known_effects_despite_large_baseline(spark):
    tables, true_incremental, total = make_synthetic_markets(spark, 24)
    model = fit_media_mix(*tables)
    google, tiktok = model.effects.orderBy("platform").collect()
    assert tiktok.incremental_share == pytest.approx(true_incremental / total, abs=0.02)
    assert tiktok.baseline_conversions == pytest.approx(
        total - true_incremental, rel=0.03
    )
    assert tiktok.carry_over == pytest.approx(0.6, abs=0.03)
    assert tiktok.marginal_cpa > tiktok.incremental_cpa
    assert tiktok.incremental_low < true_incremental < tiktok.incremental_high
    assert google.reported_conversions == total
    assert google.incremental_low == 0 and google.incremental_conversions < total / 50
    backtest = model.backtest.toPandas()
    mae = (
        backtest[["modelled", "season_only"]]
        .sub(backtest.conversions, axis=0)
        .abs()
        .mean()
    )
    assert backtest.ad_date.nunique() == 28 and mae.modelled < mae.season_only / 2

    pooled = (
        fit_media_mix(tables[0], *build_single_market_tables(tables[0]))
        .effects.orderBy("platform")
        .tail(1)
    )
    multi_market_width, pooled_width = (
        row.incremental_high - row.incremental_low for row in (tiktok, *pooled)
    )
    assert pooled_width > 5 * multi_market_width


SOLVE_AFTER_FORK_SCRIPT = """
import os
import numpy as np
from admart.modelling.media_mix import solve_symmetric

if os.fork() == 0:
    os._exit(0)
assert np.allclose(solve_symmetric(np.eye(400) + 1, np.ones(400)), 1 / 401)
"""


def test_solve_symmetric_handles_large_system_after_fork(pytestconfig):
    command = [sys.executable, "-c", SOLVE_AFTER_FORK_SCRIPT]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=60)


def test_incremental_share_of_sample_data_is_about_one_third(
    spark, medium_dir, warehouse
):
    effects = jobs.media_mix_model(spark, medium_dir, warehouse.root).toPandas()
    assert effects.eval(
        "0 <= incremental_low <= incremental_conversions <= incremental_high"
    ).all()
    assert effects.incremental_share.sum() == pytest.approx(1 / 3, abs=0.07)
    score = warehouse.read("models", "media_mix_score").first()
    assert score.model < score.baseline
