"""Test analytics edge cases against hand-calculated values."""

from datetime import date

import pytest

from admart.analytics import delivery, naming, rankings, segments, trends, watchlists
from admart.modelling import budgets, significance
from admart.quality import audits
from tests.data import make_ad_row, day, make_ad_df, values


def test_subtotals_count_distinct_campaigns_across_months(spark):
    rows = [
        make_ad_row(on="2024-03-01"),
        make_ad_row(on="2024-04-01"),
        make_ad_row(on=None),
        make_ad_row(campaign=None),
    ]
    subtotals_df = segments.compute_subtotals(make_ad_df(spark, rows))
    overall_df = subtotals_df.filter("platform = 'ALL' AND campaign_objective = 'ALL'")
    counts = dict(values(overall_df, "ad_month", "campaign_count"))
    assert counts == {"2024-03": 2, "2024-04": 1, "undated": 1, "ALL": 2}


def test_reverting_to_previous_name_starts_new_version(spark):
    names = {0: "Brand", 9: "Brand", 10: "Video", 11: "Brand"}
    rows = [make_ad_row(on=day(offset), name=name) for offset, name in names.items()]
    assert values(
        naming.build_name_history(make_ad_df(spark, rows)).drop(
            "platform", "campaign_id"
        )
    ) == [
        (1, "Brand", "Awareness", day(0), day(10), 100),
        (2, "Video", "Engagement", day(10), day(11), 50),
        (3, "Brand", "Awareness", day(11), None, 50),
    ]


def test_platforms_tied_on_cpa_are_both_flagged_cheapest(spark):
    rows = [
        make_ad_row("google", name="Big Sale", spend="0.3", conversions=3),
        make_ad_row("tiktok", name="big_sale!", spend="0.1", conversions=1),
        make_ad_row("facebook", name="BIG-SALE", spend=0),
    ]
    is_cheapest = dict(
        values(
            naming.find_cross_platform_names(make_ad_df(spark, rows)),
            "platform",
            "is_cheapest",
        )
    )
    assert is_cheapest == {"google": True, "tiktok": True, "facebook": False}


def test_campaign_families_link_transitive_renames_but_not_empty_names(spark):
    rename_chain = [
        make_ad_row("tiktok", campaign=f"{i:02}", name=f"Wave {i + step}", spend=1)
        for i in range(40)
        for step in (0, 1)
    ]
    other_rows = [
        make_ad_row(name="wave_40"),
        make_ad_row(campaign="x", name="--"),
        make_ad_row(campaign="y", name="!"),
    ]
    families_df = naming.build_campaign_families(
        make_ad_df(spark, rename_chain + other_rows)
    ).drop("platform", "campaign_id")
    assert values(families_df.distinct()) == [
        ("google", "c1", 41, 2, 130),
        ("google", "x", 1, 1, 50),
        ("google", "y", 1, 1, 50),
    ]


def test_roas_ranking_breaks_ties_by_spend_then_id(spark):
    spend_by_campaign = {"b": 100, "a": 100, "c": 300, "too small": "99.9999"}
    rows = [
        make_ad_row(campaign=campaign, spend=spend, conversion_value=spend)
        for campaign, spend in spend_by_campaign.items()
    ]
    ranked_df = rankings.rank_campaigns_by_roas(make_ad_df(spark, rows))
    assert set(values(ranked_df, "place", "campaign_id")) == {
        (1, "c"),
        (2, "a"),
        (3, "b"),
    }


def test_tier_ends_at_cumulative_share_threshold(spark):
    rows = [make_ad_row(group=str(spend), spend=spend) for spend in (80, 15, 5, 0)]
    ranked_df = rankings.compute_spend_concentration(make_ad_df(spark, rows))
    assert values(ranked_df, "spend_rank", "running_spend_share", "tier") == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1.0, "C"),
    ]


def test_pacing_fills_missing_days_and_handles_leap_years(spark):
    rows = [
        make_ad_row(on="2024-01-31", spend=58),
        make_ad_row(on="2024-02-02", spend=8),
    ]
    assert values(
        trends.compute_spend_pacing(make_ad_df(spark, rows)).drop("platform")
    ) == [
        (date(2024, 1, 31), True, 58, 58, pytest.approx(58), None, None),
        (date(2024, 2, 1), False, 0, 0, 0, 58, 0),
        (date(2024, 2, 2), True, 8, 8, 116, 58, 2),
    ]


def test_rolling_window_uses_calendar_days_and_is_null_without_values(spark):
    rows = [
        make_ad_row(spend=1),
        make_ad_row(on=day(6), spend=2),
        make_ad_row(on=day(7), spend=4),
        make_ad_row(on=day(28), spend=None),
    ]
    rolling_df = trends.compute_rolling_kpis(make_ad_df(spark, rows))
    actual = [
        row[1:]
        for row in values(rolling_df, "ad_date", "spend_7d", "spend_28d", "days_28d")
    ]
    assert actual == [(1, 1, 1), (3, 3, 2), (6, 7, 3), (None, 6, 3)]


def test_weekly_changes_span_year_boundary_but_not_gaps(spark):
    rows = [
        make_ad_row(on="2024-12-29"),
        make_ad_row(on="2025-01-05", spend=75),
        make_ad_row(on="2025-01-13"),
    ]
    assert values(
        trends.compute_weekly_changes(make_ad_df(spark, rows)), "spend_ratio"
    ) == [None, None, 1.5]


def test_efficiency_change_decomposes_into_four_effects(spark):
    rows = [
        make_ad_row(on="2024-03-01", campaign="stays", spend=50, conversions=10),
        make_ad_row(on="2024-03-01", campaign="stops", spend=50, conversions=5),
        make_ad_row(on="2024-04-01", campaign="stays", spend=150, conversions=60),
        make_ad_row(on="2024-04-01", campaign="starts", spend=50, conversions=2),
    ]
    ((_, _, *metrics),) = values(
        trends.decompose_efficiency_changes(make_ad_df(spark, rows))
    )
    assert metrics == pytest.approx([0.15, 0.31, 0.1, 0.1, 0.01, -0.05])


def test_impression_share_is_weighted_by_eligible_impressions(spark):
    rows = [
        make_ad_row(impressions=100, search_impression_share=0.1, quality_score=2),
        make_ad_row(impressions=300, search_impression_share=1.0, quality_score=10),
        make_ad_row(search_impression_share=float("nan")),
    ]
    actual = delivery.estimate_search_headroom(make_ad_df(spark, rows)).first()
    assert (actual.impression_share, actual.weighted_quality_score) == (400 / 1300, 8)


def test_null_conversions_break_zero_conversion_streak(spark):
    rows = [
        make_ad_row(on=day(offset), conversions=None if offset == 7 else 0)
        for offset in range(14)
    ]
    streaks_df = watchlists.find_zero_conversion_streaks(make_ad_df(spark, rows))
    assert values(streaks_df, "streak_start", "streak_days", "spend") == [
        (day(0), 7, 350)
    ]


def test_spend_anomaly_thresholds_are_exclusive(spark):
    last_day_spend = {
        "edge": "0.9",
        "spike": "0.9001",
        "low edge": "0.1",
        "drop": "0.0999",
    }
    rows = [
        make_ad_row(on=day(offset), campaign=campaign, spend=spend)
        for campaign, final_spend in last_day_spend.items()
        for offset, spend in enumerate([*["0.2", "0.4"] * 7, final_spend])
    ]
    anomalies_df = watchlists.detect_spend_anomalies(make_ad_df(spark, rows))
    assert values(anomalies_df, "campaign_id", "usual_spend", "direction") == [
        ("drop", 0.3, "drop"),
        ("spike", 0.3, "spike"),
    ]


def test_gap_day_counts_as_outage_only_if_its_platform_has_no_rows(spark):
    rows = [
        make_ad_row(),
        make_ad_row(on=day(4)),
        make_ad_row(on=day(2), group="other"),
        make_ad_row("tiktok", day(1)),
    ]
    gaps_df = audits.find_reporting_gaps(make_ad_df(spark, rows))
    assert values(gaps_df) == [("google", "c1", "g1", day(1), day(3), 3, 2)]


def test_z_test_compares_ad_group_with_rest_of_campaign(spark):
    rows = [
        make_ad_row(conversions=30),
        make_ad_row(group="g2", conversions=10),
        make_ad_row(campaign="alone"),
    ]
    z_tests_df = significance.run_ad_group_z_tests(make_ad_df(spark, rows))
    assert values(z_tests_df, "verdict", "z_score") == [
        ("better", pytest.approx(3.535534)),
        ("worse", pytest.approx(-3.535534)),
    ]


def test_square_root_response_has_elasticity_of_one_half(spark):
    rows = [
        make_ad_row(on=day(step), spend=step**2, conversions=step)
        for step in range(1, 15)
    ]
    curve = budgets.fit_response_curves(make_ad_df(spark, rows)).first()
    assert (curve.intercept, curve.elasticity, curve.r_squared) == pytest.approx(
        (0, 0.5, 1)
    )
