"""Test the fact table, dimensions and rollups against hand-calculated values."""

import pytest
from pyspark.sql.functions import lit

from admart.operators import rollups
from admart.operators.star import StarSchema, performance_fact, platform_dimension
from admart.operators.summaries import campaign_totals, platform_day_totals
from tests.data import make_ad_row, day, make_ad_df, values


def test_engagement_rate_includes_likes_shares_and_comments(spark):
    rows = [
        make_ad_row("tiktok", impressions=100, likes=10, shares=5, comments=5),
        make_ad_row("google"),
    ]
    fact_df = performance_fact(make_ad_df(spark, rows))
    actual = values(fact_df, "social_engagements", "social_engagement_rate", "vtr")
    assert actual == [(0, 0.0, None), (20, 0.2, None)]


def test_rollup_computes_ratios_from_sums(spark):
    ads_df = make_ad_df(
        spark,
        [
            make_ad_row(clicks=1, impressions=10),
            make_ad_row(clicks=10, impressions=990),
        ],
    )
    platform = rollups.platform_rollup(platform_day_totals(ads_df)).first()
    assert (platform.ctr, platform.conversion_value, platform.roas) == (
        0.011,
        None,
        None,
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [
                make_ad_row(spend=100, conversion_value=500),
                make_ad_row("tiktok", spend=150),
            ],
            (5.0, 2.0),
        ),
        ([make_ad_row("tiktok")], (None, None)),
        ([make_ad_row()], (None, None)),
        ([make_ad_row(), make_ad_row("tiktok")], (0.0, None)),
    ],
)
def test_overall_rollup_computes_google_and_blended_roas(spark, rows, expected):
    overall = rollups.overall_rollup(
        platform_day_totals(make_ad_df(spark, rows))
    ).first()
    assert (overall.google_roas, overall.blended_roas) == expected


def test_spend_share_is_null_for_zero_spend_day(spark):
    rows = [
        make_ad_row(spend=0),
        make_ad_row(on=day(1), spend=1),
        make_ad_row("tiktok", day(1), spend=3),
        make_ad_row(on=None),
    ]
    daily_df = rollups.platform_day_rollup(platform_day_totals(make_ad_df(spark, rows)))
    assert values(daily_df, "spend_pct_of_day") == [None, 0.25, 0.75]


def test_renamed_campaign_uses_lexicographic_max_name(spark):
    rows = [
        make_ad_row(name="Zeta Video"),
        make_ad_row(on=day(1), group="g2", name="Alpha Brand"),
        make_ad_row(group=None),
    ]
    campaigns_df = campaign_totals(make_ad_df(spark, rows))
    actual = values(
        campaigns_df, "campaign_name", "campaign_objective", "ad_group_count"
    )
    assert actual == [("Zeta Video", "Engagement", 2)]


def test_same_campaign_id_gets_distinct_key_per_platform(spark):
    star = StarSchema.of(
        make_ad_df(spark, [make_ad_row("google"), make_ad_row("tiktok")])
    )
    assert len(set(values(star.campaigns, "campaign_key"))) == 2


def test_unknown_platform_gets_default_attributes(spark):
    platforms_df = platform_dimension(make_ad_df(spark, [make_ad_row("radio")])).drop(
        "platform_key"
    )
    assert values(platforms_df) == [("radio", None, False, False)]


def test_join_preserves_fact_rows_without_matching_dimension(spark):
    star = StarSchema.of(
        make_ad_df(spark, [make_ad_row(), make_ad_row(on=None, campaign=None)])
    )
    star_without_campaigns = StarSchema(
        star.fact, star.dates, star.platforms, star.campaigns.filter(lit(False))
    )
    assert values(star.join(["day_name", "campaign_name"])) == [
        (None, "Spring"),
        ("Mon", "Spring"),
    ]
    assert values(star_without_campaigns.join(["day_name", "campaign_name"])) == [
        (None, None),
        ("Mon", None),
    ]


def test_campaign_key_collision_does_not_cause_join_fan_out(spark):
    star = StarSchema.of(
        make_ad_df(
            spark,
            [make_ad_row(campaign=None, name="Brand"), make_ad_row(campaign="_null_")],
        )
    )
    expected = [("Awareness", 50), ("Other", 50)]
    assert values(star.join(["campaign_objective", "spend"])) == expected
    assert values(star.roll_up(["campaign_objective"], ["spend"])) == expected
    ad_group_rollup_df = star.roll_up(["campaign_objective", "ad_group_id"], ["spend"])
    assert values(ad_group_rollup_df.drop("ad_group_id")) == expected
    with pytest.raises(ValueError, match="campaign_key .* several rows"):
        StarSchema(star.fact, star.dates, star.platforms, star.campaigns).join(
            ["campaign_name"]
        )


def test_roll_up_supports_any_grain(spark):
    rows = [
        make_ad_row(name="Brand"),
        make_ad_row(on=day(5), group="g2", name="Brand"),
        make_ad_row("tiktok", spend=200),
    ]
    star = StarSchema.of(make_ad_df(spark, rows))
    assert values(star.roll_up([], ["spend", "cpa"])) == [(300, 10)]
    assert values(star.roll_up(["is_weekend"], ["cpc"])) == [(False, 1.25), (True, 0.5)]
    assert values(star.roll_up(["campaign_objective", "ad_group_id"], ["clicks"])) == [
        ("Awareness", "g1", 100),
        ("Awareness", "g2", 100),
        ("Other", "g1", 100),
    ]
    with pytest.raises(ValueError, match="colour"):
        star.roll_up(["colour"], ["spend"])


@pytest.mark.parametrize(
    "measure",
    [
        "reach",
        "frequency",
        "engagement_rate",
        "quality_score",
        "search_impression_share",
    ],
)
def test_roll_up_rejects_non_additive_measures(spark, measure):
    with pytest.raises(ValueError, match="not additive"):
        StarSchema.of(make_ad_df(spark, [make_ad_row()])).roll_up(
            ["platform"], [measure]
        )
