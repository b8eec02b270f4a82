"""The 111 data quality checks that a build must pass before it is released or exported."""

from admart.feeds import FACEBOOK, FEEDS, GOOGLE, GRAIN, PLATFORMS, UNIFIED_VIEW
from admart.functions.metrics import CORE_MEASURES
from admart.functions.names import OBJECTIVES
from admart.quality.checks import (
    AcceptedValues,
    Check,
    FunnelStep,
    InRange,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
)
from admart.quality.rules import FACT_RANGES, FUNNEL_RULES, NOT_NEGATIVE


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [NotNull(relation, column) for column in columns]


def _primary_key_checks(relation: str, column: str) -> list[Check]:
    return [NotNull(relation, column), Unique(relation, column)]


def _platform_checks(relation: str) -> list[Check]:
    return [
        NotNull(relation, "platform"),
        AcceptedValues(relation, "platform", PLATFORMS),
    ]


def _conformed_feed_checks(
    relation: str, platforms: tuple[str, ...], *union_of: str
) -> list[Check]:
    return [
        *_not_null_checks(relation, *GRAIN),
        UniqueGrain(relation, "grain", GRAIN, union_of),
        AcceptedValues(relation, "platform", platforms),
        InRange(relation, "spend", NOT_NEGATIVE),
    ]


def _feed_layer_checks() -> list[Check]:
    checks = []
    for feed in FEEDS:
        checks += _not_null_checks(
            feed.raw_table, "date", "campaign_id", feed.raw_names["ad_group_id"]
        )
        checks += _conformed_feed_checks(feed.staging_view, (feed.platform,))
    return [
        *checks,
        InRange(FACEBOOK.staging_view, "impressions", NOT_NEGATIVE),
        InRange(GOOGLE.staging_view, "conversion_value", NOT_NEGATIVE),
        *_conformed_feed_checks(
            UNIFIED_VIEW, PLATFORMS, *[feed.staging_view for feed in FEEDS]
        ),
    ]


def _fact_checks(grain: tuple[str, ...]) -> list[Check]:
    fact = "fct_ad_performance"
    foreign_keys = {
        "date_key": "dim_date",
        "platform_key": "dim_platform",
        "campaign_key": "dim_campaign",
    }
    return [
        *_primary_key_checks(fact, "ad_performance_key"),
        *_not_null_checks(fact, *foreign_keys, *CORE_MEASURES),
        UniqueGrain(fact, "grain", grain),
        *[
            Relationship(fact, key, dimension)
            for key, dimension in foreign_keys.items()
        ],
        *[InRange(fact, metric, bounds) for metric, bounds in FACT_RANGES.items()],
        *[
            FunnelStep(fact, step, previous_step)
            for step, previous_step in FUNNEL_RULES.items()
        ],
    ]


FEED_LAYER_CHECKS = tuple(_feed_layer_checks())

FACT_CHECKS = tuple(
    _fact_checks(("date_key", "platform_key", "campaign_key", "ad_group_id"))
)

# For a fact table that retains its natural keys, which cannot collide as hashed keys can.
VIRTUAL_FACT_CHECKS = tuple(_fact_checks(GRAIN))

DIMENSION_AND_ROLLUP_CHECKS = (
    *_primary_key_checks("dim_date", "date_key"),
    NotNull("dim_date", "full_date"),
    *_primary_key_checks("dim_platform", "platform_key"),
    *_platform_checks("dim_platform"),
    *_primary_key_checks("dim_campaign", "campaign_key"),
    *_platform_checks("dim_campaign"),
    AcceptedValues("dim_campaign", "campaign_objective", OBJECTIVES),
    Relationship("dim_campaign", "platform_key", "dim_platform"),
    *_not_null_checks("agg_overall", "total_spend", "total_conversions"),
    *_primary_key_checks("agg_platform", "platform_key"),
    *_platform_checks("agg_platform"),
    *_not_null_checks("agg_platform_day", "platform_key", "date_key"),
    UniqueGrain("agg_platform_day", "grain", ("platform_key", "date_key")),
    *_primary_key_checks("agg_campaign", "campaign_key"),
    *_primary_key_checks("agg_objective", "campaign_objective"),
    AcceptedValues("agg_objective", "campaign_objective", OBJECTIVES),
)

ALL_CHECKS = FEED_LAYER_CHECKS + FACT_CHECKS + DIMENSION_AND_ROLLUP_CHECKS
