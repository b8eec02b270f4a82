"""Ad platform feed definitions: source schemas and their mappings to the unified schema.

Readers, CSV loaders, staging, the platform dimension and the data checks are all driven by these
declarations, so supporting another platform starts with adding a `Feed` to `FEEDS`.
"""

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,4)"
UNIFIED_VIEW = "int_ads_unified"

CAMPAIGN_KEYS = ("platform", "campaign_id")
AD_GROUP_KEYS = ("platform", "campaign_id", "ad_group_id")
GRAIN = ("platform", "ad_date", "campaign_id", "ad_group_id")

# The unified schema that all feeds are conformed to, in column order.
UNIFIED_COLUMNS = {
    "platform": "string",
    "ad_date": "date",
    "campaign_id": "string",
    "campaign_name": "string",
    "ad_group_id": "string",
    "ad_group_name": "string",
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": MONEY,
    "conversions": "bigint",
    "conversion_value": MONEY,
    "video_views": "bigint",
    "reach": "bigint",
    "frequency": "double",
    "engagement_rate": "double",
    "video_watch_25": "bigint",
    "video_watch_50": "bigint",
    "video_watch_75": "bigint",
    "video_watch_100": "bigint",
    "likes": "bigint",
    "shares": "bigint",
    "comments": "bigint",
    "quality_score": "bigint",
    "search_impression_share": "double",
}

# Revision metadata columns that a restated feed prepends to its raw feed's schema.
REVISION_COLUMNS = {"revision_id": "bigint", "received_at": "timestamp_ntz"}


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of one platform's daily report feed.

    `columns` holds the source column names and types in file order. `renames` maps source names to
    unified names where they differ. Staging drops columns that are not in the unified schema.
    """

    platform: str
    category: str
    is_video_platform: bool
    reports_revenue: bool
    columns: Mapping[str, str]
    renames: Mapping[str, str]

    def __repr__(self) -> str:
        return f"Feed({self.platform})"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.platform}_ads"

    @property
    def restated_table(self) -> str:
        return f"restated_{self.platform}_ads"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.platform}_ads"

    @property
    def schema(self) -> str:
        return to_schema_ddl(self.columns)

    @property
    def restated_schema(self) -> str:
        return to_schema_ddl({**REVISION_COLUMNS, **self.columns})

    @property
    def raw_names(self) -> dict[str, str]:
        """Mapping of unified column names to source column names, in file order."""
        return {self.renames.get(name, name): name for name in self.columns}


FACEBOOK = Feed(
    platform="facebook",
    category="Social",
    is_video_platform=True,
    reports_revenue=False,
    columns={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "ad_set_id": "string",
        "ad_set_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": MONEY,
        "conversions": "bigint",
        "video_views": "bigint",
        "engagement_rate": "double",
        "reach": "bigint",
        "frequency": "double",
    },
    renames={
        "date": "ad_date",
        "ad_set_id": "ad_group_id",
        "ad_set_name": "ad_group_name",
    },
)

GOOGLE = Feed(
    platform="google",
    category="Search",
    is_video_platform=False,
    reports_revenue=True,
    columns={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "ad_group_id": "string",
        "ad_group_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": MONEY,
        "conversions": "bigint",
        "conversion_value": MONEY,
        "ctr": "double",
        "avg_cpc": "double",
        "quality_score": "bigint",
        "search_impression_share": "double",
    },
    renames={"date": "ad_date", "cost": "spend"},
)

TIKTOK = Feed(
    platform="tiktok",
    category="Social",
    is_video_platform=True,
    reports_revenue=False,
    columns={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "adgroup_id": "string",
        "adgroup_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": MONEY,
        "conversions": "bigint",
        "video_views": "bigint",
        "video_watch_25": "bigint",
        "video_watch_50": "bigint",
        "video_watch_75": "bigint",
        "video_watch_100": "bigint",
        "likes": "bigint",
        "shares": "bigint",
        "comments": "bigint",
    },
    renames={
        "date": "ad_date",
        "adgroup_id": "ad_group_id",
        "adgroup_name": "ad_group_name",
        "cost": "spend",
    },
)

FEEDS = (FACEBOOK, GOOGLE, TIKTOK)
PLATFORMS = tuple(feed.platform for feed in FEEDS)
