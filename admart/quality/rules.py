"""Validation rules for report rows, shared by the checks, listings and quarantine."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from admart.functions.metrics import CORE_MEASURES, WATCH_MEASURES


@dataclass(frozen=True)
class Bounds:
    """An allowed numeric range with optional lower and upper bounds."""

    low: float | None = None
    high: float | None = None
    inclusive: bool = True

    def broken_by(self, name: str) -> Column:
        """Return true where the column is out of bounds or NaN. Never true for null."""
        low_op, high_op = ("<", ">") if self.inclusive else ("<=", ">=")
        limits = {low_op: self.low, high_op: self.high}
        conditions = [
            f"`{name}` {op} {limit}"
            for op, limit in limits.items()
            if limit is not None
        ]
        return expr(" OR ".join([*conditions, f"isnan(`{name}`)"]))


NOT_NEGATIVE = Bounds(low=0)
FRACTION = Bounds(low=0, high=1)
QUALITY_SCALE = Bounds(low=1, high=10)

REQUIRED_COLUMNS = ("ad_date", "campaign_id", "ad_group_id", *CORE_MEASURES)

# The allowed range of each validated fact table column.
FACT_RANGES = {
    "impressions": NOT_NEGATIVE,
    "clicks": NOT_NEGATIVE,
    "spend": NOT_NEGATIVE,
    "conversions": NOT_NEGATIVE,
    "conversion_value": NOT_NEGATIVE,
    "reach": NOT_NEGATIVE,
    "frequency": NOT_NEGATIVE,
    "cpc": NOT_NEGATIVE,
    "cpm": NOT_NEGATIVE,
    "cpa": NOT_NEGATIVE,
    "roas": NOT_NEGATIVE,
    "aov": NOT_NEGATIVE,
    "revenue_per_click": NOT_NEGATIVE,
    "cpv": NOT_NEGATIVE,
    "social_engagement_rate": NOT_NEGATIVE,
    "ctr": FRACTION,
    "cvr": FRACTION,
    "vtr": FRACTION,
    "hook_rate": FRACTION,
    "hold_rate": FRACTION,
    "video_completion_rate": FRACTION,
    "engagement_rate": FRACTION,
    "search_impression_share": FRACTION,
    "quality_score": QUALITY_SCALE,
}

# Counts that must not increase from one step to the next.
FUNNELS = (
    ("impressions", "clicks", "conversions"),
    ("impressions", "reach"),
    ("impressions", "video_views", *WATCH_MEASURES),
)

# Maps each funnel step to the previous step, which it must not exceed.
FUNNEL_RULES = {
    step: previous for funnel in FUNNELS for previous, step in pairwise(funnel)
}


def exceeds(step: str, previous_step: str) -> Column:
    """Return true where a funnel step exceeds the previous step. Never true if either is null."""
    return col(step) > col(previous_step)
