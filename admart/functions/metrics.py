"""The metric registry: the single source of truth for measure and ratio definitions.

A ratio uses the same expression on fact rows and rollups. On a rollup its operands are sums,
so ratios are never averaged.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Measure:
    """A numeric column of a report. Only additive measures may be summed across rows."""

    name: str
    meaning: str
    additive: bool = True

    @property
    def formula(self) -> str:
        return self.meaning


@dataclass(frozen=True)
class Ratio:
    """A metric derived from two additive measures as `scale * numerator / denominator`."""

    name: str
    numerator: str
    denominator: str
    meaning: str
    scale: int = 1

    additive: ClassVar[bool] = False

    @property
    def formula(self) -> str:
        return f"{self.meaning}: {self._scaled(self.numerator)} / {self.denominator}"

    def column(self, suffix: str = "") -> Column:
        """Return the ratio as a double, or null for a null operand or a zero denominator.

        `suffix` applies to all three names: "_7d" derives ctr_7d from clicks_7d and impressions_7d.
        """
        numerator = self._scaled(f"double({self.numerator}{suffix})")
        quotient = expr(f"try_divide({numerator}, double({self.denominator}{suffix}))")
        return quotient.alias(self.name + suffix)

    def _scaled(self, operand: str) -> str:
        return operand if self.scale == 1 else f"{self.scale} * {operand}"


_MEASURES = (
    Measure("impressions", "how often the ads were shown"),
    Measure("clicks", "how often the ads were clicked"),
    Measure("spend", "money paid to the platform; credits are negative"),
    Measure(
        "conversions", "purchases or sign-ups that the platform credits to the ads"
    ),
    Measure("conversion_value", "revenue of those conversions, where it is tracked"),
    Measure("video_views", "video plays that the platform counts as a view"),
    Measure("video_watch_25", "views that lasted a quarter of the video"),
    Measure("video_watch_50", "views that lasted half of the video"),
    Measure("video_watch_75", "views that lasted three quarters of the video"),
    Measure("video_watch_100", "views that lasted to the end of the video"),
    Measure("likes", "likes given to the ads"),
    Measure("shares", "times the ads were passed on"),
    Measure("comments", "comments left under the ads"),
    Measure(
        "social_engagements", "likes + shares + comments, counting unreported ones as 0"
    ),
    Measure("reach", "distinct people who saw the ads that day", additive=False),
    Measure("frequency", "impressions per person reached, as reported", additive=False),
    Measure("engagement_rate", "the platform's own rate of engagement", additive=False),
    Measure(
        "quality_score", "the platform's grade for the ads, 1 to 10", additive=False
    ),
    Measure(
        "search_impression_share", "impressions won over those eligible", additive=False
    ),
)

_RATIOS = (
    Ratio("ctr", "clicks", "impressions", "click-through rate"),
    Ratio("cpc", "spend", "clicks", "cost per click"),
    Ratio("cpm", "spend", "impressions", "cost per thousand impressions", scale=1000),
    Ratio("cvr", "conversions", "clicks", "conversion rate"),
    Ratio("cpa", "spend", "conversions", "cost per conversion"),
    Ratio("roas", "conversion_value", "spend", "return on ad spend"),
    Ratio("aov", "conversion_value", "conversions", "average order value"),
    Ratio("revenue_per_click", "conversion_value", "clicks", "what a click earns"),
    Ratio("cpv", "spend", "video_views", "cost per view"),
    Ratio("vtr", "video_views", "impressions", "view-through rate"),
    Ratio(
        "hook_rate",
        "video_watch_25",
        "impressions",
        "impressions watched for a quarter",
    ),
    Ratio(
        "hold_rate", "video_watch_100", "video_watch_25", "hooked viewers who finish"
    ),
    Ratio(
        "video_watch_25_rate",
        "video_watch_25",
        "video_views",
        "views lasting a quarter",
    ),
    Ratio("video_watch_50_rate", "video_watch_50", "video_views", "views lasting half"),
    Ratio(
        "video_watch_75_rate",
        "video_watch_75",
        "video_views",
        "views lasting three quarters",
    ),
    Ratio(
        "video_completion_rate",
        "video_watch_100",
        "video_views",
        "views lasting to the end",
    ),
    Ratio(
        "social_engagement_rate",
        "social_engagements",
        "impressions",
        "reactions per showing",
    ),
)

MEASURES = {measure.name: measure for measure in _MEASURES}
RATIOS = {ratio.name: ratio for ratio in _RATIOS}
METRICS: dict[str, Measure | Ratio] = {**MEASURES, **RATIOS}

CORE_MEASURES = ("impressions", "clicks", "spend", "conversions")
MONEY_MEASURES = ("spend", "conversion_value")
WATCH_MEASURES = (
    "video_watch_25",
    "video_watch_50",
    "video_watch_75",
    "video_watch_100",
)
SOCIAL_MEASURES = ("likes", "shares", "comments")
EFFICIENCY_RATIOS = ("ctr", "cpc", "cpm", "cvr", "cpa", "roas")


def ratio_columns(*names: str, suffix: str = "") -> list[Column]:
    """Return expressions that compute the named ratios from a DataFrame's measure columns."""
    return [RATIOS[name].column(suffix) for name in names]


def metric_columns(names: Iterable[str]) -> list[Column | str]:
    """Build a select list that computes ratios and passes other column names through."""
    return [RATIOS[name].column() if name in RATIOS else name for name in names]


def social_engagements() -> Column:
    """Sum a row's likes, shares and comments. Only this measure is 0, not null, if unreported."""
    return expr(" + ".join(f"coalesce({name}, 0)" for name in SOCIAL_MEASURES))


def get_required_measures(metrics: Iterable[str]) -> list[str]:
    """Return the measures that must be summed to roll the metrics up to a coarser grain.

    Raises `ValueError` for an unknown metric or a non-additive measure.
    """
    required = []
    for name in metrics:
        if name in RATIOS:
            required += [RATIOS[name].numerator, RATIOS[name].denominator]
        elif name not in MEASURES:
            raise ValueError(
                f"Unknown metric {name!r}; choose from {', '.join(METRICS)}."
            )
        elif not MEASURES[name].additive:
            raise ValueError(f"{name} is not additive and cannot be rolled up.")
        else:
            required.append(name)
    return list(dict.fromkeys(required))
