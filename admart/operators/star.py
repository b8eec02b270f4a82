"""The star schema: the daily performance fact table, its three dimensions, and queries across them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from admart.feeds import CAMPAIGN_KEYS, FEEDS
from admart.functions.arithmetic import sums
from admart.functions.calendar import (
    calendar_attributes,
    date_key,
    month_start,
    week_start,
)
from admart.functions.columns import any_of, all_not_null, alias_columns
from admart.functions.keys import ad_performance_key, campaign_key, platform_key
from admart.functions.metrics import (
    CORE_MEASURES,
    EFFICIENCY_RATIOS,
    SOCIAL_MEASURES,
    WATCH_MEASURES,
    get_required_measures,
    metric_columns,
    social_engagements,
)
from admart.functions.names import classify_objective
from admart.operators.frames import cast_money_to_double
from admart.operators.joins import lookup_join
from admart.operators.summaries import (
    campaign_totals,
    measure_sums,
    platform_day_totals,
)

# Metrics of the fact table, in column order.
FACT_METRICS = (
    *CORE_MEASURES,
    "conversion_value",
    *EFFICIENCY_RATIOS,
    "aov",
    "revenue_per_click",
    "video_views",
    "cpv",
    "vtr",
    "hook_rate",
    "hold_rate",
    "video_watch_25_rate",
    "video_watch_50_rate",
    "video_watch_75_rate",
    "video_completion_rate",
    "reach",
    "frequency",
    "engagement_rate",
    "social_engagement_rate",
    *WATCH_MEASURES,
    *SOCIAL_MEASURES,
    "social_engagements",
    "quality_score",
    "search_impression_share",
)

_ROW_NAME_COLUMN = "name_in_row"


def performance_fact(rows: DataFrame, extra: Sequence[Column | str] = ()) -> DataFrame:
    """Build one fact row per report row, with keys and ratios. Requires no join or shuffle."""
    return rows.withColumn("social_engagements", social_engagements()).select(
        ad_performance_key(),
        date_key("ad_date").alias("date_key"),
        platform_key(),
        campaign_key(),
        "ad_group_id",
        "ad_group_name",
        *metric_columns(FACT_METRICS),
        *extra,
    )


def date_dimension(days: DataFrame) -> DataFrame:
    """Build one row per distinct `ad_date`, including null. Missing dates are not filled in."""
    dates = days.select(col("ad_date").alias("full_date")).distinct()
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *alias_columns(calendar_attributes("full_date")),
    )


def platform_traits() -> dict[str, Column]:
    """Return the platform's category and flags. Unknown platforms get a null category and false flags."""
    is_feed = {feed: col("platform").eqNullSafe(feed.platform) for feed in FEEDS}
    return {
        "platform_category": coalesce(
            *[when(is_feed[feed], feed.category) for feed in FEEDS]
        ),
        "is_video_platform": any_of(
            is_feed[feed] for feed in FEEDS if feed.is_video_platform
        ),
        "reports_revenue": any_of(
            is_feed[feed] for feed in FEEDS if feed.reports_revenue
        ),
    }


def platform_attributes() -> list[Column]:
    """Return the platform's key, name, category and flag columns."""
    return [platform_key(), col("platform"), *alias_columns(platform_traits())]


def platform_dimension(days: DataFrame) -> DataFrame:
    """Build one row per distinct `platform`."""
    return days.select("platform").distinct().select(*platform_attributes())


def campaign_attributes() -> list[Column | str]:
    """Return the campaign key and attribute columns to select from `campaign_totals`."""
    attributes = [
        "platform",
        "campaign_id",
        "campaign_name",
        "campaign_objective",
        "ad_group_count",
    ]
    return [campaign_key(), platform_key(), *attributes]


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Build one row per campaign in `campaign_totals`, with its active date range and lifetime totals."""
    return campaigns.select(
        *campaign_attributes(),
        "first_active_date",
        "last_active_date",
        col("spend").alias("total_spend"),
        col("conversions").alias("total_conversions"),
    )


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions, persisted or not, that can be queried by attribute name.

    Queries can use any column of the four tables, plus `ad_date`, `week_start` and `month_start`.
    A dimension is joined only if it provides a requested column. Duplicate keys in a joined
    dimension raise `ValueError`, since they would fan out rows. Dates and platforms are broadcast,
    as their sizes are bounded by the calendar and the list of feeds. Campaigns are unbounded, so
    Spark chooses that join strategy from runtime statistics and splits skewed partitions.
    """

    fact: DataFrame
    dates: DataFrame
    platforms: DataFrame
    campaigns: DataFrame

    _campaign_keys = ("campaign_key",)

    @staticmethod
    def of(rows: DataFrame) -> "StarSchema":
        """Define a star schema over unified report rows without persisting any tables."""
        days = platform_day_totals(rows)
        row_campaign_name = col("campaign_name").alias(_ROW_NAME_COLUMN)
        return _VirtualStarSchema(
            performance_fact(
                rows, extra=[*CAMPAIGN_KEYS, "ad_date", row_campaign_name]
            ),
            date_dimension(days),
            platform_dimension(days),
            campaign_dimension(campaign_totals(rows)),
        )

    def dated(self) -> "StarSchema":
        """Return the star schema without fact rows that have a null date."""
        return replace(self, fact=self.fact.filter(all_not_null("date_key")))

    def join(self, columns: Sequence[str]) -> DataFrame:
        """Return one denormalised row per fact row. Rows without a date get null date attributes."""
        self._refuse_unknown(columns)
        wide_df = self._with_campaigns(
            self._with_small_dimensions(self.fact, columns), columns
        )
        return cast_money_to_double(wide_df.select(*columns))

    def roll_up(self, attributes: Sequence[str], metrics: Sequence[str]) -> DataFrame:
        """Aggregate metrics to the grain of `attributes`, computing ratios from summed measures.

        The fact table is pre-aggregated per campaign before joining the campaign dimension.
        Non-additive measures raise `ValueError`.
        """
        measures = get_required_measures(metrics)
        self._refuse_unknown(attributes)
        totals = self._totals(attributes, measures)
        return cast_money_to_double(
            totals.select(*attributes, *metric_columns(metrics))
        )

    def _totals(self, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
        wide_df = self._with_small_dimensions(self.fact, attributes)
        available_attributes = [name for name in attributes if name in wide_df.columns]
        if len(available_attributes) == len(attributes):
            return wide_df.groupBy(*attributes).agg(*measure_sums(wide_df, measures))
        group_keys = dict.fromkeys([*available_attributes, *self._campaign_keys])
        subtotals = wide_df.groupBy(*group_keys).agg(*measure_sums(wide_df, measures))
        return (
            self._with_campaigns(subtotals, attributes)
            .groupBy(*attributes)
            .agg(*sums(*measures))
        )

    def _refuse_unknown(self, columns: Sequence[str]) -> None:
        tables = (self.fact, _with_periods(self.dates), self.platforms, self.campaigns)
        unknown_columns = set(columns).difference(*(table.columns for table in tables))
        if unknown_columns:
            raise ValueError(
                f"Not in the star schema: {', '.join(sorted(unknown_columns))}."
            )

    def _with_small_dimensions(
        self, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        wide_df = _join_dimension(
            rows, broadcast(_with_periods(self.dates)), "date_key", columns
        )
        return _join_dimension(
            wide_df, broadcast(self.platforms), "platform_key", columns
        )

    def _with_campaigns(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return _join_dimension(rows, self.campaigns, "campaign_key", columns)


@dataclass(frozen=True)
class _VirtualStarSchema(StarSchema):
    """A star schema whose fact table retains its natural keys and whose dimensions each need a scan.

    Date and platform attributes are derived from the fact row. Campaigns are joined on their
    natural keys, which never collide. If the fact table has been filtered, `named_by` holds the
    unfiltered rows used to resolve campaign names.
    """

    named_by: DataFrame | None = None

    _campaign_keys = CAMPAIGN_KEYS

    def dated(self) -> StarSchema:
        return (
            replace(super().dated(), named_by=self.fact)
            if self.named_by is None
            else self
        )

    def _totals(self, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Resolve campaign names in the same scan if the calendar bounds the groups per campaign."""
        name_columns = [
            name
            for name in attributes
            if name in ("campaign_name", "campaign_objective")
        ]
        grain = dict.fromkeys(
            [*CAMPAIGN_KEYS, *(name for name in attributes if name not in name_columns)]
        )
        bounded_columns = {
            *CAMPAIGN_KEYS,
            *_with_periods(self.dates).columns,
            *self.platforms.columns,
        }
        if not name_columns or not bounded_columns.issuperset(grain):
            return super()._totals(attributes, measures)

        is_unfiltered = self.named_by is None
        wide_df = self._with_small_dimensions(
            self.fact if is_unfiltered else self.named_by, attributes
        )
        return (
            wide_df.groupBy(
                *grain,
                (lit(is_unfiltered) | all_not_null("ad_date")).alias("counts"),
                _ROW_NAME_COLUMN,
            )
            .agg(*measure_sums(wide_df, measures))
            .groupBy(*grain, "counts")
            .agg(F.max(_ROW_NAME_COLUMN).alias(_ROW_NAME_COLUMN), *sums(*measures))
            .withColumn(
                "campaign_name",
                F.max(_ROW_NAME_COLUMN).over(Window.partitionBy(*CAMPAIGN_KEYS)),
            )
            .select("*", classify_objective())
            .filter("counts")
            .groupBy(*attributes)
            .agg(*sums(*measures))
        )

    def _with_small_dimensions(
        self, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        date_attributes = calendar_attributes("ad_date")
        date_attributes["is_weekend"] = when(
            all_not_null("ad_date"), date_attributes["is_weekend"]
        )
        attributes = {
            "full_date": col("ad_date"),
            **date_attributes,
            **platform_traits(),
        }
        return _with_periods(rows.withColumns(attributes))

    def _with_campaigns(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        dimension_columns = _get_columns_to_join(rows, self.campaigns, columns)
        if not dimension_columns:
            return rows
        return lookup_join(
            rows,
            self.campaigns.select(*CAMPAIGN_KEYS, *dimension_columns),
            CAMPAIGN_KEYS,
        )


def _with_periods(dates: DataFrame) -> DataFrame:
    full_date = col("full_date")
    return dates.withColumn("ad_date", full_date).select(
        "*", week_start(full_date), month_start(full_date)
    )


def _get_columns_to_join(
    rows: DataFrame, dimension: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the requested columns that are in `dimension` but not yet in `rows`."""
    return [
        name
        for name in columns
        if name in dimension.columns and name not in rows.columns
    ]


def _join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    dimension_columns = _get_columns_to_join(rows, dimension, columns)
    if not dimension_columns:
        return rows
    duplicate = (
        dimension.filter(all_not_null(key))
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise ValueError(
            f"The {key} {duplicate[key]} has several rows in its dimension."
        )
    return rows.join(dimension.select(key, *dimension_columns), key, "left")
