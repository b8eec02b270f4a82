"""Live campaign-level tables in which late-arriving rows can change previously stored results."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import sums, sums_or_zero
from admart.functions.calendar import month_start
from admart.functions.columns import all_not_null, all_positive
from admart.runtime import materialize
from admart.sources.dated_tables import BatchLog, Periods, UpdatableTable
from admart.sources.warehouse import Warehouse
from admart.streaming.runner import (
    ARRIVALS_LAYER,
    LIVE_LAYER,
    create_foreach_batch_writer,
)

RAISED = "raised"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

_CAMPAIGN_DAY_KEYS = (*CAMPAIGN_KEYS, "ad_date")
_CAMPAIGN_MONTH_KEYS = (*CAMPAIGN_KEYS, "month_start")
_ALERT_KEYS = (*_CAMPAIGN_MONTH_KEYS, "threshold")
_DAY_SCHEMA = "platform string, campaign_id string, ad_date date, spend decimal(28,4)"


class Flights:
    """Maintains each campaign's flights (periods of activity) in `live/flights`.

    The table is partitioned by the month of `flight_end`. A new day can only merge with nearby
    flights of the same campaign, so only those flights are recomputed and only their partitions
    are rewritten.
    """

    NAME = "flights"
    SCHEMA = """
        platform string, campaign_id string, flight_start date, flight_end date, active_days int,
        spend decimal(28,4), conversions bigint
    """

    def __init__(self, warehouse: Warehouse, max_days_apart: int = 3):
        self._warehouse = warehouse
        self._max_days_apart = max_days_apart
        day_schema = f"{_DAY_SCHEMA}, conversions bigint"
        self._days = BatchLog(
            warehouse, ARRIVALS_LAYER, "active_campaign_days", day_schema
        )
        self._flights = UpdatableTable(
            warehouse, LIVE_LAYER, self.NAME, self.SCHEMA, "flight_end"
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the writers that update the table from a stream of unified report rows."""
        active_df = stream_df.filter(
            all_not_null(*_CAMPAIGN_DAY_KEYS) & all_positive("spend")
        )
        active_df = active_df.select(*_CAMPAIGN_DAY_KEYS, "spend", "conversions")
        return [
            create_foreach_batch_writer(
                active_df, self._warehouse, self.NAME, self.apply
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Already active days add to the totals but not to `active_days`."""
        if self._flights.recover() == batch_id:
            return
        daily_totals_df = batch_df.groupBy(*_CAMPAIGN_DAY_KEYS).agg(
            *sums_or_zero("spend", "conversions")
        )
        appended_df, months = self._days.append(daily_totals_df, batch_id)
        if not months:
            return

        known_days_df = (
            self._days.read(months, before_batch=batch_id)
            .select(*_CAMPAIGN_DAY_KEYS)
            .distinct()
        )
        intervals_df = appended_df.join(
            known_days_df.withColumn("known", lit(True)),
            list(_CAMPAIGN_DAY_KEYS),
            "left",
        )
        intervals_df = intervals_df.select(
            *CAMPAIGN_KEYS,
            col("ad_date").alias("flight_start"),
            col("ad_date").alias("flight_end"),
            isnull("known").cast("int").alias("active_days"),
            "spend",
            "conversions",
        )
        existing_df = materialize(self._flights_near(appended_df, min(months)))
        merged_df = materialize(
            merge_intervals(existing_df.unionByName(intervals_df), self._max_days_apart)
        )
        affected_months = self._flights.periods_of(existing_df.unionByName(merged_df))
        unchanged_df = self._flights.read(affected_months).join(
            existing_df, [*CAMPAIGN_KEYS, "flight_start"], "left_anti"
        )
        self._flights.rewrite(
            affected_months, unchanged_df.unionByName(merged_df), batch_id
        )

    def _flights_near(self, days_df: DataFrame, first_month: date) -> DataFrame:
        """Return stored flights within the maximum gap of their campaign's range in `days_df`."""
        max_gap = self._max_days_apart
        earliest_month = (first_month - timedelta(days=max_gap)).replace(day=1)
        stored_df = self._flights.read(
            [month for month in self._flights.periods() if month >= earliest_month]
        )
        date_ranges_df = days_df.groupBy(*CAMPAIGN_KEYS).agg(
            (F.min("ad_date") - max_gap).alias("opens"),
            (F.max("ad_date") + max_gap).alias("closes"),
        )
        overlaps_range = expr("flight_end >= opens AND flight_start <= closes")
        return (
            stored_df.join(date_ranges_df, list(CAMPAIGN_KEYS))
            .filter(overlaps_range)
            .select(*stored_df.columns)
        )

    def read(self) -> DataFrame:
        """Return all flights, including ongoing ones."""
        return self._flights.read()


def merge_intervals(intervals_df: DataFrame, max_days_apart: int) -> DataFrame:
    """Merge each campaign's overlapping or nearby intervals and sum their measures."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy(
        "flight_start", "flight_end"
    )
    max_previous_end = F.max("flight_end").over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_gap", datediff("flight_start", max_previous_end) > max_days_apart
        )
        .withColumn("flight", count_if("after_gap").over(campaign_window))
        .groupBy(*CAMPAIGN_KEYS, "flight")
        .agg(
            F.min("flight_start").alias("flight_start"),
            F.max("flight_end").alias("flight_end"),
            *sums("active_days", "spend", "conversions"),
        )
        .drop("flight")
    )


class SpendAlerts:
    """Tracks the monthly spend thresholds reached by each campaign in `live/spend_alerts`.

    A late row can move an alert to an earlier date and a credit can withdraw it, so alerts are
    recomputed from daily spend for every campaign and month in a batch. The resulting changes are
    also appended to `live/spend_alert_changes`, which can be used to send notifications.
    """

    NAME = "spend_alerts"
    SCHEMA = """
        platform string, campaign_id string, month_start date, threshold bigint, reached_on date,
        month_to_date decimal(28,4)
    """

    def __init__(
        self, warehouse: Warehouse, thresholds: Sequence[int] = (1_000, 10_000, 100_000)
    ):
        self._warehouse = warehouse
        self._thresholds = list(thresholds)
        self._days = BatchLog(
            warehouse, ARRIVALS_LAYER, "campaign_day_spend", _DAY_SCHEMA
        )
        self._alerts = UpdatableTable(
            warehouse, LIVE_LAYER, self.NAME, self.SCHEMA, "month_start"
        )
        self._changes = BatchLog(
            warehouse,
            LIVE_LAYER,
            "spend_alert_changes",
            f"{self.SCHEMA}, change string",
            dated_by="month_start",
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the writers that update the tables from a stream of unified report rows."""
        spend_df = stream_df.filter(all_not_null(*_CAMPAIGN_DAY_KEYS, "spend")).select(
            *_CAMPAIGN_DAY_KEYS, "spend"
        )
        return [
            create_foreach_batch_writer(
                spend_df, self._warehouse, self.NAME, self.apply
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, rewriting only the months in which an alert changes."""
        if self._alerts.recover() == batch_id:
            return
        daily_totals_df = batch_df.groupBy(*_CAMPAIGN_DAY_KEYS).agg(*sums("spend"))
        appended_df, months = self._days.append(daily_totals_df, batch_id)

        affected_keys_df = appended_df.select(*CAMPAIGN_KEYS, month_start()).distinct()
        daily_spend_df, old_alerts_df = (
            stored_df.join(affected_keys_df, list(_CAMPAIGN_MONTH_KEYS), "left_semi")
            for stored_df in (
                self._days.read(months).select("*", month_start()),
                self.read(months),
            )
        )
        new_alerts_df = find_threshold_crossings(daily_spend_df, self._thresholds)
        changes_df, months = self._changes.append(
            diff_alerts(old_alerts_df, new_alerts_df), batch_id
        )

        if months:
            unchanged_df = self.read(months).join(
                changes_df, list(_ALERT_KEYS), "left_anti"
            )
            upserts_df = changes_df.filter(col("change") != WITHDRAWN).drop("change")
            self._alerts.rewrite(months, unchanged_df.unionByName(upserts_df), batch_id)

    def read(self, months: Periods | None = None) -> DataFrame:
        """Return the active alerts, optionally limited to the given months."""
        return self._alerts.read(months)

    def changes(self) -> DataFrame:
        """Return the change log of raised, corrected and withdrawn alerts."""
        return self._changes.read()


def diff_alerts(old_alerts_df: DataFrame, new_alerts_df: DataFrame) -> DataFrame:
    """Return the changed alerts with their new values and the change type in `change`."""
    previous_df = old_alerts_df.withColumnsRenamed(
        {"reached_on": "was_on", "month_to_date": "was_at"}
    )
    is_unchanged = equal_null("was_on", "reached_on") & equal_null(
        "was_at", "month_to_date"
    )
    change_type = when(isnull("was_on"), RAISED).when(isnull("reached_on"), WITHDRAWN)
    changed_df = new_alerts_df.join(previous_df, list(_ALERT_KEYS), "full").filter(
        ~is_unchanged
    )
    return changed_df.select(
        *new_alerts_df.columns, change_type.otherwise(CORRECTED).alias("change")
    )


def find_threshold_crossings(
    daily_spend_df: DataFrame, thresholds: list[int]
) -> DataFrame:
    """Return the first day on which a campaign's month-to-date spend reaches each threshold.

    A day may have multiple rows. The window's range frame gives them all the end-of-day total.
    """
    month_to_date_window = Window.partitionBy(*_CAMPAIGN_MONTH_KEYS).orderBy("ad_date")
    return (
        daily_spend_df.withColumn(
            "month_to_date", F.sum("spend").over(month_to_date_window)
        )
        .withColumn("threshold", explode(lit(thresholds)))
        .filter(col("month_to_date") >= col("threshold"))
        .groupBy(*_CAMPAIGN_MONTH_KEYS, "threshold")
        .agg(
            F.min("ad_date").alias("reached_on"),
            min_by("month_to_date", "ad_date").alias("month_to_date"),
        )
    )
