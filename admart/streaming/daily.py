"""Live metrics per platform and day.

The aggregates are held in Spark's streaming state. They are small, so every batch writes them in
full, which makes replays idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from admart.functions.arithmetic import sums
from admart.functions.columns import any_of, all_not_null
from admart.functions.metrics import CORE_MEASURES, ratio_columns
from admart.operators.frames import cast_money_to_double
from admart.operators.rollups import spend_share
from admart.quality.rules import FUNNEL_RULES, REQUIRED_COLUMNS, exceeds
from admart.sources.warehouse import Warehouse
from admart.streaming.runner import (
    LIVE_LAYER,
    create_checkpointed_writer,
    create_foreach_batch_writer,
)


def _overwrite_by_platform(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> None:
    """Overwrite the platform partitions, so readers see the old files until new ones are ready."""
    warehouse.replace_partitions(
        LIVE_LAYER, table_name, df.repartition("platform"), ["platform"]
    )


def _read(warehouse: Warehouse, table_name: str, schema: str) -> DataFrame:
    stored_df = warehouse.read(LIVE_LAYER, table_name, schema)
    return stored_df.select("platform", *stored_df.drop("platform").columns)


class PlatformDays:
    """Maintains the dashboard's daily totals and ratios in `live/platform_days`."""

    NAME = "platform_days"
    SCHEMA = """
        platform string, ad_date date, row_count bigint, impressions bigint, clicks bigint,
        spend double, conversions bigint, conversion_value double, ctr double, cpa double,
        roas double, spend_pct_of_day double
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the writers that update the table from a stream of unified report rows."""
        totals_df = (
            stream_df.filter(all_not_null("ad_date"))
            .groupBy("platform", "ad_date")
            .agg(
                count("*").alias("row_count"), *sums(*CORE_MEASURES, "conversion_value")
            )
        )
        return [
            create_foreach_batch_writer(
                totals_df, self._warehouse, self.NAME, self.apply
            ).outputMode("complete")
        ]

    def apply(self, totals_df: DataFrame, batch_id: int) -> None:
        """Write the current totals and their derived ratios."""
        spend_pct = spend_share("ad_date").alias("spend_pct_of_day")
        rollup_df = totals_df.select(
            "*", *ratio_columns("ctr", "cpa", "roas"), spend_pct
        )
        _overwrite_by_platform(
            self._warehouse, self.NAME, cast_money_to_double(rollup_df)
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each platform and day."""
        return _read(self._warehouse, self.NAME, self.SCHEMA)


class QualityMonitor:
    """Counts invalid rows per day in `live/daily_quality` and writes them to `live/quarantine`."""

    NAME, QUARANTINE = "daily_quality", "quarantine"
    SCHEMA = """
        platform string, ad_date date, row_count bigint, missing_rows bigint, negative_rows bigint,
        funnel_rows bigint, faulty_rows bigint, alert boolean
    """

    def __init__(self, warehouse: Warehouse, tolerated_percentage: int = 2):
        self._warehouse = warehouse
        self._tolerated_percentage = tolerated_percentage

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the writers that update both tables from a stream of unified report rows."""
        violation_flags = _build_violation_flags()
        flagged_df = stream_df.withColumns(
            {f"is_{kind}": flag for kind, flag in violation_flags.items()}
        )
        counts_df = flagged_df.groupBy("platform", "ad_date").agg(
            count("*").alias("row_count"),
            *[count_if(f"is_{kind}").alias(f"{kind}_rows") for kind in violation_flags],
        )
        # Spark's file sink logs committed batches, so each batch is appended exactly once.
        quarantine_writer = create_checkpointed_writer(
            flagged_df.filter("is_faulty"), self._warehouse, self.QUARANTINE
        )
        quarantine_path = self._warehouse.path(LIVE_LAYER, self.QUARANTINE)
        return [
            quarantine_writer.format("parquet").option("path", quarantine_path),
            create_foreach_batch_writer(
                counts_df, self._warehouse, self.NAME, self.apply
            ).outputMode("complete"),
        ]

    def apply(self, counts_df: DataFrame, batch_id: int) -> None:
        """Write the current counts, flagging days whose invalid row rate exceeds the tolerance."""
        exceeds_tolerance = (
            col("faulty_rows") * 100 > col("row_count") * self._tolerated_percentage
        )
        _overwrite_by_platform(
            self._warehouse, self.NAME, counts_df.withColumn("alert", exceeds_tolerance)
        )

    def read(self) -> DataFrame:
        """Return the current data quality metrics for each platform and day."""
        return _read(self._warehouse, self.NAME, self.SCHEMA)


def _build_violation_flags() -> dict[str, Column]:
    flags = {
        "missing": any_of(isnull(name) for name in REQUIRED_COLUMNS),
        "negative": any_of(col(name) < 0 for name in CORE_MEASURES),
        "funnel": any_of(
            exceeds(step, previous_step) for step, previous_step in FUNNEL_RULES.items()
        ),
    }
    flags["faulty"] = any_of(flags.values())
    return {kind: coalesce(flag, lit(False)) for kind, flag in flags.items()}
