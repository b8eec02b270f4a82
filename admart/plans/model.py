"""Definitions of the model's thirteen relations and helpers to build them with minimal scans."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, length

from admart.feeds import UNIFIED_VIEW
from admart.functions.arithmetic import to_money_decimal
from admart.operators import rollups, star
from admart.operators.conform import RawFeeds, stage, union_feeds
from admart.operators.frames import cast_money_to_double, union_all
from admart.operators.summaries import campaign_totals, platform_day_totals
from admart.runtime import in_parallel, materialize, create_local_dataframe
from admart.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[str, DataFrame], DataFrame]

STAGING_LAYER = "staging"
INTERMEDIATE_LAYER = "intermediate"
MARTS_LAYER = "marts"


@dataclass(frozen=True)
class MartDefinition:
    """A mart's transform, optional pre-aggregation, and number of passes over its input."""

    derive: Transform
    summary: Transform | None = None
    passes: int = 1


MARTS = {
    "fct_ad_performance": MartDefinition(star.performance_fact),
    "dim_date": MartDefinition(star.date_dimension, platform_day_totals),
    "dim_platform": MartDefinition(star.platform_dimension, platform_day_totals),
    "dim_campaign": MartDefinition(star.campaign_dimension, campaign_totals),
    "agg_overall": MartDefinition(rollups.overall_rollup, platform_day_totals),
    "agg_platform": MartDefinition(rollups.platform_rollup, platform_day_totals),
    "agg_platform_day": MartDefinition(
        rollups.platform_day_rollup, platform_day_totals
    ),
    "agg_campaign": MartDefinition(rollups.campaign_rollup, campaign_totals, passes=2),
    "agg_objective": MartDefinition(rollups.objective_rollup, campaign_totals),
}

FACT = "fct_ad_performance"
DIMENSIONS = tuple(name for name in MARTS if name.startswith("dim_"))
ROLLUPS = tuple(name for name in MARTS if name.startswith("agg_"))


def build_feed_views(raw_feeds: RawFeeds) -> dict[str, DataFrame]:
    """Return the staging DataFrames and their union, keyed by view name."""
    staged = {feed.staging_view: stage(feed, df) for feed, df in raw_feeds.items()}
    return {**staged, UNIFIED_VIEW: union_feeds(staged.values())}


def build_feed_layers(raw_feeds: RawFeeds) -> dict[str, DataFrame]:
    """Return the raw tables and views upstream of the marts, keyed by name."""
    return {
        **{feed.raw_table: df for feed, df in raw_feeds.items()},
        **build_feed_views(raw_feeds),
    }


def publish_views(relations: Mapping[str, DataFrame]) -> None:
    """Register each relation as a temporary view, without materializing it."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def derive_marts(
    ads_df: DataFrame, sink: Sink, names: Iterable[str] = MARTS
) -> dict[str, DataFrame]:
    """Build marts from unified report rows, pass each to `sink`, and return its results by name.

    The fact table and the two summaries are processed in parallel. A summary read more than once
    is materialized. A summary read only once stays lazy so Spark can prune unused aggregates.
    """
    spark, names = ads_df.sparkSession, list(names)

    def derive_from(summary: Transform | None) -> dict[str, DataFrame]:
        group = [name for name in names if MARTS[name].summary is summary]
        source_df = summary(ads_df) if summary else ads_df
        if summary and sum(MARTS[name].passes for name in group) > 1:
            source_df = materialize(source_df)
        return in_parallel(
            spark,
            lambda name: sink(
                name, cast_money_to_double(MARTS[name].derive(source_df))
            ),
            group,
        )

    marts_by_summary = in_parallel(
        spark, derive_from, dict.fromkeys(MARTS[name].summary for name in names)
    )
    return {name: marts_by_summary[MARTS[name].summary][name] for name in names}


def store_marts(
    ads_df: DataFrame,
    warehouse: Warehouse,
    names: Iterable[str] = MARTS,
    partition_fact_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Fully overwrite the named mart tables and return them as stored.

    An unpartitioned fact table is written without a shuffle. It keeps the feeds' approximate date
    order, so Parquet statistics still allow effective data skipping. Partitioning adds one shuffle.
    """

    def write_mart(name: str, mart_df: DataFrame) -> DataFrame:
        if name == FACT and partition_fact_by:
            rebalanced_df = mart_df.hint("rebalance", *partition_fact_by)
            return warehouse.replace(
                MARTS_LAYER, name, rebalanced_df, partition_fact_by
            )
        return warehouse.replace(MARTS_LAYER, name, mart_df)

    return derive_marts(ads_df, write_mart, names)


def read_marts(
    warehouse: Warehouse, names: Iterable[str] = MARTS
) -> dict[str, DataFrame]:
    """Read the named marts written by a previous build."""
    return in_parallel(
        warehouse.spark, lambda name: warehouse.read(MARTS_LAYER, name), names
    )


def read_star_schema(warehouse: Warehouse) -> star.StarSchema:
    """Read the fact and dimension tables of a previous build as a `StarSchema`."""
    return star.StarSchema(*read_marts(warehouse, (FACT, *DIMENSIONS)).values())


def compute_control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Compute reconciliation totals per relation: row and column counts, spend and name length."""
    totals_df = (
        union_all(_select_control_columns(name, df) for name, df in relations.items())
        .groupBy("relation")
        .agg(
            count("*").alias("row_count"),
            F.sum(to_money_decimal("spend")).cast("double").alias("spend"),
            F.sum(length("name")).alias("name_length"),
        )
    )
    column_counts = [(name, len(df.columns)) for name, df in relations.items()]
    return (
        create_local_dataframe(
            totals_df.sparkSession, column_counts, "relation string, column_count int"
        )
        .join(broadcast(totals_df), "relation", "left")
        .fillna(0, ["row_count", "name_length"])
        .select("relation", "row_count", "column_count", "spend", "name_length")
    )


def _select_control_columns(relation: str, df: DataFrame) -> DataFrame:
    def first_existing_column(*columns: str) -> str:
        return next((column for column in columns if column in df.columns), "NULL")

    return df.selectExpr(
        f"'{relation}' AS relation",
        f"double({first_existing_column('spend', 'cost', 'total_spend')}) AS spend",
        f"string({first_existing_column('ad_group_name', 'campaign_name')}) AS name",
    )
