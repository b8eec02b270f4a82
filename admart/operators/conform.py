"""Conform platform reports to a unified schema.

Every operation is a projection or a union, so it supports streaming, never shuffles, and allows
predicate pushdown and column pruning. The platform is a literal in each branch of the union, so
filtering on it eliminates the scans of the other feeds.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, trim, when

from admart.feeds import MONEY, UNIFIED_COLUMNS, Feed
from admart.operators.frames import union_all
from admart.sources.csv_dialect import DATE, FLOAT_PATTERN

RawFeeds = Mapping[Feed, DataFrame]


def cast_to_declared_types(
    feed: Feed, raw_df: DataFrame, money: str = MONEY
) -> DataFrame:
    """Cast columns stored as strings or inferred types to the feed's declared types.

    Monetary columns are cast to `money`. Invalid values fail the job regardless of ANSI mode. Dates
    must fully match yyyy-MM-dd. A count of 5.0 is accepted, but 5.5 is rejected, not truncated.
    """
    source_types = dict(raw_df.dtypes)
    target_types = {
        name: money if dtype == MONEY else dtype for name, dtype in feed.columns.items()
    }
    casts = {
        name: _cast_or_raise(feed, name, source_types.get(name, ""), dtype)
        for name, dtype in target_types.items()
        if source_types.get(name) != dtype
    }
    return raw_df.withColumns(casts) if casts else raw_df


def _cast_or_raise(feed: Feed, name: str, source_type: str, target_type: str) -> Column:
    if target_type == "double" and source_type.startswith("decimal"):
        return col(name).cast(target_type)
    text = col(name).cast("string")
    value = text.try_cast(target_type)
    if target_type == "bigint":
        decimal_value = text.try_cast("decimal(38,19)")
        value = coalesce(
            value, when(decimal_value % 1 == 0, decimal_value.try_cast(target_type))
        )
    elif target_type in ("date", "double"):
        value = when(
            trim(text).rlike(DATE if target_type == "date" else FLOAT_PATTERN), value
        )
    error_message = concat(
        lit(f"{feed.raw_table}.{name} cannot be read as {target_type}: "), text
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))


def conform(feed: Feed, raw_df: DataFrame, money: str = MONEY) -> DataFrame:
    """Cast a feed's columns, apply their unified names and add `platform`. No columns are dropped."""
    renamed_df = cast_to_declared_types(feed, raw_df, money).withColumnsRenamed(
        dict(feed.renames)
    )
    return renamed_df.select(lit(feed.platform).alias("platform"), "*")


def to_raw_schema(
    feed: Feed, conformed_df: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Reverse `conform`: select the feed's columns under their raw names, followed by `extra`."""
    raw_columns = [
        f"{unified_name} AS {raw_name}"
        for unified_name, raw_name in feed.raw_names.items()
    ]
    return conformed_df.selectExpr(*raw_columns, *extra)


def stage(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Build a feed's staging relation: the unified columns it reports, money as unrounded doubles."""
    conformed_df = conform(feed, raw_df, money="double")
    reported_columns = [
        name for name in UNIFIED_COLUMNS if name in conformed_df.columns
    ]
    return conformed_df.selectExpr(*reported_columns)


def union_feeds(feed_dfs: Iterable[DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Union conformed feeds. Measures that a platform does not report are null, never 0."""
    return union_all(_add_missing_columns(df, extra) for df in feed_dfs)


def _add_missing_columns(df: DataFrame, extra: Sequence[str]) -> DataFrame:
    existing_columns = set(df.columns)
    columns = [
        name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in UNIFIED_COLUMNS.items()
    ]
    return df.selectExpr(*columns, *extra)


def ad_rows(raw_feeds: RawFeeds, extra: Sequence[str] = ()) -> DataFrame:
    """Return all feed rows in the unified schema, with money as decimals. Most jobs start here."""
    return union_feeds((conform(feed, df) for feed, df in raw_feeds.items()), extra)
