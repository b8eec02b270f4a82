"""Resolve the current version of each ad-group day.

A revision is a full replacement record for one grain key: platform, day, campaign and ad group.
The latest revision replaces all raw rows with that key, and its nulls overwrite existing values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct, when

from admart.feeds import GRAIN
from admart.functions.columns import all_not_null
from admart.operators.frames import union_all
from admart.operators.joins import find_unmatched_rows

# The most recently received revision takes precedence, with ties broken by the highest id.
VERSION_ORDER = ("received_at", "revision_id")


def has_grain() -> Column:
    """Return true where all grain columns are non-null, as required for a valid revision."""
    return all_not_null(*GRAIN)


def deduplicate_revisions(
    restated_df: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct valid revisions with the requested measures."""
    return (
        restated_df.filter(has_grain())
        .select(*GRAIN, *VERSION_ORDER, *measures)
        .distinct()
    )


def latest_revision_struct(
    columns: Sequence[str], among: Column | None = None
) -> Column:
    """Aggregate to a struct of the latest revision's columns, or null if there is no revision."""
    version = struct(*VERSION_ORDER)
    return max_by(struct(*columns), version if among is None else when(among, version))


def get_latest_revisions(restated_df: DataFrame) -> DataFrame:
    """Return the latest valid revision per grain key, using map-side partial aggregation."""
    value_columns = [name for name in restated_df.columns if name not in GRAIN]
    latest_df = (
        restated_df.filter(has_grain())
        .groupBy(*GRAIN)
        .agg(latest_revision_struct(value_columns).alias("latest"))
    )
    return latest_df.select(*GRAIN, "latest.*")


def apply_revisions(raw_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Upsert the latest revisions into the raw rows, keeping the columns of `raw_df`."""
    latest_df = get_latest_revisions(
        restated_df.select(*raw_df.columns, *VERSION_ORDER)
    )
    return union_all(
        [*find_unmatched_rows(raw_df, latest_df, GRAIN), latest_df.drop(*VERSION_ORDER)]
    )
