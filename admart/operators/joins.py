"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import equal_null, isnull, lit, pmod, xxhash64

from admart.functions.columns import ColumnOrName
from admart.operators.sieve import Sieve

SALT_BUCKETS = 1024

Combiner = Callable[[ColumnOrName], Column]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with at most one row per key, using null-safe equality.

    No join strategy is forced: Spark broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. Skew join optimisation requires both sides to come directly
    from a shuffle. Null-safe keys ensure that, even if the table was just grouped by the same columns.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def find_unmatched_rows(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that have no `lookup_join` match, as two DataFrames.

    The first holds rows identified by the pre-filter without a shuffle, and the second holds rows
    that required the join. If the lookup table has a small share of the keys, nearly all rows are
    in the first. Both inputs are read twice.
    """
    key_filter = Sieve.of(lookup_df, keys)
    lookup_keys = lookup_df.select(*keys, lit(True).alias("_matched"))
    # Avoid an anti join: Spark would push it below the pre-filter and shuffle every row.
    joined_df = lookup_join(key_filter.caught(df), lookup_keys, keys)
    return key_filter.cleared(df), joined_df.filter(isnull("_matched")).drop("_matched")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Combiner, ColumnOrName]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to every row, like a window, without moving a group to one partition.

    `aggregations` maps each new column to an aggregate function and its input. The function must be
    able to merge its own partial results, like `F.sum`, `F.min` and `F.max`. Rows are salted by the
    `spread_by` columns, which should have high cardinality within a group. Only the per-salt
    subtotals are merged in a single task. The input is read twice, and keys must not be null.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)))
    subtotals = salted_df.groupBy(*keys, "_salt").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(totals, [*keys, "_salt"]).drop("_salt")
