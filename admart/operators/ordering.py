"""Ordered window calculations over data too large for a single task.

A window function sorts each window partition in a single task. These operators instead
range-partition the data into similar sizes, apply the window within each partition, and correct the
boundaries using a summary with one row per partition. The summary never has more rows than there
are shuffle partitions, so it is safe to sort in one task and to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from admart.functions.arithmetic import coalesce_zero
from admart.functions.columns import ColumnOrName
from admart.runtime import materialize


def _partition_by_range(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_slice`.

    Range boundaries are sampled, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def with_running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each value, over a total ordering of all rows.

    The running total includes the current row, so summing the constant 1 gives the row's rank.
    """
    partitioned_df = materialize(_partition_by_range(df, order))
    summary_window = Window.orderBy("_slice")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_slice",
            *[
                coalesce_zero(F.sum(name).over(preceding_window)).alias(
                    f"running_{name}"
                )
                for name in values
            ],
            *[
                coalesce_zero(F.sum(name).over(unbounded_window)).alias(f"total_{name}")
                for name in values
            ],
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}")
        + coalesce_zero(F.sum(value).over(running_window))
        for name, value in values.items()
    }
    return (
        partitioned_df.join(broadcast(offsets), "_slice")
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add the row number, lag and lead within each key, regardless of how many rows the key has.

    Adds a 1-based `position` and the structs `previous` and `next`, which hold the adjacent rows'
    `value_columns`, or null if there is no such row. The ordering must be unique within a key.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    key = struct(*keys)
    payload = struct(*value_columns)
    ranked_df = materialize(
        _partition_by_range(df, [*keys, *order]).withColumns(
            {
                "position": row_number().over(local_window).cast("bigint"),
                "previous": lag(payload).over(local_window),
                "next": lead(payload).over(local_window),
            }
        )
    )
    boundaries = _get_partition_boundaries(
        ranked_df.withColumns({"_key": key, "_own": payload})
    )
    matches_previous_key = key == col("_key_before")
    matches_next_key = key == col("_key_after")
    corrections = {
        "position": col("position")
        + when(matches_previous_key, col("_rows_before")).otherwise(0),
        "previous": coalesce(
            "previous", when(matches_previous_key, col("_row_before"))
        ),
        "next": coalesce("next", when(matches_next_key, col("_row_after"))),
    }
    return (
        ranked_df.join(broadcast(boundaries), "_slice")
        .withColumns(corrections)
        .drop(*boundaries.columns)
    )


def _get_partition_boundaries(ranked_df: DataFrame) -> DataFrame:
    """Return each partition's preceding row, that key's cumulative row count, and the following row."""
    row_struct = struct("_key", "position", "_own")
    bounds = ranked_df.groupBy("_slice").agg(
        F.min(row_struct).alias("first"), F.max(row_struct).alias("last")
    )
    last_key_window = Window.partitionBy("last._key").orderBy("_slice")
    summary_window = Window.orderBy("_slice")
    return bounds.withColumn(
        "rows_so_far", F.sum("last.position").over(last_key_window)
    ).select(
        "_slice",
        lag("last._key").over(summary_window).alias("_key_before"),
        lag("last._own").over(summary_window).alias("_row_before"),
        lag("rows_so_far").over(summary_window).alias("_rows_before"),
        lead("first._key").over(summary_window).alias("_key_after"),
        lead("first._own").over(summary_window).alias("_row_after"),
    )
