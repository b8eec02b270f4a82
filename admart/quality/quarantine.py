"""Split each feed into accepted and quarantined tables, and reconcile the row counts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from admart.feeds import Feed
from admart.functions.arithmetic import coalesce_zero
from admart.operators.conform import to_raw_schema, conform
from admart.quality.screening import contested_keys, with_reason
from admart.runtime import in_parallel, materialize
from admart.sources.warehouse import Warehouse

ACCEPTED_LAYER = "accepted"
QUARANTINE_LAYER = "quarantine"

SPLIT_COUNTS_SCHEMA = "platform string, input_rows bigint, accepted bigint, quarantined bigint, repeats bigint"


class SplitCounts(NamedTuple):
    """A feed's input, accepted, quarantined and dropped duplicate row counts."""

    platform: str
    input_rows: int
    accepted: int
    quarantined: int
    repeats: int


class QuarantineSplit(NamedTuple):
    """A feed's accepted and quarantined tables, both in its raw schema, and their row counts."""

    accepted: DataFrame
    quarantined: DataFrame
    balance: SplitCounts


def split_feed(feed: Feed, raw_df: DataFrame, warehouse: Warehouse) -> QuarantineSplit:
    """Drop exact duplicates, write the valid rows, and quarantine the rest with a `reason`.

    A first validation pass accepts valid rows with unique keys, which are the majority. Only the
    remaining rows are deduplicated on all columns and validated again.

    Raises `RuntimeError` if the written rows and dropped duplicates do not sum to the input count.
    """
    conformed_df = conform(feed, raw_df.select(*feed.columns))
    is_valid = isnull("reason")
    with warehouse.scratch() as write_temp:
        # Writing the few duplicate keys gives Spark the size statistics to choose a broadcast join.
        validated_df = with_reason(
            conformed_df, write_temp(contested_keys(conformed_df))
        )
        flagged_groups = validated_df.filter(~is_valid).groupBy(*conformed_df.columns)
        revalidated_df = materialize(
            with_reason(flagged_groups.agg(count("*").alias("copies")))
        )
        valid_df = validated_df.filter(is_valid).unionByName(
            revalidated_df.filter(is_valid).drop("copies")
        )
        tables = {
            ACCEPTED_LAYER: to_raw_schema(feed, valid_df),
            QUARANTINE_LAYER: to_raw_schema(
                feed, revalidated_df.filter(~is_valid), extra=["reason"]
            ),
        }

        def write_layer(layer: str) -> DataFrame:
            return warehouse.replace(layer, feed.raw_table, tables[layer])

        accepted_df, quarantined_df = in_parallel(
            warehouse.spark, write_layer, tables
        ).values()
    row_counts = [
        df.agg(count("*")).scalar() for df in (raw_df, accepted_df, quarantined_df)
    ]
    duplicate_count_df = revalidated_df.agg(
        coalesce_zero(F.sum(col("copies") - 1)).alias("repeats")
    )
    counts = SplitCounts(
        feed.platform, *duplicate_count_df.select(*row_counts, "repeats").first()
    )
    if counts.accepted + counts.quarantined + counts.repeats != counts.input_rows:
        raise RuntimeError(f"Rows were lost or doubled in quarantine: {counts}")
    return QuarantineSplit(accepted_df, quarantined_df, counts)
