"""Diff two releases of the marts to find added, removed and changed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from admart.functions.arithmetic import to_money_decimal, sum_where, sums
from admart.functions.keys import fingerprint, concat_key_parts
from admart.functions.metrics import MONEY_MEASURES, RATIOS
from admart.operators.frames import cast_money_to_double, union_all
from admart.operators.sieve import Sieve

# Key columns of each mart. The single row of agg_overall uses the literal key ALL.
ROW_KEYS = {
    "fct_ad_performance": ("ad_performance_key",),
    "dim_date": ("date_key",),
    "dim_platform": ("platform",),
    "dim_campaign": ("campaign_key",),
    "agg_overall": (),
    "agg_platform": ("platform",),
    "agg_platform_day": ("platform", "date_key"),
    "agg_campaign": ("campaign_key",),
    "agg_objective": ("campaign_objective",),
}

_SPEND_COLUMNS = ("spend", "total_spend")
_MONEY_COLUMNS = {*MONEY_MEASURES, *_SPEND_COLUMNS, "total_revenue"}
_DERIVED_PREFIXES = ("blended_", "google_roas", "spend_pct_")


def diff_marts(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per differing `mart` and `row_key`, with old and new row counts and spend.

    Rows are compared as multisets: duplicates matter and order does not. Derived ratios are
    excluded because one changed total affects every share. Only row fingerprints are shuffled,
    after map-side aggregation. A second scan then fetches the keys and spend, only for keys with
    a fingerprint whose count differs between the releases.
    """
    is_new = col("is_new")
    fingerprints_df = union_all(
        _fingerprint_rows(name, marts[name]).withColumn("is_new", lit(side))
        for side, marts in ((False, old), (True, new))
        for name in ROW_KEYS
    ).withColumn("key_hash", F.hash("mart", "row_key"))
    # Pack the key hash in place of a quarter of the fingerprint, which also covers the key.
    upper_bits = shiftleft(col("key_hash").cast("bigint"), 32)
    changed_hashes_df = (
        fingerprints_df.groupBy(
            upper_bits.bitwiseOR(shiftrightunsigned("low", 32)).alias("keyed"), "high"
        )
        .agg(F.sum(when(is_new, 1).otherwise(-1)).alias("surplus"))
        .filter(col("surplus") != 0)
        .select(shiftright("keyed", 32).cast("int").alias("key_hash"))
    )
    versions_df = (
        Sieve.of(changed_hashes_df, ["key_hash"])
        .caught(fingerprints_df)
        .groupBy("mart", "row_key", "high", "low")
        .agg(
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            sum_where(~is_new, "spend").alias("old_spend"),
            sum_where(is_new, "spend").alias("new_spend"),
        )
    )
    measures = ("old_rows", "new_rows", "old_spend", "new_spend")
    change_type = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    return cast_money_to_double(
        versions_df.groupBy("mart", "row_key")
        .agg(
            bool_or(col("old_rows") != col("new_rows")).alias("differs"),
            *sums(*measures)
        )
        .filter("differs")
        .select(
            "mart",
            "row_key",
            change_type.otherwise("changed").alias("change_type"),
            *measures
        )
    )


def _fingerprint_rows(name: str, mart_df: DataFrame) -> DataFrame:
    compared_columns = [
        to_money_decimal(column) if column in _MONEY_COLUMNS else column
        for column in sorted(mart_df.columns)
        if column not in RATIOS and not column.startswith(_DERIVED_PREFIXES)
    ]
    spend = next(
        (column for column in _SPEND_COLUMNS if column in mart_df.columns), lit(None)
    )
    return mart_df.select(
        lit(name).alias("mart"),
        concat_key_parts(*ROW_KEYS[name] or [lit("ALL")]).alias("row_key"),
        to_money_decimal(spend).alias("spend"),
        fingerprint(*compared_columns).alias("fingerprint"),
    ).select("mart", "row_key", "spend", "fingerprint.*")
