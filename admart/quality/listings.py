"""Row-level details of failed checks, for reporting data quality issues to the source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnull,
    lit,
    md5,
    struct,
    when,
)

from admart.feeds import GRAIN, Feed
from admart.functions.columns import any_of, alias_columns
from admart.functions.keys import fingerprint, concat_key_parts
from admart.functions.metrics import metric_columns, social_engagements
from admart.operators.conform import conform
from admart.operators.sieve import Sieve
from admart.quality.rules import FACT_RANGES, FUNNEL_RULES, REQUIRED_COLUMNS, exceeds

Finding = tuple[Column, Mapping[str, Column]]


def _list_findings(df: DataFrame, findings: Sequence[Finding]) -> DataFrame:
    """Return one row per input row and matching condition, filtering out valid rows first."""
    entries = [
        when(condition, struct(*alias_columns(details)))
        for condition, details in findings
    ]
    invalid_df = df.filter(any_of(condition for condition, _ in findings))
    return invalid_df.select(*GRAIN, inline(array_compact(array(*entries))))


def find_missing_values(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row for each null value in a required column."""
    findings = [(isnull(name), {"column_name": lit(name)}) for name in required]
    return _list_findings(df, findings)


def find_out_of_range_values(df: DataFrame) -> DataFrame:
    """Return one row for each measure or ratio value outside its allowed range."""

    def build_details(name: str) -> dict[str, Column]:
        return {"metric": lit(name), "metric_value": col(name).cast("double")}

    df = df.withColumn("social_engagements", social_engagements())
    findings = [
        (bounds.broken_by(name), build_details(name))
        for name, bounds in FACT_RANGES.items()
    ]
    return _list_findings(df.select(*GRAIN, *metric_columns(FACT_RANGES)), findings)


def find_funnel_violations(df: DataFrame) -> DataFrame:
    """Return one row per input row and funnel step that exceeds the previous step."""

    def build_details(step: str, previous_step: str) -> dict[str, Column]:
        return {
            "left_column": lit(step),
            "right_column": lit(previous_step),
            "left_value": col(step),
            "right_value": col(previous_step),
        }

    return _list_findings(
        df, [(exceeds(*rule), build_details(*rule)) for rule in FUNNEL_RULES.items()]
    )


def find_duplicate_grains(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the ad-group days that appear more than once in a feed.

    A `version_count` of 1 means exact duplicates. `excess_spend` is the spend that would be removed
    by keeping only the highest-spend row. The other columns are shuffled only as a fingerprint.
    """
    conformed_df = conform(feed, raw_df)
    row_hash = fingerprint(*conformed_df.columns)
    versions_df = conformed_df.groupBy(
        *GRAIN, "spend", row_hash["high"], row_hash["low"]
    ).agg(count("*").alias("copies"))
    excess_spend = F.sum(col("spend") * col("copies")) - F.max("spend")
    grain_counts_df = versions_df.groupBy(*GRAIN).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        excess_spend.cast("double").alias("excess_spend"),
    )
    return grain_counts_df.filter(col("row_count") > 1)


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate fact keys, flagging collisions between different natural keys.

    Rows are pre-filtered to possible duplicates, then grouped by grain and by concatenated key.
    """
    candidates_df = Sieve.of_repeats(df, [concat_key_parts(*GRAIN)]).caught(df)
    grain_counts_df = candidates_df.groupBy(*GRAIN).agg(count("*").alias("row_count"))
    key_counts_df = grain_counts_df.groupBy(
        concat_key_parts(*GRAIN).alias("key_text")
    ).agg(F.sum("row_count").alias("row_count"), count("*").alias("grain_count"))
    return key_counts_df.filter(col("row_count") > 1).select(
        md5("key_text").alias("ad_performance_key"),
        "row_count",
        "grain_count",
        (col("grain_count") > 1).alias("is_collision"),
    )
