"""Pre-load audits of delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from admart.feeds import FEEDS
from admart.functions.arithmetic import coalesce_zero, sum_where
from admart.functions.columns import all_not_null
from admart.operators.frames import explode_records
from admart.operators.ordering import with_neighbours
from admart.runtime import materialize
from admart.sources.csv_records import by_platform
from admart.sources.deliveries import Deliveries


def _parse_header_names() -> Column:
    header = lower("header")
    return transform(
        when(header != "", split(header, ",")).otherwise(array()),
        lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )


def detect_header_drift(deliveries: Deliveries) -> DataFrame:
    """Find files whose header differs from the feed's declared columns, and report how."""
    declared_columns = by_platform({feed: lit(list(feed.columns)) for feed in FEEDS})
    headers_df = deliveries.headers().select(
        "file_id",
        "platform",
        _parse_header_names().alias("found"),
        declared_columns.alias("expected"),
    )

    found = col("found")
    expected = col("expected")
    missing = F.filter(expected, lambda name: ~array_contains(found, name))
    extra = F.filter(found, lambda name: ~array_contains(expected, name))
    found_order = array_distinct(
        F.filter(found, lambda name: array_contains(expected, name))
    )
    expected_order = F.filter(expected, lambda name: array_contains(found, name))
    return headers_df.filter(found != expected).select(
        "file_id",
        "platform",
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        (found_order != expected_order).alias("is_reordered"),
    )


def classify_redeliveries(deliveries: Deliveries) -> DataFrame:
    """Classify each redelivery against the file's previous version, using the first matching rule.

    - `cut_short`: the new file is a prefix of the old one, possibly truncated mid-line, and at
      least one old line appears nowhere in it.
    - `extended`: the old file is a prefix of the new one.
    - `header_changed`: the column names or their order changed.
    - `corrected`: at least one record was removed, whether or not others were added.
    - `extended` also if records were only added, otherwise `unchanged`, ignoring record order.
    """
    files_df = deliveries.files.filter(isnull("refusal"))
    order_by = ("delivered_at", "file_id")
    versions_df = with_neighbours(
        files_df, ("platform", "file_name"), order_by, ["file_id"]
    )
    multi_version_df = versions_df.filter(
        all_not_null("previous") | all_not_null("next")
    )
    lines_df = materialize(_get_versioned_lines(deliveries, multi_version_df))
    redeliveries_df = (
        versions_df.filter(all_not_null("previous"))
        .join(_count_line_changes(lines_df), "file_id", "left")
        .join(_find_first_difference(lines_df), "file_id", "left")
    )
    added = coalesce_zero("added")
    removed = coalesce_zero("removed")
    change_type = (
        when(col("new_stops") & col("line_lost"), "cut_short")
        .when(col("old_stops"), "extended")
        .when(col("first.line_no") == 1, "header_changed")
        .when(removed > 0, "corrected")
        .when(added > 0, "extended")
    )
    return redeliveries_df.select(
        "file_id",
        "platform",
        "file_name",
        col("previous.file_id").alias("previous_file_id"),
        added.alias("added_lines"),
        removed.alias("removed_lines"),
        change_type.otherwise("unchanged").alias("change"),
    )


def _get_versioned_lines(deliveries: Deliveries, versions_df: DataFrame) -> DataFrame:
    """Emit each line as new for its own delivery and as old for the next. Line 1 is the header."""
    selected_deliveries = deliveries.only(versions_df)
    header = array_join(_parse_header_names(), ",").alias("line")
    headers_df = selected_deliveries.headers().select(
        "file_id", lit(1).alias("line_no"), header
    )
    sides = [
        {
            "compared": when(all_not_null("previous"), col("file_id")),
            "is_new": lit(True),
        },
        {"compared": col("next.file_id"), "is_new": lit(False)},
    ]
    return (
        headers_df.filter(col("line") != "")
        .union(selected_deliveries.records().select(*headers_df.columns))
        .join(versions_df.select("file_id", "previous", "next"), "file_id")
        .select("line_no", "line", explode_records(sides))
        .filter(all_not_null("compared"))
        .withColumnRenamed("compared", "file_id")
    )


def _count_line_changes(lines_df: DataFrame) -> DataFrame:
    """Count added and removed records, ignoring order, and flag files that lost a line entirely."""
    count_delta = when(col("is_record"), col("now") - col("before"))
    return (
        lines_df.groupBy("file_id", "line", (col("line_no") > 1).alias("is_record"))
        .agg(count_if("is_new").alias("now"), count_if(~col("is_new")).alias("before"))
        .groupBy("file_id")
        .agg(
            sum_where(count_delta > 0, count_delta).alias("added"),
            sum_where(count_delta < 0, -count_delta).alias("removed"),
            bool_or(col("now") == 0).alias("line_lost"),
        )
    )


def _find_first_difference(lines_df: DataFrame) -> DataFrame:
    """Find the first differing line and flag whether either version is a prefix of the other."""
    sides = {"new": col("is_new"), "old": ~col("is_new")}
    line_diff = when(~equal_null("new", "old"), struct("line_no", "new", "old"))
    first_diff_df = (
        lines_df.groupBy("file_id", "line_no")
        .agg(
            *[
                F.max(when(condition, col("line"))).alias(side)
                for side, condition in sides.items()
            ]
        )
        .groupBy("file_id")
        .agg(
            F.min(line_diff).alias("first"),
            *[
                F.max(when(all_not_null(side), col("line_no"))).alias(f"last_{side}")
                for side in sides
            ],
        )
    )

    def is_prefix_of(side: str, other: str) -> Column:
        last_line_no = coalesce_zero(f"last_{side}")
        first_diff = col("first")
        ends_mid_line = (last_line_no == first_diff["line_no"]) & first_diff[
            other
        ].startswith(first_diff[side])
        return ((last_line_no < first_diff["line_no"]) | ends_mid_line).alias(
            f"{side}_stops"
        )

    return first_diff_df.select(
        "file_id", "first", is_prefix_of("new", "old"), is_prefix_of("old", "new")
    )
