"""Read delivered CSV files with schema inference: names from the headers, types from the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    when,
)

from admart.functions.arithmetic import coalesce_zero
from admart.functions.columns import all_not_null, alias_columns
from admart.sources.csv_dialect import parse_value, split_fields, split_values
from admart.sources.csv_records import BAD_SHAPE, BAD_VALUE, LOADED, with_status
from admart.sources.deliveries import Deliveries

# Candidate column types, narrowest first. A column that matches none falls back to string.
CANDIDATE_TYPES = ("bigint", "double")


def column_names(header: Column) -> Column:
    """Parse a header line into lowercase column names, or null if the line is empty."""
    return when(header != "", split_fields(lower(header)))


def get_field_value(name: str) -> Column:
    """Return a record's value for the named column, or null if its file has no such column."""
    return get("fields", array_position("header", name).cast("int") - 1)


def parse_records(
    deliveries: Deliveries, type_overrides: Mapping[str, str]
) -> DataFrame:
    """Return one row per record, with its `header` column names, `fields` and `status`.

    A record is invalid if its field count differs from the header's, or if a value cannot be
    parsed as its type in `type_overrides`. Only invalid records retain the raw `line`.
    """
    records = deliveries.records(column_names).withColumn(
        "fields", split_values("line")
    )
    field_count_matches = coalesce(
        array_size("fields") == array_size("header"), lit(False)
    )
    status = when(~field_count_matches, BAD_SHAPE)
    for name, data_type in type_overrides.items():
        raw_col = f"{name}_text"
        records = records.withColumn(raw_col, get_field_value(name))
        status = status.when(
            all_not_null(raw_col) & parse_value(raw_col, data_type).isNull(), BAD_VALUE
        )
    return with_status(records, status.otherwise(LOADED), ["header", "fields"])


def infer_columns(
    deliveries: Deliveries, valid_df: DataFrame, type_overrides: Mapping[str, str]
) -> DataFrame:
    """Infer each platform's column types from all valid records.

    Columns with no values are still included. For duplicate header names, the first is used.
    """
    header_only_df = deliveries.headers().select(
        "platform",
        column_names(col("header")).alias("header"),
        array().cast("array<string>").alias("fields"),
    )
    cells = (
        valid_df.select("platform", "header", "fields")
        .unionByName(header_only_df)
        .select("*", posexplode("header").alias("position", "column_name"))
        .filter(array_position("header", col("column_name")) == col("position") + 1)
        .withColumn("value", get("fields", col("position")))
    )
    column_stats = cells.groupBy("platform", "column_name").agg(
        F.min("position").alias("position"),
        count("value").alias("non_null_count"),
        *[
            count(parse_value("value", dtype)).alias(f"fit_{dtype}")
            for dtype in CANDIDATE_TYPES
        ],
    )
    non_null_count = col("non_null_count")
    inferred_type = coalesce(
        *[
            when(col("column_name") == name, dtype)
            for name, dtype in type_overrides.items()
        ],
        when(non_null_count == 0, "string"),
        *[
            when(col(f"fit_{dtype}") == non_null_count, dtype)
            for dtype in CANDIDATE_TYPES
        ],
        lit("string"),
    )
    row_counts = valid_df.groupBy("platform").agg(count("*").alias("row_count"))
    return column_stats.join(broadcast(row_counts), "platform", "left").select(
        "platform",
        "column_name",
        "position",
        inferred_type.alias("inferred_type"),
        coalesce_zero("row_count").alias("row_count"),
        "non_null_count",
    )


def collect_table_schemas(columns_df: DataFrame) -> dict[str, dict[str, str]]:
    """Collect `infer_columns` output into a name-to-type mapping per platform, in header order."""
    schemas: dict[str, dict[str, str]] = {}
    for column in columns_df.sort("position", "column_name").collect():
        schemas.setdefault(column.platform, {})[
            column.column_name
        ] = column.inferred_type
    return schemas


def apply_schema(valid_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the schema's columns, regardless of their order in the source files."""
    return valid_df.select(
        *alias_columns(
            {name: get_field_value(name).cast(dtype) for name, dtype in schema.items()}
        )
    )
