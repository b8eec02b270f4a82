"""Single-pass data profiling of the feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    explode,
    hll_sketch_estimate,
    lit,
)
from pyspark.sql.types import NumericType, StringType, StructField

from admart.functions.metrics import METRICS, metric_columns, social_engagements
from admart.functions.sketches import distinct_sketch
from admart.operators.frames import explode_records
from admart.runtime import create_local_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, approximate distinct count, min, max, max length."""
    return df.select(explode_records(_column_profile(field) for field in df.schema))


def _column_profile(field: StructField) -> dict[str, Column]:
    quoted_name = f"`{field.name}`"
    min_sql = max_sql = max_length_sql = "NULL"
    if isinstance(field.dataType, NumericType):
        min_sql, max_sql = (
            f"{agg}(nanvl(double({quoted_name}), NULL))" for agg in ("min", "max")
        )
    if isinstance(field.dataType, StringType):
        max_length_sql = f"max(length({quoted_name}))"
    return {
        "column_name": lit(field.name),
        "row_count": F.expr("count(*)"),
        "null_count": F.expr(f"count(*) - count({quoted_name})"),
        "approx_distinct": hll_sketch_estimate(distinct_sketch(field.name)),
        "min_value": F.expr(f"double({min_sql})"),
        "max_value": F.expr(f"double({max_sql})"),
        "max_length": F.expr(f"int({max_length_sql})"),
    }


def profile_metric_availability(df: DataFrame) -> DataFrame:
    """Return each metric's definition and its non-null row count per platform."""
    df = df.withColumn("social_engagements", social_engagements())
    non_null_counts = create_map(
        *[expr for name in METRICS for expr in (lit(name), count(name))]
    )
    counts_df = (
        df.select("platform", *metric_columns(METRICS))
        .groupBy("platform")
        .agg(count("*").alias("row_count"), non_null_counts.alias("tally"))
        .select(
            "platform", "row_count", explode("tally").alias("metric", "non_null_rows")
        )
    )
    definitions_df = create_local_dataframe(
        df.sparkSession,
        [(metric.name, metric.formula, metric.additive) for metric in METRICS.values()],
        "metric string, formula string, additive boolean",
    )
    return counts_df.join(broadcast(definitions_df), "metric").select(
        "metric",
        "platform",
        "formula",
        "additive",
        "row_count",
        "non_null_rows",
        (col("non_null_rows") > 0).alias("available"),
    )
