"""Utilities for reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import DecimalType

from admart.functions.columns import alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for `select` that explodes each input row into one row per record."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the last step before publishing a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
