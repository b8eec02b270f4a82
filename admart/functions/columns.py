"""Helpers for aliasing and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnotnull, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)


def all_positive(*columns: ColumnOrName) -> Column:
    """Return true if all columns are greater than 0."""
    return all_of(as_column(column) > 0 for column in columns)


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filter predicates."""
    return explode(array(expr))
