"""Data quality check types.

A check declares a constraint on a named relation. `offenders` returns its violations, and
`admart.quality.report.run_checks` counts the failures of many checks at once. Nulls pass every
check except `NotNull` and `UniqueGrain`.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit

from admart.functions.columns import all_not_null
from admart.operators.joins import lookup_join
from admart.quality.rules import Bounds, exceeds

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A constraint on a relation. `subject` is the column, or a label for a multi-column check."""

    relation: str
    subject: str

    check_type: ClassVar[str]

    @abstractmethod
    def offenders(self, relations: Relations) -> DataFrame:
        """Return one row per violation. The check passes if the result is empty."""


class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""

    def offenders(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(self.is_broken())


class NotNull(RowCheck):
    """Checks that the column contains no nulls."""

    check_type = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.subject)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that the column exactly matches one of `values`."""

    values: tuple

    check_type = "accepted_values"

    def is_broken(self) -> Column:
        return (
            ~col(self.subject).isin(*self.values)
            if self.values
            else all_not_null(self.subject)
        )


@dataclass(frozen=True)
class InRange(RowCheck):
    """Checks that the column is a number within `bounds`. NaN fails the check."""

    bounds: Bounds

    check_type = "range"

    def is_broken(self) -> Column:
        return self.bounds.broken_by(self.subject)


@dataclass(frozen=True)
class FunnelStep(RowCheck):
    """Checks that the column does not exceed the previous funnel step, `before`."""

    before: str

    check_type = "funnel"

    def is_broken(self) -> Column:
        return exceeds(self.subject, self.before)


@dataclass(frozen=True)
class PredicateCheck(RowCheck):
    """Checks a custom business rule, given as a SQL predicate over the relation's columns."""

    predicate: str

    check_type = "rule"

    def is_broken(self) -> Column:
        return ~expr(self.predicate)


class UniquenessCheck(Check):
    """Checks that a key is unique. Each duplicated key is one failure, regardless of row count."""

    @abstractmethod
    def key_columns(self) -> tuple[str, ...]:
        """Return the columns that make up the key."""

    def applies(self) -> Column:
        """Return a predicate selecting the rows to check."""
        return lit(True)

    def offenders(self, relations: Relations) -> DataFrame:
        df = relations[self.relation].filter(self.applies())
        counts_df = df.groupBy(*self.key_columns()).agg(count("*").alias("row_count"))
        return counts_df.filter(col("row_count") > 1)


class Unique(UniquenessCheck):
    """Checks that the column's non-null values are unique."""

    check_type = "unique"

    def key_columns(self) -> tuple[str, ...]:
        return (self.subject,)

    def applies(self) -> Column:
        return all_not_null(self.subject)


@dataclass(frozen=True)
class UniqueGrain(UniquenessCheck):
    """Checks that a composite key is unique. Nulls compare as equal.

    If this relation is a plain union of relations with disjoint keys, `union_of` may list them.
    When they have the same check in the same run, this check's failure count is the sum of theirs.
    """

    columns: tuple[str, ...]
    union_of: tuple[str, ...] = ()

    check_type = "unique_grain"

    def key_columns(self) -> tuple[str, ...]:
        return self.columns

    def parts(self) -> list["UniqueGrain"]:
        """Return the equivalent check for each relation in `union_of`."""
        return [UniqueGrain(name, self.subject, self.columns) for name in self.union_of]


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity against `parent`. `parent_column` defaults to `subject`."""

    parent: str
    parent_column: str | None = None

    check_type = "relationship"

    def parent_keys(self, relations: Relations) -> DataFrame:
        """Return the parent's key column, renamed to match the foreign key column."""
        return (
            relations[self.parent]
            .select(self.parent_column or self.subject)
            .toDF(self.subject)
        )

    def offenders(self, relations: Relations) -> DataFrame:
        child_df = relations[self.relation].filter(all_not_null(self.subject))
        return lookup_join(
            child_df,
            self.parent_keys(relations).distinct(),
            [self.subject],
            "left_anti",
        )
