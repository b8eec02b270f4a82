"""Upsert revisions into the fact table without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from admart.feeds import (
    CAMPAIGN_KEYS,
    GRAIN,
    MONEY,
    REVISION_COLUMNS,
    UNIFIED_COLUMNS,
    to_schema_ddl,
)
from admart.operators.frames import cast_money_to_double
from admart.operators.joins import find_unmatched_rows
from admart.operators.sieve import Sieve
from admart.operators.star import performance_fact
from admart.restatements.revisions import VERSION_ORDER, get_latest_revisions
from admart.runtime import materialize
from admart.sources.dated_tables import UpdatableTable
from admart.sources.warehouse import Warehouse

RESTATED_LAYER = "restated"

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_LINEAGE_COLUMNS = {"merge_action": "string", **REVISION_COLUMNS}

# Columns carried through a merge. Surrogate keys and ratios are derived from them on write.
_MERGED_COLUMNS = {
    name: "double" if data_type == MONEY else data_type
    for name, data_type in (UNIFIED_COLUMNS | _LINEAGE_COLUMNS).items()
    if name != "campaign_name"
}


class RestatedFact:
    """The `restated/fct_ad_performance` table, partitioned by month, week or day.

    In addition to the fact columns, each row stores its natural keys and source revision, and only
    a newer revision can overwrite it. Merges are therefore idempotent and independent of how
    revisions are ordered or batched.
    """

    def __init__(self, warehouse: Warehouse, period: str = "month"):
        self._table = UpdatableTable(
            warehouse,
            RESTATED_LAYER,
            "fct_ad_performance",
            to_schema_ddl(_MERGED_COLUMNS),
            period=period,
            complete=partial(
                performance_fact, extra=[*CAMPAIGN_KEYS, "ad_date", *_LINEAGE_COLUMNS]
            ),
            sorted_by=[*CAMPAIGN_KEYS, "ad_group_id", "ad_date"],
            gather_rewrites=False,
        )

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self._table.read()

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table with a full load of unified raw rows."""
        self._table.replace(_mark_as_unrevised(raw_df))

    def reload(
        self, new_raw_df: DataFrame, raw_df: DataFrame, restated_df: DataFrame
    ) -> None:
        """Rebuild the partitions affected by `new_raw_df` from all raw rows and revisions.

        Partitions are overwritten rather than appended to, so this is idempotent.
        """
        self._table.recover()
        if periods := self._table.periods_of(new_raw_df):
            period_filter = self._table.within(periods)
            unrevised_df = _mark_as_unrevised(raw_df.filter(period_filter))
            upserts_df = materialize(
                _select_upserts(
                    unrevised_df,
                    _prepare_merge_candidates(restated_df.filter(period_filter)),
                )
            )
            self._table.rewrite(periods, self._replaced(unrevised_df, upserts_df))

    def merge(self, restated_df: DataFrame) -> None:
        """Upsert a batch of restated rows, rewriting only partitions with inserts or updates."""
        self._table.recover()
        candidates_df = materialize(_prepare_merge_candidates(restated_df))
        target_df = self._table.read(self._table.periods_of(candidates_df))
        upserts_df = materialize(_select_upserts(target_df, candidates_df))
        if periods := self._table.periods_of(upserts_df):
            self._table.rewrite(
                periods, self._replaced(self._table.read(periods), upserts_df)
            )

    def _replaced(self, target_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Union the upserts with the unmatched target rows, most of which avoid a shuffle."""
        unshuffled_df, shuffled_df = find_unmatched_rows(
            target_df.selectExpr(*_MERGED_COLUMNS), upserts_df, GRAIN
        )
        return unshuffled_df.unionByName(
            self._table.gathered(shuffled_df.unionByName(upserts_df))
        )


def _mark_as_unrevised(raw_df: DataFrame) -> DataFrame:
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in REVISION_COLUMNS.items()
    }
    return cast_money_to_double(raw_df).withColumns(
        {"merge_action": lit(KEPT), **null_columns}
    )


def _prepare_merge_candidates(restated_df: DataFrame) -> DataFrame:
    return get_latest_revisions(cast_money_to_double(restated_df.drop("campaign_name")))


def _select_upserts(target_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidates that are new or supersede the target rows, with their `merge_action`.

    Each grain key in the target has either raw rows or a single revision, so a per-column max
    gives its current version.
    """
    prefiltered_df = Sieve.of(candidates_df, GRAIN).caught(target_df)
    current_versions_df = prefiltered_df.groupBy(*GRAIN).agg(
        *[F.max(name).alias(f"held_{name}") for name in VERSION_ORDER],
        bool_or(col("merge_action") != INSERTED).alias("had_raw_rows"),
    )
    current_version = struct(
        *[col(f"held_{name}").alias(name) for name in VERSION_ORDER]
    )
    merge_action = when(col("had_raw_rows"), UPDATED).otherwise(INSERTED)
    return (
        candidates_df.join(current_versions_df, list(GRAIN), "left")
        .filter(isnull("held_revision_id") | (struct(*VERSION_ORDER) > current_version))
        .select(*candidates_df.columns, merge_action.alias("merge_action"))
    )
