"""Track the latest revision of every restated ad-group day, handling out-of-order arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from admart.feeds import GRAIN, REVISION_COLUMNS, UNIFIED_COLUMNS, to_schema_ddl
from admart.functions.arithmetic import sums
from admart.functions.metrics import CORE_MEASURES
from admart.restatements.revisions import (
    VERSION_ORDER,
    has_grain,
    latest_revision_struct,
)
from admart.sources.dated_tables import BatchLog, UpdatableTable
from admart.sources.warehouse import Warehouse
from admart.streaming.runner import (
    ARRIVALS_LAYER,
    LIVE_LAYER,
    create_foreach_batch_writer,
)

_COLUMNS = {
    **{name: UNIFIED_COLUMNS[name] for name in GRAIN + CORE_MEASURES},
    **REVISION_COLUMNS,
}


class LatestRevisions:
    """Maintains the latest revision and revision count per grain key in `live/latest_revisions`."""

    NAME = "latest_revisions"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._seen = BatchLog(
            warehouse, ARRIVALS_LAYER, "revisions", to_schema_ddl(_COLUMNS)
        )
        schema = to_schema_ddl({**_COLUMNS, "revision_count": "bigint"})
        self._current = UpdatableTable(warehouse, LIVE_LAYER, self.NAME, schema)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the writers that update the table from a stream of unified restated rows."""
        valid_df = stream_df.filter(has_grain()).select(*_COLUMNS)
        return [
            create_foreach_batch_writer(
                valid_df, self._warehouse, self.NAME, self.apply
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch by grain key, ignoring previously delivered revisions."""
        if self._current.recover() == batch_id:
            return
        new_revisions_df, months = self._seen.append_unseen(
            batch_df, ["platform", "revision_id"], batch_id
        )
        if not months:
            return
        stored_df = self._current.read(months)
        affected_keys_df = new_revisions_df.select(*GRAIN).distinct()
        merged_df = (
            stored_df.join(affected_keys_df, list(GRAIN), "left_semi")
            .unionByName(new_revisions_df.withColumn("revision_count", lit(1)))
            .groupBy(*GRAIN)
            .agg(
                latest_revision_struct(VERSION_ORDER + CORE_MEASURES).alias("latest"),
                *sums("revision_count")
            )
            .select(*GRAIN, "latest.*", "revision_count")
        )
        unchanged_df = stored_df.join(affected_keys_df, list(GRAIN), "left_anti")
        self._current.rewrite(months, unchanged_df.unionByName(merged_df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest revision for each restated grain key."""
        return self._current.read()
