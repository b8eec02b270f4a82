"""Streams that store each arriving row, or file, once.

A repeat can come any time later, so what has been seen cannot expire. It is looked up in the stored
table by fingerprint, after the batch's own copies have been combined within each task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from admart.feeds import FEEDS, UNIFIED_COLUMNS, Feed, to_schema_ddl
from admart.functions.keys import fingerprint
from admart.operators.conform import RawFeeds, ad_rows
from admart.runtime import in_parallel
from admart.sources.csv_records import (
    file_verdicts,
    parse_records,
    raw_rows,
    records_of_sound_files,
)
from admart.sources.dated_tables import BATCH, BatchLog
from admart.sources.deliveries import as_deliveries
from admart.sources.warehouse import Warehouse
from admart.streaming.runner import LIVE_LAYER, create_foreach_batch_writer

REPEATED = "repeated"


class DistinctRows:
    """Each distinct raw row, once and in the unified columns, in `live/distinct_rows`."""

    NAME = "distinct_rows"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        schema = to_schema_ddl(
            {**UNIFIED_COLUMNS, "fingerprint": "struct<high: bigint, low: bigint>"}
        )
        self._rows = BatchLog(warehouse, LIVE_LAYER, self.NAME, schema)

    def writers(self, raw: RawFeeds) -> list[DataStreamWriter]:
        """Feed the table from a stream of each raw feed."""
        # The fingerprint covers all raw columns, also those that are not stored.
        marked = {
            it: raw[it].withColumn("fingerprint", fingerprint(*it.columns))
            for it in raw
        }
        rows = ad_rows(marked, extra=["fingerprint"])
        return [
            create_foreach_batch_writer(rows, self._warehouse, self.NAME, self.apply)
        ]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch that were not stored before."""
        self._rows.append_unseen(rows, ["fingerprint"], batch_id)

    def read(self) -> DataFrame:
        """All distinct rows so far."""
        return self._rows.read().drop("fingerprint")


class ReportFiles:
    """The raw tables of the `live` layer, filled from CSV reports, and a ledger of those reports.

    A delivery is a repeat if an earlier one had the same platform, name and content. Each
    micro-batch owns one partition of every table, which a replay replaces.
    """

    NAME = "file_ledger"
    SCHEMA = """
        file_id bigint, platform string, file_name string, delivered_at timestamp_ntz,
        digest string, status string, record_count bigint, first_bad_line bigint, batch_id bigint
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        """Feed the tables from a stream of delivered files."""
        return [
            create_foreach_batch_writer(
                deliveries, self._warehouse, self.NAME, self.apply
            )
        ]

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Load the new, sound files of one micro-batch, and enter all its files in the ledger."""
        warehouse = self._warehouse
        deliveries = as_deliveries(arrivals)
        with warehouse.scratch() as keep:
            arrived = keep(
                deliveries.files.join(deliveries.digests(), "file_id", "left")
            )
            fresh = keep(self._first_deliveries(arrived, batch_id))
            records = keep(
                parse_records(deliveries.only(fresh)), partition_by=["platform"]
            )
            verdicts = keep(
                file_verdicts(arrived.join(fresh, "file_id", "left_semi"), records)
            )

            sound = records_of_sound_files(records, verdicts)
            tables = {feed.raw_table: raw_rows(feed, sound) for feed in FEEDS}
            tables[self.NAME] = _build_ledger_entries(arrived, verdicts)

            def append(name: str) -> None:
                rows = tables[name].withColumn(BATCH, lit(batch_id))
                warehouse.replace_partitions(LIVE_LAYER, name, rows, [BATCH])

            in_parallel(warehouse.spark, append, tables)

    def read(self) -> dict[Feed, DataFrame]:
        """The raw table of each feed."""
        return {
            feed: self._warehouse.read(LIVE_LAYER, feed.raw_table, feed.schema)
            for feed in FEEDS
        }

    def ledger(self) -> DataFrame:
        """Every delivery so far, as loaded, aborted, repeated or unknown_platform."""
        return self._warehouse.read(LIVE_LAYER, self.NAME, self.SCHEMA)

    def _first_deliveries(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        identity = ["platform", "file_name", "digest"]
        first = min_by("file_id", struct("delivered_at", "file_id")).alias("file_id")
        firsts = arrived.filter(isnull("refusal")).groupBy(*identity).agg(first)
        is_original = (col(BATCH) < batch_id) & (col("status") != REPEATED)
        return firsts.join(self.ledger().filter(is_original), identity, "left_anti")


def _build_ledger_entries(arrived: DataFrame, verdicts: DataFrame) -> DataFrame:
    entries = arrived.join(verdicts.drop("platform", "file_name"), "file_id", "left")
    status = coalesce("status", "refusal", lit(REPEATED))
    return entries.withColumn("status", status).drop("refusal")
