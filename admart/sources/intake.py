"""Track which raw and restated feed files have been ingested into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from admart.feeds import FEEDS, REVISION_COLUMNS
from admart.operators.conform import ad_rows
from admart.runtime import materialize
from admart.sources.tables import LISTED_FILE_SCHEMA, list_files
from admart.sources.warehouse import Warehouse

INTAKE_LAYER = "intake"


class FileChangeTracker:
    """Compares the files in a source directory with those already ingested into a table.

    Create the tracker before reading the feeds, and call `commit` once the table is up to date.
    Files that arrive in between, and all files from an interrupted run, count as new next run.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, source_dir: str, layout: str = ""
    ):
        self._warehouse = warehouse
        self._name = f"{name}_files"
        self._layout = layout
        tables = [
            table for feed in FEEDS for table in (feed.raw_table, feed.restated_table)
        ]
        self._listing = list_files(warehouse.spark, source_dir, tables)
        self._note = warehouse.read_note(self._name) or {}
        self._arrivals = (
            self._find_arrivals() if self._note.get("layout") == layout else None
        )

    @property
    def needs_full_load(self) -> bool:
        """True on the first run, on a layout change, or if an ingested file changed or is gone."""
        return self._arrivals is None

    def start_over(self) -> None:
        """Reset the tracking state so that an interrupted full load is retried."""
        self._warehouse.write_note(self._name, {})

    def new_rows(self) -> DataFrame:
        """Read the raw files that have not been ingested yet, in the unified schema."""
        return ad_rows(
            {feed: self._read_new(feed.raw_table, feed.schema) for feed in FEEDS}
        )

    def new_revisions(self) -> DataFrame:
        """Read the restated files that have not been ingested yet, in the unified schema."""
        restated_dfs = {
            feed: self._read_new(feed.restated_table, feed.restated_schema)
            for feed in FEEDS
        }
        return ad_rows(restated_dfs, extra=tuple(REVISION_COLUMNS))

    def commit(self) -> None:
        """Mark the files as ingested. Two manifests alternate, so the active one stays intact."""
        next_slot = 1 - self._note.get("turn", 1)
        self._warehouse.write(INTAKE_LAYER, f"{self._name}_{next_slot}", self._listing)
        self._warehouse.write_note(
            self._name, {"layout": self._layout, "turn": next_slot}
        )

    def _find_arrivals(self) -> DataFrame | None:
        manifest_name = f"{self._name}_{self._note['turn']}"
        ingested_files = self._warehouse.read(
            INTAKE_LAYER, manifest_name, LISTED_FILE_SCHEMA
        )
        if not ingested_files.subtract(self._listing).isEmpty():
            return None
        return materialize(self._listing.subtract(ingested_files))

    def _read_new(self, table: str, schema: str) -> DataFrame:
        new_files = self._arrivals.filter(col("table") == table).collect()
        paths = [self._warehouse.files.as_pattern(file.path) for file in new_files]
        return self._warehouse.spark.read.schema(schema).parquet(*paths)
