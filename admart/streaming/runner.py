"""Read the input tables as streams and run streaming writers."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from admart.feeds import FEEDS, REVISION_COLUMNS, Feed
from admart.operators.conform import ad_rows
from admart.sources.deliveries import has_deliveries_table, with_platforms
from admart.sources.files import HadoopFileSystem
from admart.sources.tables import DELIVERIES_TABLE, DELIVERY_SCHEMA, table_path
from admart.sources.warehouse import Warehouse

LIVE_LAYER, ARRIVALS_LAYER = "live", "arrivals"

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class StreamSources:
    """Reads the tables in a source directory as streams that pick up newly added files."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self._spark, self._source_dir = spark, source_dir
        # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
        self._options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}

    def raw_feeds(self) -> dict[Feed, DataFrame]:
        """Stream each feed's raw table with its declared schema."""
        return {feed: self._table(feed.raw_table, feed.schema) for feed in FEEDS}

    def ad_rows(self) -> DataFrame:
        """Stream all raw rows in the unified schema."""
        return ad_rows(self.raw_feeds())

    def restated_rows(self) -> DataFrame:
        """Stream all restated rows in the unified schema, plus `revision_id` and `received_at`."""
        tables = {
            feed: self._table(feed.restated_table, feed.restated_schema)
            for feed in FEEDS
        }
        return ad_rows(tables, extra=tuple(REVISION_COLUMNS))

    def deliveries(self) -> DataFrame:
        """Stream the deliveries table or, if it is missing, a recursive listing of source files."""
        if has_deliveries_table(self._spark, self._source_dir):
            return self._table(DELIVERIES_TABLE, DELIVERY_SCHEMA)
        landing_dir = str(self._source_dir)
        reader = self._reader().option("recursiveFileLookup", True)
        return with_platforms(
            reader.load(landing_dir, "binaryFile", _FILE_SCHEMA).drop("content"),
            landing_dir,
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        path = table_path(self._source_dir, name)
        if HadoopFileSystem(self._spark).is_file(path):
            # A file stream source accepts a directory or a glob, but not a path to a single file.
            path = table_path(self._source_dir, f"{{{name}}}")
        return self._reader().schema(schema).parquet(path)

    def _reader(self) -> DataStreamReader:
        return self._spark.readStream.options(**self._options)


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create a writer that stores its checkpoint in the same warehouse as its output tables."""
    checkpoint_path = f"{warehouse.folder('checkpoints')}/{name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path)


def create_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a checkpointed `foreachBatch` writer. A batch may be replayed after a failure."""
    return create_checkpointed_writer(stream_df, warehouse, name).foreachBatch(
        process_batch
    )


def run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Process all data that has arrived since the writers last ran, then stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
