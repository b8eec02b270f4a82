"""Table storage for jobs: plain Parquet directories, grouped by layer."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from admart.runtime import make_unique_path, create_local_dataframe
from admart.sources.files import HadoopFileSystem
from admart.sources.tables import table_path

logger = logging.getLogger(__name__)

WORK_FOLDER = "work"

# Hex keys make up much of the fact table; Zstandard halves them, while Snappy has no effect. IDs
# and names repeat daily, so they only compress when a page spans several days of a feed.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 200_000,
    "parquet.page.size": 4 * 2**20,
}


def overwrite(
    path: str, rows: DataFrame, partition_by: Sequence[str] = (), scope: str = "static"
) -> None:
    """Overwrite a Parquet directory, or only the partitions in `rows` if `scope` is "dynamic"."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.options(**PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier for a database, table or view."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class Warehouse:
    """A directory of tables laid out as `<root>/<layer>/<table>.parquet`.

    A layer has the same layout as a source directory, so one job's output can be another's input.
    The root defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else make_unique_path(spark, "warehouse")
        )
        self.files = HadoopFileSystem(spark)
        if not root:
            logger.info("No warehouse folder was given, so tables go to %s", self.root)

    def folder(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def path(self, layer: str, name: str) -> str:
        return table_path(self.folder(layer), name)

    def exists(self, layer: str, name: str) -> bool:
        return self.files.exists(self.path(layer, name))

    def read(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist and a schema is given, return an empty DataFrame."""
        path = self.path(layer, name)
        if schema is None:
            return self.spark.read.parquet(path)
        if not self.exists(layer, name):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write(
        self, layer: str, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table, overwriting any existing data."""
        overwrite(self.path(layer, name), rows, partition_by)

    def replace(
        self, layer: str, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `write`, but also read back and return the stored table."""
        self.write(layer, name, rows, partition_by)
        stored_df = self.read(layer, name, rows.schema)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def replace_partitions(
        self, layer: str, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving all others untouched."""
        overwrite(self.path(layer, name), rows, partition_by, scope="dynamic")

    def register(self, layer: str, names: Iterable[str], database: str) -> None:
        """Register stored tables in a catalog database so other sessions can query them.

        The tables are external, so replacing or dropping a catalog entry never affects the data.
        """
        for name in names:
            table = self._vacated(database, name)
            self.spark.catalog.createTable(
                table, self._location(self.path(layer, name)), "parquet"
            )
            if any(
                "=" in child for child in self.files.children(self.path(layer, name))
            ):
                self.spark.catalog.recoverPartitions(table)

    def register_view(self, name: str, query: str, database: str) -> None:
        """Register a query as a view in a catalog database so other sessions can read it."""
        self.spark.sql(f"CREATE VIEW {self._vacated(database, name)} AS {query}")

    def _vacated(self, database: str, name: str) -> str:
        """Create the database if needed, drop `name` if it exists and return its qualified name."""
        catalog = self.spark.catalog
        qualified_name = quote_identifier(database, name)
        db_location = self._location(self.folder(f"{database}.db"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {{at}}",
            at=db_location,
        )
        if catalog.tableExists(qualified_name):
            table_type = catalog.getTable(qualified_name).tableType
            if table_type == "MANAGED":
                raise ValueError(
                    f"{qualified_name} is a managed table; replacing it would delete its data."
                )
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
            )
        return qualified_name

    def _location(self, path: str) -> str:
        """Fully qualify a path, since the catalog resolves relative paths in its own directory."""
        return unquote(self.files.uri(path))

    @contextmanager
    def scratch(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function that materializes intermediate results until the context exits."""
        with self.files.work_folder(self.folder(WORK_FOLDER)) as temp_dir:

            def materialize_temp(
                rows: DataFrame, partition_by: Sequence[str] = ()
            ) -> DataFrame:
                path = f"{temp_dir}/{uuid.uuid4().hex}"
                overwrite(path, rows, partition_by)
                return self.spark.read.schema(rows.schema).parquet(path)

            yield materialize_temp

    def read_note(self, name: str) -> dict | None:
        """Read a job's latest progress state, or return None if none has been saved."""
        return self._latest_entry(name)["note"]

    def write_note(self, name: str, state: dict) -> None:
        """Save a job's progress atomically: a failure leaves either the old or the new state.

        Not every file system can replace a file atomically, so writes alternate between two files
        and never overwrite the latest version.
        """
        version = self._latest_entry(name)["number"] + 1
        self.files.write_json(
            self._note_path(name, version), {"number": version, "note": state}
        )

    def _latest_entry(self, name: str) -> dict:
        entries = filter(
            None, (self.files.read_json(self._note_path(name, slot)) for slot in (0, 1))
        )
        return max(
            entries, key=itemgetter("number"), default={"number": -1, "note": None}
        )

    def _note_path(self, name: str, version: int) -> str:
        return f"{self.folder('notes')}/{name}.{version % 2}.json"
