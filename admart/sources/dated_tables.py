"""Parquet tables that support incremental updates and recover from interrupted writes.

Both table types are partitioned by a `period` column, by default the first day of a row's month,
so an update reads and writes only the affected partitions. Each assumes a single writer.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from admart.functions.calendar import period_start
from admart.runtime import in_parallel, create_local_dataframe
from admart.sources.files import HadoopFileSystem
from admart.sources.warehouse import WORK_FOLDER, Warehouse, overwrite

PERIOD, BATCH = "period", "batch_id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Periods = Collection[date | None]


class AppendResult(NamedTuple):
    """The stored rows of an appended batch and the periods they were written to."""

    rows: DataFrame
    periods: list[date | None]


def _list_stored_periods(files: HadoopFileSystem, table_dir: str) -> list[date | None]:
    prefix = f"{PERIOD}="
    values = [
        name[len(prefix) :]
        for name in files.children(table_dir)
        if name.startswith(prefix)
    ]
    return [
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in values
    ]


def _partition_dir_name(period: date | None) -> str:
    return f"{PERIOD}={period or _NULL_PARTITION}"


class _DatePartitionedTable:
    """A warehouse table partitioned by the period of its `dated_by` column.

    Input rows must have the columns in `schema`. `complete` can add derived columns on write.
    `sorted_by` sorts the rows within each file to improve compression.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: str,
        dated_by: str = "ad_date",
        period: str = "month",
        complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        sorted_by: Sequence[str] = (),
    ):
        self._warehouse = warehouse
        self._layer = layer
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._complete = complete
        self._dated_by = dated_by
        self._period = period_start(dated_by, period).alias(PERIOD)
        self._order = [period_start(dated_by, period), *sorted_by] if sorted_by else []
        # Each task writes one file per period. Only short periods produce too many small files.
        self._always_gather = period in ("day", "week")
        self._stored_schema = self._as_stored(
            create_local_dataframe(warehouse.spark, [], schema)
        ).schema
        self.path = warehouse.path(layer, name)

    def periods(self) -> list[date | None]:
        """List the stored periods."""
        return _list_stored_periods(self._warehouse.files, self.path)

    def periods_of(self, rows: DataFrame) -> list[date | None]:
        """Collect the distinct periods in `rows`. The result size is bounded by the date range."""
        return [row[PERIOD] for row in rows.select(self._period).distinct().collect()]

    def within(self, periods: Periods) -> Column:
        """Build a filter for the given periods, with a lower date bound for predicate pushdown."""
        date_col = col(self._dated_by)
        start_dates = sorted(filter(None, periods))
        in_periods = self._period.isin(start_dates) & (
            date_col >= min(start_dates, default=date.max)
        )
        return in_periods | date_col.isNull() if None in periods else in_periods

    def _fitted(self, rows: DataFrame, gather: bool = False) -> DataFrame:
        """Cast rows to the schema. `gather` rebalances each period into a few even-sized tasks."""
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        ]
        rows = rows.selectExpr(*cast_exprs).select("*", self._period)
        return rows.hint("rebalance", PERIOD) if gather or self._always_gather else rows

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        # Sort before adding derived columns, so the writer need not sort wider rows by period.
        rows = rows.drop(PERIOD)
        sorted_df = rows.sortWithinPartitions(*self._order) if self._order else rows
        return self._complete(sorted_df).select("*", self._period)

    def _open(self, periods: Periods | None, *extra: StructField) -> DataFrame:
        """Read only the given periods' partition directories, to avoid listing other files."""
        spark = self._warehouse.spark
        schema = StructType([*self._stored_schema, *extra])
        selected_periods = [
            period for period in self.periods() if periods is None or period in periods
        ]
        if not selected_periods:
            return create_local_dataframe(spark, [], schema).drop(PERIOD)
        partition_dirs = [
            f"{self.path}/{_partition_dir_name(period)}" for period in selected_periods
        ]
        return spark.read.load(
            partition_dirs, "parquet", schema, basePath=self.path
        ).drop(PERIOD)


class BatchLog(_DatePartitionedTable):
    """An append-only table partitioned by period and streaming micro-batch ID.

    Appends are idempotent: a batch replayed after a failure overwrites its own partitions.
    """

    def append(self, rows: DataFrame, batch_id: int) -> AppendResult:
        """Append a batch to the table."""
        batch_df = self._as_stored(self._fitted(rows)).withColumn(BATCH, lit(batch_id))
        self._warehouse.replace_partitions(
            self._layer, self._name, batch_df, [PERIOD, BATCH]
        )
        periods = [
            period
            for period in self.periods()
            if self._warehouse.files.exists(
                f"{self.path}/{_partition_dir_name(period)}/{BATCH}={batch_id}"
            )
        ]
        return AppendResult(self._batches(periods, col(BATCH) == batch_id), periods)

    def append_unseen(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int
    ) -> AppendResult:
        """Like `append`, but deduplicate the rows and skip keys stored by earlier batches.

        Rows with the same key must be exact duplicates.
        """
        new_df = rows.distinct()
        if batch_id > 0:
            existing_df = self.read(self.periods_of(rows), before_batch=batch_id)
            new_df = new_df.join(existing_df, list(keys), "left_anti")
        return self.append(new_df, batch_id)

    def read(
        self, periods: Periods | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given periods or to earlier batches."""
        batch_filter = lit(True) if before_batch is None else col(BATCH) < before_batch
        return self._batches(periods, batch_filter)

    def _batches(self, periods: Periods | None, batch_filter: Column) -> DataFrame:
        return (
            self._open(periods, StructField(BATCH, LongType()))
            .filter(batch_filter)
            .drop(BATCH)
        )


class UpdatableTable(_DatePartitionedTable):
    """A table that is updated by rewriting whole period partitions.

    Spark overwrites a partition by deleting it and then moving the new files in, so a failure
    between those steps would lose data. Instead, new partitions are written once to a staging
    directory, which is recorded in the table's commit state. Only then are the old partitions
    truncated and the staged files moved in. The writer must call `recover` before every update to
    complete any interrupted commit.

    If most rewritten rows are read from the table, and so are already grouped by period, the
    writer can disable `gather_rewrites` and rebalance only the remaining rows with `gathered`.
    """

    def __init__(self, *args, gather_rewrites: bool = True, **kwargs):
        super().__init__(*args, **kwargs)
        self._gather_rewrites = gather_rewrites

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema and rebalance each period into a few even-sized tasks."""
        return self._fitted(rows, gather=True).drop(PERIOD)

    def periods(self) -> list[date | None]:
        """List the stored periods. The list is empty until the initial write completes."""
        return super().periods() if self._read_note() else []

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given periods."""
        return self._open(periods)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table."""
        overwrite(self.path, self._as_stored(self._fitted(rows)), [PERIOD])
        self._write_note(batch_id=batch_id)

    def rewrite(
        self, periods: Periods, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Truncate the given periods and write `rows`, which may be derived from this table.

        `rows` must hold the full new contents of every period it covers. Rows are rebalanced by
        default, so that repeated rewrites do not fragment the table into small files.
        """
        state = self._read_note()
        if state is None:
            self.replace(rows, batch_id)
            return
        if "staged" in state:
            raise RuntimeError(
                f"A rewrite of {self.path} was cut short; recover the table first."
            )

        fs = self._warehouse.files
        stale_periods = set(periods).intersection(self.periods())
        with fs.work_folder(self._warehouse.folder(WORK_FOLDER)) as staging_dir:
            overwrite(
                staging_dir,
                self._as_stored(self._fitted(rows, self._gather_rewrites)),
                [PERIOD],
            )
            affected_periods = stale_periods.union(
                _list_stored_periods(fs, staging_dir)
            )
            dirs_to_truncate = list(map(_partition_dir_name, affected_periods))
            self._write_note(
                batch_id=batch_id, staged=staging_dir, to_empty=dirs_to_truncate
            )
            self.recover()

    def recover(self) -> int | None:
        """Commit any pending rewrite and return the last committed batch ID.

        The micro-batch with that ID has already been applied, so replaying it must be a no-op.
        """
        state = self._read_note() or {"batch_id": None}
        if "staged" in state:
            spark = self._warehouse.spark
            fs = self._warehouse.files
            staging_dir = state["staged"]
            empty_df = create_local_dataframe(spark, [], self._stored_schema).drop(
                PERIOD
            )
            in_parallel(
                spark,
                lambda dir_name: overwrite(f"{self.path}/{dir_name}", empty_df),
                state["to_empty"],
            )
            self._write_note(
                batch_id=state["batch_id"], staged=staging_dir, to_empty=[]
            )
            for partition in map(
                _partition_dir_name, _list_stored_periods(fs, staging_dir)
            ):
                for name in fs.children(f"{staging_dir}/{partition}"):
                    fs.move(
                        f"{staging_dir}/{partition}/{name}",
                        f"{self.path}/{partition}/{name}",
                    )
            self._write_note(batch_id=state["batch_id"])
        return state["batch_id"]

    def _read_note(self) -> dict | None:
        return self._warehouse.read_note(f"{self._layer}.{self._name}")

    def _write_note(self, **note) -> None:
        self._warehouse.write_note(f"{self._layer}.{self._name}", note)
