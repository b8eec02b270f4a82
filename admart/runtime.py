"""Spark runtime helpers for shared storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 32

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    The path comes from `spark.checkpoint.dir`. Only a local session may leave it unconfigured, in
    which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="admart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action concurrently for a few items, so none waits on another's straggler tasks.

    All actions finish before the first error is raised. Threads inherit job groups and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reads need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
