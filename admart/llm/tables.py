"""Readers for the corpus tables: `documents`, `labels`, `embeddings` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from admart.sources.tables import table_path

FOLDS = 5


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory with all its columns."""
    return spark.read.parquet(table_path(source_dir, name))


def held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, source_dir, "labels").filter(~held_out())
