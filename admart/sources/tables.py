"""Readers for the input tables.

A source directory stores each table as `<name>.parquet`, either a single file or a directory.
Schemas are explicit, so opening a table triggers no Spark job and a type mismatch is an error.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from admart.feeds import FEEDS, REVISION_COLUMNS, Feed
from admart.operators.conform import ad_rows
from admart.operators.frames import union_all
from admart.sources.files import HadoopFileSystem

DELIVERIES_TABLE = "ad_report_files"
DELIVERY_SCHEMA = "file_id bigint, platform string, file_name string, delivered_at timestamp_ntz, content string"
LISTED_FILE_SCHEMA = (
    "table string, path string, length bigint, modificationTime timestamp"
)
MARKET_SCHEMAS = {
    "ad_group_markets": "market_id bigint, platform string, ad_group_id string",
    "market_conversions": "tally_id bigint, market_id bigint, date date, conversions bigint",
}


def table_path(directory: str, name: str) -> str:
    """Return the path of a table within a directory."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_raw_feeds(
    spark: SparkSession, source_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read each feed's raw table with its declared schema."""
    return {
        feed: spark.read.schema(feed.schema).parquet(
            table_path(source_dir, feed.raw_table)
        )
        for feed in feeds
    }


def read_with_stored_schema(
    spark: SparkSession, source_dir: str, feed: Feed
) -> DataFrame:
    """Read a raw table with its stored schema, such as inferred types or all strings."""
    return spark.read.parquet(table_path(source_dir, feed.raw_table))


def read_ad_rows(
    spark: SparkSession, source_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Read all raw feed rows in the unified schema, with exact monetary values."""
    return ad_rows(read_raw_feeds(spark, source_dir, feeds))


def read_restated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all restated rows as delivered: unified columns plus `revision_id` and `received_at`."""
    restated_dfs = {
        feed: spark.read.schema(feed.restated_schema).parquet(
            table_path(source_dir, feed.restated_table)
        )
        for feed in FEEDS
    }
    return ad_rows(restated_dfs, extra=tuple(REVISION_COLUMNS))


def read_market_tables(spark: SparkSession, source_dir: str) -> list[DataFrame] | None:
    """Read ad group markets and daily market conversions, or return None if neither exists."""
    schemas = {
        table_path(source_dir, name): schema for name, schema in MARKET_SCHEMAS.items()
    }
    if not any(map(HadoopFileSystem(spark).exists, schemas)):
        return None
    return [spark.read.schema(schema).parquet(path) for path, schema in schemas.items()]


def list_files(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> DataFrame:
    """List the tables' current files with sizes and modification times, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return union_all(
        reader.load(table_path(source_dir, table)).select(
            lit(table).alias("table"), "path", "length", "modificationTime"
        )
        for table in tables
    )


def fingerprint_raw_feeds(spark: SparkSession, source_dir: str) -> str:
    """Return a fingerprint that changes when a raw feed file is added, removed or rewritten."""
    listing = list_files(spark, source_dir, [feed.raw_table for feed in FEEDS])
    file_count, digest = listing.agg(
        count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{file_count}-{digest}"
