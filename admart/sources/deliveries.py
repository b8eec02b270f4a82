"""Read delivered CSV reports as file metadata and numbered lines.

Reports arrive either as rows in a table or as individual files of any size in an inbox directory.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    first,
    floor,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from admart.feeds import PLATFORMS
from admart.runtime import materialize, create_local_dataframe
from admart.sources.csv_dialect import LINE_END, extract_header_line
from admart.sources.files import LISTING_SCHEMA, HadoopFileSystem
from admart.sources.tables import DELIVERIES_TABLE, DELIVERY_SCHEMA, table_path

# Reasons to reject a file unread. Spark cannot read files whose names start with "_" or ".".
UNKNOWN_PLATFORM = "unknown_platform"
NOT_CSV = "not_csv"
HIDDEN = "hidden"

LINES_PER_BLOCK = 4096

_METADATA_COLUMNS = ("file_id", "platform", "file_name", "delivered_at")

HeaderReader = Callable[[Column], Column]


def is_known_platform() -> Column:
    """Check whether a delivery's `platform` exactly matches a known feed's platform."""
    return col("platform").isin(*PLATFORMS)


@dataclass(frozen=True, eq=False)
class Deliveries(ABC):
    """A set of reports. Rejected files (non-null `refusal`) have no headers, records or digests."""

    entries: DataFrame

    @property
    def files(self) -> DataFrame:
        """Every file's `file_id`, `platform`, `file_name`, `delivered_at` and `refusal`."""
        return self.entries.select(*_METADATA_COLUMNS, "refusal")

    def only(self, selected_files: DataFrame) -> "Deliveries":
        """Filter to the reports whose `file_id` appears in `selected_files`."""
        return type(self)(
            self.entries.join(selected_files.select("file_id"), "file_id", "left_semi")
        )

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return each file's `file_id`, `platform` and `header` line (empty for an empty file)."""

    @abstractmethod
    def records(self, parse_header: HeaderReader = lambda line: line) -> DataFrame:
        """Return each non-empty data `line` with its `line_no` and its file's `header`.

        Parsing a line costs several times more than shuffling it, and file sizes can be heavily
        skewed, so lines are repartitioned in blocks before parsing.
        """

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return each file's `file_id` and content `digest`."""

    @property
    def _accepted(self) -> DataFrame:
        return self.entries.filter(isnull("refusal"))


class TableDeliveries(Deliveries):
    """Reports stored in a table's `content` column, one per row."""

    @classmethod
    def of(cls, df: DataFrame) -> Deliveries:
        return cls(
            df.withColumn("refusal", when(~is_known_platform(), UNKNOWN_PLATFORM))
        )

    def headers(self) -> DataFrame:
        return self._accepted.select(
            "file_id", "platform", extract_header_line("content").alias("header")
        )

    def records(self, parse_header: HeaderReader = lambda line: line) -> DataFrame:
        lines = self._accepted.withColumn(
            "header", parse_header(extract_header_line("content"))
        ).select(
            "file_id",
            "platform",
            "header",
            posexplode(split("content", LINE_END)).alias("offset", "line"),
        )
        return (
            lines.filter((col("offset") > 0) & (col("line") != ""))
            .withColumn("line_no", col("offset").cast("bigint") + 1)
            .drop("offset")
            .repartition("file_id", floor(col("line_no") / LINES_PER_BLOCK))
        )

    def digests(self) -> DataFrame:
        return self._accepted.select("file_id", sha2("content", 256).alias("digest"))


class _FileLocation(NamedTuple):
    """A file's glob pattern and reader options, and the `uri` Spark reports for its lines."""

    file_id: int
    platform: str
    uri: str
    pattern: str
    options: dict[str, str]


class FileDeliveries(Deliveries):
    """Reports stored as `*.csv` or `*.csv.gz` files (case-insensitive).

    The platform comes from the parent directory name, or from the file name prefix for files in
    the inbox root. Uncompressed files are read in parallel splits and gzipped files are streamed
    by a single task; neither is loaded into memory whole. Line numbers are derived from per-block
    line counts.
    """

    @classmethod
    def of(cls, listing: DataFrame) -> Deliveries:
        """Build deliveries from a file listing returned by `with_platforms`."""
        rejection_reason = (
            when(col("file_name").rlike("^[_.]"), HIDDEN)
            .when(~col("file_name").rlike(r"(?i)\.csv(\.gz)?\z"), NOT_CSV)
            .when(~is_known_platform(), UNKNOWN_PLATFORM)
        )
        metadata_df = listing.select(
            xxhash64("path", "modificationTime").alias("file_id"),
            "platform",
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
            "path",
        )
        return cls(metadata_df.withColumn("refusal", rejection_reason))

    def headers(self) -> DataFrame:
        file_headers = self._blocks.filter(col("first_line_no") == 1).select(
            "file_id", "header"
        )
        files = self._accepted.select("file_id", "platform")
        return files.join(file_headers, "file_id", "left").fillna({"header": ""})

    def records(self, parse_header: HeaderReader = lambda line: line) -> DataFrame:
        blocks = self._blocks.withColumn("header", parse_header(col("header")))
        line_no = col("first_line_no") + col("position") - col("first_position")
        return (
            self._lines.select("file", "block", "position", "line")
            .repartition("file", "block")
            .join(blocks.hint("shuffle_hash"), ["file", "block"])
            .select("file_id", "platform", "header", "line", line_no.alias("line_no"))
            .filter((col("line_no") > 1) & (col("line") != ""))
        )

    def digests(self) -> DataFrame:
        headers = self.headers().selectExpr(
            "file_id", "1L AS line_no", "header AS line"
        )
        lines = self.records().select(*headers.columns).union(headers)
        digest_parts = [
            F.hex(bit_xor(xxhash64(lit(salt), "line_no", "line"))) for salt in (1, 2)
        ]
        return lines.groupBy("file_id").agg(
            concat_ws("-", *digest_parts).alias("digest")
        )

    @cached_property
    def _locations(self) -> list[_FileLocation]:
        """File locations. Hadoop only detects lowercase ".gz", so other cases get a ViewFs link."""
        fs = HadoopFileSystem(self.entries.sparkSession)
        mount = uuid.uuid4().hex
        locations = []
        for file_id, platform, path in self._accepted[
            "file_id", "platform", "path"
        ].collect():
            pattern = fs.as_pattern(path)
            uri = fs.uri(path)
            options = {}
            if path.lower().endswith(".gz") and not path.endswith(".gz"):
                options = {f"fs.viewfs.mounttable.{mount}.link./{file_id}.gz": uri}
                pattern = uri = f"viewfs://{mount}/{file_id}.gz"
            locations.append(_FileLocation(file_id, platform, uri, pattern, options))
        return locations

    @cached_property
    def _lines(self) -> DataFrame:
        """All raw lines. `position` keeps increasing across the splits read by a task."""
        reader = self.entries.sparkSession.read
        for location in self._locations:
            reader = reader.options(**location.options)
        lines = reader.text(
            [loc.pattern for loc in self._locations], lineSep="\n"
        ).select(
            _file_key(col("_metadata.file_path")),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
            ),
        )
        block_number = expr(f"position div {LINES_PER_BLOCK}").alias("number")
        return materialize(lines).withColumn("block", struct("split", block_number))

    @cached_property
    def _blocks(self) -> DataFrame:
        """Metadata for each block of lines: source file, file header and first line number."""
        file_lookup = create_local_dataframe(
            self.entries.sparkSession,
            [location[:3] for location in self._locations],
            "file_id bigint, platform string, uri string",
        ).select("file_id", "platform", _file_key(col("uri")))
        cumulative_window = Window.partitionBy("file").orderBy("block")
        block_stats = self._lines.groupBy("file", "block").agg(
            count("*").alias("lines"),
            F.min("position").alias("first_position"),
            min_by("line", "position").alias("opening"),
        )
        block_offsets = block_stats.select(
            "file",
            "block",
            "first_position",
            (F.sum("lines").over(cumulative_window) - col("lines") + 1).alias(
                "first_line_no"
            ),
            extract_header_line(first("opening").over(cumulative_window)).alias(
                "header"
            ),
        )
        unlisted_file_error = raise_error(
            "Lines were read from a file that is not in the listing."
        )
        joined_df = block_offsets.join(file_lookup, "file", "left")
        return materialize(
            joined_df.withColumn("file_id", coalesce("file_id", unlisted_file_error))
        )


def _file_key(uri: Column) -> Column:
    """Hash a URI into a join key, ignoring the scheme so "file:/a" and "file:///a" match."""
    return xxhash64(regexp_replace(uri, "^[^/]*/+", "")).alias("file")


def with_platforms(listing: DataFrame, inbox_dir: str) -> DataFrame:
    """Add a `platform` column derived from each `path` under the inbox directory."""
    inbox_depth = sum(
        map(bool, HadoopFileSystem(listing.sparkSession).uri(inbox_dir).split("/"))
    )
    segments = array_remove(split("path", "/"), "")
    name_prefix = regexp_extract(element_at(segments, -1), "^[A-Za-z]*", 0)
    is_top_level = size(segments) == inbox_depth + 1
    platform = when(is_top_level, name_prefix).otherwise(element_at(segments, -2))
    return listing.withColumn("platform", platform)


def has_deliveries_table(spark: SparkSession, source_dir: str) -> bool:
    """Check whether deliveries are stored in a table rather than as individual files."""
    return HadoopFileSystem(spark).exists(table_path(source_dir, DELIVERIES_TABLE))


def read_deliveries(spark: SparkSession, source_dir: str) -> Deliveries:
    """Read the `ad_report_files` table, falling back to all files under `source_dir`.

    Raises FileNotFoundError if the directory has neither that table nor any CSV files, so that a
    mistyped path cannot wipe the raw tables.
    """
    if has_deliveries_table(spark, source_dir):
        path = table_path(source_dir, DELIVERIES_TABLE)
        return TableDeliveries.of(spark.read.schema(DELIVERY_SCHEMA).parquet(path))
    listing = create_local_dataframe(
        spark, HadoopFileSystem(spark).walk(str(source_dir)), LISTING_SCHEMA
    )
    deliveries = FileDeliveries.of(with_platforms(listing, str(source_dir)))
    if deliveries.files.filter(
        isnull("refusal") | (col("refusal") == UNKNOWN_PLATFORM)
    ).isEmpty():
        raise FileNotFoundError(
            f"{source_dir} holds neither {DELIVERIES_TABLE} nor CSV files."
        )
    return deliveries


def as_deliveries(df: DataFrame) -> Deliveries:
    """Build deliveries from `ad_report_files` rows or a listing returned by `with_platforms`."""
    return (TableDeliveries if "content" in df.columns else FileDeliveries).of(df)


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the `file_id` of each file's latest delivery, breaking ties by highest ID."""
    latest_id = max_by("file_id", struct("delivered_at", "file_id")).alias("file_id")
    return files.groupBy("platform", "file_name").agg(latest_id).select("file_id")
