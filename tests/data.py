"""Builders for small test inputs. Rows are dictionaries keyed by the unified column names."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from admart.feeds import FEEDS, MONEY, REVISION_COLUMNS, UNIFIED_COLUMNS, to_schema_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 4),
}
DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "platform": "string",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "content": "string",
}
FEEDS_BY_PLATFORM = {feed.platform: feed for feed in FEEDS}

MONDAY = date(2024, 3, 4)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 4 March 2024."""
    return MONDAY + timedelta(days=offset)


def make_ad_row(
    platform="google", on=MONDAY, campaign="c1", group="g1", name="Spring", **overrides
) -> dict:
    """Build a report row whose defaults pass every validation check."""
    return {
        "platform": platform,
        "ad_date": date.fromisoformat(on) if isinstance(on, str) else on,
        "campaign_id": campaign,
        "campaign_name": name,
        "ad_group_id": group,
        "ad_group_name": "Group",
        "impressions": 1000,
        "clicks": 100,
        "spend": 50,
        "conversions": 10,
        **overrides,
    }


def make_revision(revision_id: int, received_at: str, **row) -> dict:
    """Build a restated report row."""
    received_ts = datetime.fromisoformat(received_at)
    return {
        "revision_id": revision_id,
        "received_at": received_ts,
        **make_ad_row(**row),
    }


def make_delivery(
    file_id: int, content: str, platform="google", name=None, at="2024-03-05"
) -> dict:
    """Build the record for a delivered report file."""
    values = (
        file_id,
        platform,
        name or f"{file_id}.csv",
        datetime.fromisoformat(at),
        content,
    )
    return dict(zip(DELIVERY_COLUMNS, values))


def make_csv_header(platform: str = "google") -> str:
    """Build the CSV header line for a platform's report."""
    return ",".join(FEEDS_BY_PLATFORM[platform].columns)


def make_csv_line(platform: str = "google", **fields) -> str:
    """Build a CSV report line. Fields are written as given, without any quoting."""
    row = {**make_ad_row(platform), **fields}
    return ",".join(
        str(row.get(name, "")) for name in FEEDS_BY_PLATFORM[platform].raw_names
    )


def report(*lines: str, platform: str = "google") -> str:
    """Build the contents of a CSV report file, including the header."""
    return "\n".join([make_csv_header(platform), *lines, ""])


def _table(rows: Iterable[dict], columns: Mapping[str, str]) -> pa.Table:
    rows = list(rows)

    def get_column_values(name: str, dtype: str) -> list:
        raw_values = [row.get(name) for row in rows]
        return [
            Decimal(str(value)) if dtype == MONEY and value is not None else value
            for value in raw_values
        ]

    return pa.table(
        {
            name: pa.array(get_column_values(name, dtype), ARROW_TYPES[dtype])
            for name, dtype in columns.items()
        }
    )


def make_ad_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of report rows with the unified schema."""
    return spark.createDataFrame(
        _table(rows, UNIFIED_COLUMNS), to_schema_ddl(UNIFIED_COLUMNS)
    )


def make_restated_df(spark: SparkSession, revisions: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of restated rows with the unified and revision columns."""
    columns = {**UNIFIED_COLUMNS, **REVISION_COLUMNS}
    return spark.createDataFrame(_table(revisions, columns), to_schema_ddl(columns))


def write_source(folder: Path, rows=(), revisions=(), deliveries=()) -> str:
    """Create any missing source tables and append a Parquet file to each table with new rows."""
    tables = {"ad_report_files": _table(deliveries, DELIVERY_COLUMNS)}
    for feed in FEEDS:
        columns = {
            unified: feed.columns[raw] for unified, raw in feed.raw_names.items()
        }
        table_specs = (
            (feed.raw_table, rows, {}),
            (feed.restated_table, revisions, REVISION_COLUMNS),
        )
        for name, input_rows, leading_columns in table_specs:
            feed_rows = (row for row in input_rows if row["platform"] == feed.platform)
            tables[name] = _table(feed_rows, leading_columns | columns).rename_columns(
                [*leading_columns, *feed.columns]
            )
    for name, table in tables.items():
        table_path = folder / f"{name}.parquet"
        if table.num_rows or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, table_path / f"part-{uuid.uuid4().hex}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under a folder. Spark generates new file names on every write."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }
