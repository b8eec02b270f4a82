"""Helpers for comparing Spark results with DuckDB and inspecting Spark query plans."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from admart.crosscheck import build_job_sql, prepend_shared_relations


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan, or its final executed plan if it has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `source_dir`."""
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        file_pattern = (
            f"{table_path}/**/*.parquet" if table_path.is_dir() else str(table_path)
        )
        connection.read_parquet(file_pattern).create_view(table_path.stem)
    return connection


def run_sql(source_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run SQL that may use the shared relations, such as `ad_rows`."""
    return connect(source_dir).sql(prepend_shared_relations(query))


def assert_matches_sql(result_df: DataFrame, job, source_dir: str) -> None:
    """Assert that a job's result matches its reference SQL run in DuckDB on the same tables."""
    expected = connect(source_dir).sql(build_job_sql(job)).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_column, expected_column in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_column.equals(expected_column):
            pairs = zip(actual_column.to_pylist(), expected_column.to_pylist())
            mismatch_index = next(
                index for index, (left, right) in enumerate(pairs) if left != right
            )
            rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: got {rows[0]}, expected {rows[1]}")


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding error."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float32_columns = [
        pc.cast(column, pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + float32_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
