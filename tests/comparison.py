"""Assertions that compare results with each other or with reference SQL, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seafret.jobs import build_sql_statement


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'Asia/Kathmandu'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir, query_name: str) -> None:
    """Assert that ``result`` has exactly the rows returned by the named SQL statement."""
    assert_same_rows(result, run_sql(data_dir, build_sql_statement(query_name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-9 for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            values = (
                array.to_numpy(zero_copy_only=False)
                for array in (actual_col, expected_col)
            )
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(row_index, 1).to_pylist()
                == expected.slice(row_index, 1).to_pylist()
            )


def _sort_rows(rows) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = {
        name: (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        name for name, column in columns.items() if not pa.types.is_nested(column.type)
    ]
    sort_keys.sort(key=lambda name: pa.types.is_floating(columns[name].type))
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
