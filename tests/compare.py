"""Helpers for running DuckDB SQL on a lab dataset and comparing results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltloom.sources.schemas import SCHEMAS
from voltloom.statements import build_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement on the tables in `data_dir`."""
    return run_sql(build_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and values, with a float tolerance for summation order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_modified_times(root: Path, pattern: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file matching the glob pattern."""
    return {path: path.stat().st_mtime_ns for path in root.glob(pattern)}


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
