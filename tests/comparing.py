"""Helpers for comparing Spark results with expected results from DuckDB or Python."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(actual[name], expected[name], name, tolerance)


def assert_rows(
    actual: DataFrame, expected: list[tuple], tolerance: float = 1e-8
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    table = actual.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(records, table.schema), tolerance)


def assert_is_quantile(
    value: float, values: np.ndarray, probability: float, relative_error: float
) -> None:
    """Assert that ``value`` approximates the quantile, with a rank error within ``relative_error``."""
    assert values.min() <= value <= values.max()
    assert (values < value).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= value).sum() >= (probability - relative_error) * len(values) - 1


def _assert_same_column(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        pc.is_null(actual), pc.is_null(expected), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(
            expected
        ), f"lengths of {name}"
        _assert_same_column(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
        return
    assert actual.type == expected.type, name
    actual = actual.drop_null().to_numpy()
    expected = expected.drop_null().to_numpy()
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)
