"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.schemas import SOURCE_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding errors."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual.select(expected.column_names)), _sort_rows(
        expected
    )
    for name in expected.column_names:
        mismatch = np.flatnonzero(~_values_match(actual[name], expected[name]))[:1]
        assert (
            not mismatch.size
        ), f"{name} of {actual.take(mismatch).to_pylist()} should be {expected[name].take(mismatch)}"


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(expected.type):
        equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return equal & (actual.is_null().to_numpy() == expected.is_null().to_numpy())


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding errors cannot change the order."""
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {f"key_{index}": column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
