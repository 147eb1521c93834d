"""Helpers for comparing Spark, DuckDB and pandas results, ignoring row order."""

from __future__ import annotations

from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.queries.sql import build_statement
from barloom.sources.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_duckdb_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query in DuckDB and return the result as an Arrow table."""
    return connect(data_dir).sql(build_statement(query_name)).to_arrow_table()


def to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def assert_same_schema(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, order and types."""

    def describe_columns(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type.id, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert describe_columns(actual) == describe_columns(expected)


def assert_same_rows(
    actual, expected, key: Sequence[str] = (), atol: float = 1e-9, rtol: float = 1e-9
) -> None:
    """Assert that both results are non-empty and equal. ``key`` defaults to all non-float, non-nested columns."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows > 0
    key = key or [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key])
        for table in (actual, expected)
    )
    mismatches = []
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        row_indices = np.arange(len(actual_col))
        if pa.types.is_list(field.type) and pa.types.is_floating(field.type.value_type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            )
            row_indices, actual_col, expected_col = (
                pc.list_parent_indices(actual_col).to_numpy(),
                pc.list_flatten(actual_col),
                pc.list_flatten(expected_col),
            )
        if pa.types.is_floating(actual_col.type):
            expected_col = expected_col.cast(pa.float64())
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                equal_nan=True,
            )
            matches &= pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            index = int(np.flatnonzero(~matches)[0])
            row_key = actual.select(key).slice(row_indices[index], 1).to_pylist()[0]
            mismatches.append(
                f"{field.name}: {(~matches).sum()} rows differ, as {actual_col[index]} != {expected_col[index]} at {row_key}"
            )
    assert not mismatches, "\n".join(mismatches)
