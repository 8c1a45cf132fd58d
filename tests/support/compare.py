"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

# Floating-point sums depend on the order of addition, so two correct results may differ slightly.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7


def run_statement(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, comparing floats within the tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()

    for got, wanted in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _values_match(got[name], wanted[name])
        }
        assert not mismatches, f"{mismatches} in the row {got}"


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, dict):
        return list(got) == list(wanted) and all(
            map(_values_match, got.values(), wanted.values())
        )
    if isinstance(got, datetime):
        return got.replace(tzinfo=None) == wanted.replace(tzinfo=None)
    return got == wanted
