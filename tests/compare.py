"""Helpers for collecting Spark results and comparing them with reference SQL results."""

import math
from pathlib import Path

import duckdb

from wardlink.plain_sql import plain_sql


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, query_name):
    """Run the library's reference query `query_name` and return a pandas DataFrame."""
    return run_sql(data_dir, plain_sql(query_name)).to_pandas()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df, key, column):
    """Collect a dict mapping `key` to `column`, asserting that the keys are unique."""
    rows = collect_sorted_rows(df, key, column)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def assert_same_table(df, expected):
    """Assert that `df` matches an Arrow table's column names, types and rows, in any row order."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(mine, theirs):
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
