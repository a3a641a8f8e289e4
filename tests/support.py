"""Helpers for building small test tables and comparing results."""

import functools
import itertools
import math
import os
from bisect import bisect_left, bisect_right
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.schemas import INPUT_TABLE_SCHEMAS
from fleetgauge.sources.table import Table

RANK_ERRORS = {50: 0.05, 75: 0.025, 90: 0.01, 95: 0.005, 99: 0.001}
_SQL_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


@functools.cache
def _arrow_schema(name):
    return pq.read_schema(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    ).remove_metadata()


def arrow_table(name, rows):
    """Build an Arrow input table from dicts. Missing columns are null, and structs may be given as tuples."""
    schema = pa.schema([field.with_nullable(True) for field in _arrow_schema(name)])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_inbox_file(inbox_dir, name, rows):
    """Write a new Parquet file to a stream's input directory."""
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        inbox_dir / f"{len(list(inbox_dir.iterdir())):04d}.parquet",
    )
    return str(inbox_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row):
    keys = [
        (value is not None, str(value) if isinstance(value, list) else value)
        for value in row
    ]
    return [
        (True, 0) if isinstance(value, float) else (not_null, value)
        for not_null, value in keys
    ], repr(row)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has the expected rows, ignoring row order and floating-point rounding error."""
    actual = collect_sorted(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_within_rank_errors(row, sorted_values):
    for percentile, error in RANK_ERRORS.items():
        min_rank = bisect_left(sorted_values, row[f"p{percentile}"]) + 1
        max_rank = bisect_right(sorted_values, row[f"p{percentile}"])
        tolerance = error * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile / 100 * len(sorted_values)
            <= max_rank + tolerance
        )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its (column name, type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        relation = connection.sql(sql)
        types = [
            _SQL_TYPES.get(str(sql_type), str(sql_type)) for sql_type in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns
    assert_rows_equal(df, rows)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def dying_before_commit(table_name, after=0):
    """Allow ``after`` commits to the named table, inject a crash before the next, and assert that the block raises."""
    original_publish = Table._publish
    commit_counter = itertools.count()

    def publish_or_crash(table, *args):
        if table.path.endswith(f"/{table_name}") and next(commit_counter) >= after:
            raise SimulatedCrash(f"stopped at {table_name}")
        return original_publish(table, *args)

    with mock.patch.object(Table, "_publish", publish_or_crash), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def batch(received_ms, points, **labels):
    """Build a stored metric batch row. ``labels`` override the default series key."""
    series = {"metric_name": "m", "hostname": "h1", "app_id": "app", **labels}
    return {
        "seq": received_ms,
        **series,
        "received_ms": received_ms,
        "start_ms": 0,
        "points": points,
    }
