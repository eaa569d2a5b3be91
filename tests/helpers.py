"""Shared test utilities."""

import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame

from termloom.plans.sizing import BROADCAST_CONFIG_KEY

# Force small tables through the code paths used for very large ones.
NO_BROADCAST_SETTINGS = {
    BROADCAST_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def new_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def parametrize_queries(names, *setups):
    """Parametrize a test over every query in ``names`` and setup; see the ``result`` fixture."""
    names = [names] if isinstance(names, str) else names
    cases = [(name, setup) for setup in setups for name in names]
    return pytest.mark.parametrize("case", cases, ids="-".join)


def run_sql(tables_dir, statement):
    """Run a DuckDB statement against a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(tables_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual, expected, tolerance=1e-7):
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual, expected = rows(actual), _sort_rows(map(tuple, expected))
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def write_files(root, contents_by_path):
    """Write UTF-8 files, keyed by relative path, under ``root`` and return the root path."""
    for name, text in contents_by_path.items():
        write_file(root / name, text)
    return str(root)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_output_lines(output_dir):
    """Read all lines from the Spark part files in a directory, in file name order."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    assert part_files, f"nothing was written to {output_dir}"
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


@contextmanager
def failing(owner, name, after_calls=0):
    """Patch a function to fail after ``after_calls`` calls and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise OSError("a failure made up for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="made up"
    ):
        yield


def count_calls(owner, name):
    """Spy on a function to count its calls within a ``with`` block."""
    return mock.patch.object(
        owner, name, autospec=True, side_effect=getattr(owner, name)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(tuples):
    """Sort by exactly comparable values first, so floating-point noise can't change the order."""

    def format_value(value):
        if isinstance(value, list):
            return " ".join(map(format_value, value))
        return repr(round(float(value), 6) + 0.0 if isinstance(value, float) else value)

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            format_value(value) for value in row if isinstance(value, (float, list))
        ]

    return sorted(tuples, key=sort_key)


def _values_match(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
