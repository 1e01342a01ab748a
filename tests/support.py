"""Helpers for comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from snapdrift import sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, reporting sample mismatches on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        samples = (sorted(rows, key=repr)[:3] for rows in (unexpected, missing))
        raise AssertionError(
            "{} unexpected rows, such as {}\n{} missing rows, such as {}".format(
                len(unexpected), next(samples), len(missing), next(samples)
            )
        )


def assert_agrees_with_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that the job returns the same non-empty result as its reference SQL in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql.load_fixed_columns_sql(job))
    actual_df = job(spark, data_dir)
    if sql.load_full_result_sql(job):
        assert actual_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "the input does not exercise this job"
    assert_rows_equal(actual_df.select(*expected.columns), expected_rows)


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect a key column and a value column into a dictionary."""
    return dict(df.select(key, value).collect())


def read_file_tree(root: Path) -> dict[str, str]:
    """Return the text of every file under ``root``, keyed by relative path."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}
