"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from oddsloom.schemas import TABLE_SCHEMAS
from oddsloom.sources.tables import literal_table


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.UTC)


def table(spark, table_name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return literal_table(spark, rows, TABLE_SCHEMAS[table_name])


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = literal_table(
        spark, list(enumerate(values)), f"at int, value {data_type}"
    ).repartition(1)
    return [
        value
        for _, value in sorted(
            collect_rows(df.select("at", function("value"))), key=lambda row: row[0]
        )
    ]


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def prefetch_test_results(request, task):
    """Submit ``task(name)`` for each selected test that uses the calling fixture, and yield the futures by name.

    Use with ``yield from`` in a fixture. One small Spark job leaves most cores idle, so several run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return (
            value.astimezone(dt.UTC) if value.tzinfo else value.replace(tzinfo=dt.UTC)
        )
    return value


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples, with timestamps normalized to UTC."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    schemas = [
        [(field.name, str(field.type).partition("[")[0]) for field in result.schema]
        for result in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)
