"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bidloom.schema import TABLE_SCHEMAS


def collect_sorted_values(df, *columns):
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that the actual and expected rows match, ignoring order.

    ``actual`` is a DataFrame or its collected rows; ``expected`` yields mappings with at least the same columns.
    """
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    columns = list(rows[0].asDict() if rows else expected and expected[0])

    def count_rows(records):
        values = ((record[name] for name in columns) for record in records)
        return Counter(
            tuple(f"{cell:.12g}" if isinstance(cell, float) else cell for cell in row)
            for row in values
        )

    actual_rows = count_rows(rows)
    expected_rows = count_rows(expected)
    extra, missing = (
        sorted(diff, key=repr)[:3]
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"{columns}\nsurplus {extra}\nmissing {missing}"


def assert_matches_sql(rows, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(rows, expected)
    assert [list(row.asDict()) for row in rows[:1]] == [
        list(row) for row in expected[:1]
    ]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
