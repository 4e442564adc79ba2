"""Helpers for collecting DataFrames as Python rows and comparing them regardless of order."""

import contextlib
import io
from datetime import UTC, datetime

import numpy as np


def arrow_to_dicts(table):
    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_dicts(df):
    return arrow_to_dicts(df.toArrow())


def collect_sorted_tuples(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of rows are equal, ignoring row order.

    Floats may differ by ``tolerance``. List elements may also differ by float32 rounding error.
    """

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        exact_values = [
            repr(value) for value in values if not isinstance(value, float | list)
        ]
        return exact_values, [
            repr(value) for value in values if isinstance(value, list)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if actual_row[name] == value:
                continue
            if isinstance(value, float) and actual_row[name] is not None:
                assert abs(actual_row[name] - value) <= tolerance, (
                    actual_row,
                    expected_row,
                )
            elif isinstance(value, list) and actual_row[name] is not None:
                assert [x is None for x in actual_row[name]] == [
                    x is None for x in value
                ]
                np.testing.assert_allclose(
                    np.array(actual_row[name], float),
                    np.array(value, float),
                    2e-7,
                    tolerance,
                )
            else:
                assert actual_row == expected_row
