"""Search filters such as ``{"label": 0, "id >": 30}``.

A key is a column name, optionally followed by a space and a comparison operator (default: equality).
Conditions are combined with AND, and null values never match.
"""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName, let
from lumavec.functions.json_values import as_integer, as_object, parse_document

COMPARISONS = {
    "": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def filter_predicate(filters: Mapping[str, Any], columns: Collection[str]) -> Column:
    """Convert a search-wide filter to a predicate that Spark can push down to the scan."""
    predicate = F.lit(True)
    for key, value in filters.items():
        column, _, comparison = key.partition(" ")
        if column not in columns or comparison not in COMPARISONS or key.endswith(" "):
            raise ValueError(
                f"cannot filter on {key!r}; the columns are {', '.join(columns)}"
            )
        predicate &= COMPARISONS[comparison](F.col(column), F.lit(value))
    return predicate


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for a long list of integers, avoiding the per-value JVM calls of ``isin``."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"`{column}` IN ({literals})" if literals else "false")


def parse_filter_conditions(
    filters_json: ColumnOrName, columns: Collection[str]
) -> Column:
    """Parse a per-row JSON filter on integer ``columns`` into ``array<struct<column, low, high>>``.

    Each key becomes one inclusive range. A null filter yields no conditions; an invalid filter yields null.
    """
    key_pattern = rf"\A({'|'.join(map(re.escape, columns))})( [<>]=?)?\z"

    def parse_entry(entry: Column) -> Column:
        key = entry["key"]
        value = F.when(key.rlike(key_pattern), as_integer(entry["value"]))
        return let(
            value, lambda bound: F.when(bound.isNotNull(), _inclusive_range(key, bound))
        )

    entries = F.map_entries(
        as_object(parse_document(F.coalesce(filters_json, F.lit("{}"))))
    )
    return let(
        F.transform(entries, parse_entry),
        lambda ranges: F.when(F.forall(ranges, F.isnotnull), ranges),
    )


def _inclusive_range(key: Column, bound: Column) -> Column:
    min_long, max_long = F.lit(LOWEST), F.lit(HIGHEST)
    low = F.greatest(
        min_long, F.when(key.endswith(">"), bound + 1).when(~key.contains("<"), bound)
    )
    high = F.least(
        max_long, F.when(key.endswith("<"), bound - 1).when(~key.contains(">"), bound)
    )
    # A bound outside the 64-bit range can make the condition unsatisfiable; encode that as the empty range [1, 0].
    is_satisfiable = low <= high
    return F.struct(
        F.substring_index(key, " ", 1).alias("column"),
        F.when(is_satisfiable, low.cast("bigint")).otherwise(1).alias("low"),
        F.when(is_satisfiable, high.cast("bigint")).otherwise(0).alias("high"),
    )
