"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of how often ``body`` references it.

    Spark would otherwise re-evaluate it in every conditional branch and for every array element.
    """
    return F.transform(F.array(value), body)[0]
