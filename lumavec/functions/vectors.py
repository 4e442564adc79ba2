"""Vector arithmetic and validation for ``array<float>`` and ``array<double>`` columns.

Sums are computed in double precision. Invalid input yields null, never an error or NaN.
"""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName, as_column, let

# Higher is better for all metrics. "projection" is dot(q, v) / |v|: it ranks like cosine but keeps the query's scale.
METRICS = ("projection", "cosine", "dot", "l2")
# Scores are rounded to this many decimals before comparison, so summation order cannot affect rankings.
SCORE_DECIMALS = 6


def validate_metric(metric: str) -> str:
    """Return ``metric`` if it is in ``METRICS``, otherwise raise ``ValueError``."""
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )
    return metric


def rounded_score(score: ColumnOrName) -> Column:
    """Round a score for comparison. Matches NumPy and is much faster than Spark's decimal rounding."""
    return F.rint(as_column(score) * 10**SCORE_DECIMALS) / 10**SCORE_DECIMALS


def _finite_or_null(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def _finite_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x, _finite_or_null)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, or null if the dimensions differ or any element is non-finite."""
    return _finite_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: ColumnOrName) -> Column:
    """Return the L2 norm: 0 for an empty vector, null if any element is non-finite."""
    return F.sqrt(
        F.aggregate(
            vector,
            F.lit(0.0),
            lambda acc, x: acc + x.cast("double") * x,
            _finite_or_null,
        )
    )


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(
        _finite_sum(
            F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
        )
    )


def normalize(vector: ColumnOrName, l2_norm: ColumnOrName | None = None) -> Column:
    """Scale a vector to unit length; null if its norm is zero or null. Pass ``l2_norm`` if already computed."""
    l2_norm = norm(vector) if l2_norm is None else as_column(l2_norm)
    return let(
        l2_norm,
        lambda divisor: F.when(divisor > 0, F.transform(vector, lambda x: x / divisor)),
    )


def similarity(
    query: ColumnOrName, candidate: ColumnOrName, metric: str = "projection"
) -> Column:
    """Score ``candidate`` against ``query`` using one of ``METRICS``."""
    match validate_metric(metric):
        case "projection":
            return F.try_divide(dot(query, candidate), norm(candidate))
        case "cosine":
            return F.try_divide(dot(query, candidate), norm(query) * norm(candidate))
        case "dot":
            return dot(query, candidate)
        case _:
            return -distance(query, candidate)


def _all_finite(vector: ColumnOrName) -> Column:
    # array_contains returns null if the array contains a null. Unlike forall, it supports codegen,
    # as do array_max and array_min.
    no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    return no_nan_or_null & (max_abs_value(vector) < math.inf)


def max_abs_value(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value of a vector's elements."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def is_well_formed(vector: ColumnOrName, dimension: int) -> Column:
    """Return true if the vector has exactly ``dimension`` elements, all finite; false or null otherwise."""
    return (F.array_size(vector) == dimension) & _all_finite(vector)


def is_usable(vector: ColumnOrName, dimension: int) -> Column:
    """Check whether a vector can be indexed, i.e. is well formed and nonzero. Never returns null."""
    return F.coalesce(
        is_well_formed(vector, dimension) & (max_abs_value(vector) > 0), F.lit(False)
    )


def vector_status(vector: ColumnOrName, dimension: int) -> Column:
    """Return ``ok`` or the first failed check: ``no_vector``, ``wrong_size``, ``not_finite`` or ``zero``."""
    return (
        F.when(F.isnull(vector), "no_vector")
        .when(F.array_size(vector) != dimension, "wrong_size")
        .when(
            _all_finite(vector),
            F.when(max_abs_value(vector) > 0, "ok").otherwise("zero"),
        )
        .otherwise("not_finite")
    )


def fingerprint(*cols: ColumnOrName) -> Column:
    """Compute a 128-bit hash for comparing vectors without shuffling them. Nulls do not affect the hash."""
    return F.struct(
        F.xxhash64(*cols).alias("first"), F.xxhash64(F.lit(1), *cols).alias("second")
    )


_SQL_FUNCTIONS = {
    "vector_dot(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>)": (
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (s, x) -> s + x, s -> if(abs(s) < double('inf'), s, NULL))"
    ),
    "vector_length(v ARRAY<DOUBLE>)": "sqrt(vector_dot(v, v))",
    "vector_projection(q ARRAY<DOUBLE>, v ARRAY<DOUBLE>)": "try_divide(vector_dot(q, v), vector_length(v))",
    "vector_cosine(q ARRAY<DOUBLE>, v ARRAY<DOUBLE>)": "try_divide(vector_projection(q, v), vector_length(q))",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``vector_dot``, ``vector_length``, ``vector_projection`` and ``vector_cosine`` as SQL functions."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS DOUBLE RETURN {body}"
        )
