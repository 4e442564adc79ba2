"""Joins for looking up large records, such as images, by key."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from lumavec.functions.filters import isin_integers
from lumavec.limits import HOT_KEY_ROWS
from lumavec.operators.sizing import broadcast_if_small, is_broadcastable
from lumavec.workspace import materialize

# Maximum number of keys to push down as a scan filter.
LISTED_KEYS = 1000
# Keys below this fraction of the rows cannot cause stragglers. Skipping them bounds the broadcast list of hot keys.
_MIN_HOT_KEY_FRACTION = 1e-6


def filter_by_keys(
    df: DataFrame, column: str, keys: pa.Array | pa.ChunkedArray
) -> DataFrame:
    """Filter to the rows matching a bounded set of keys. Integer keys let the scan skip files and row groups."""
    keys = keys.drop_null()
    if pa.types.is_integer(keys.type):
        return df.filter(isin_integers(column, keys.to_pylist()))
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table({column: keys}))),
        column,
        "left_semi",
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of a large DataFrame whose key is in ``other``.

    The rows are shuffled only if neither the keys to keep nor the keys to drop can be broadcast.
    """
    key, keys_to_keep = list(key), other.select(*key)
    if is_broadcastable(keys_to_keep):
        return df.join(F.broadcast(keys_to_keep), key, "left_semi")
    keys_to_drop = materialize(df.select(*key).join(keys_to_keep, key, "left_anti"))
    return df.dropna(subset=key).join(
        broadcast_if_small(keys_to_drop), key, "left_anti"
    )


def lookup_join(
    requests: DataFrame, records: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``records`` to ``requests``, whose join keys may be heavily skewed.

    The records are pruned to the requested keys before the shuffle: by predicate pushdown if there
    are few keys, otherwise by key range and, if the keys are small enough, a broadcast semi-join.
    ``requests`` is read more than once. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    key_counts = requests.groupBy(key).agg(F.count("*").alias("_rows"))
    top_keys = key_counts.orderBy(F.desc("_rows")).limit(LISTED_KEYS + 1).toArrow()
    if top_keys.num_rows <= LISTED_KEYS and pa.types.is_integer(top_keys[key].type):
        records = filter_by_keys(records, key, top_keys[key])
    else:
        if isinstance(requests.schema[key].dataType, IntegralType | StringType):
            records = records.filter(
                F.col(key).between(*requests.agg(F.min(key), F.max(key)).first())
            )
        if is_broadcastable(key_counts.select(key)):
            records = records.join(
                F.broadcast(key_counts.select(key)), key, "left_semi"
            )

    if not top_keys.filter(pc.field("_rows") > HOT_KEY_ROWS.of(requests.sparkSession)):
        return requests.join(records, key, how)
    # Unique ids distinguish duplicate rows. Checkpoint them so that a retried task computes the same salts.
    with_ids = materialize(
        requests.withColumn("_serial", F.monotonically_increasing_id())
    )
    return salted_join(with_ids, records, [key], how, salt=F.col("_serial")).drop(
        "_serial"
    )


def join_many_to_one(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    salt: Column,
    counts: str | None = None,
) -> DataFrame:
    """Join ``table`` to skewed ``rows``: a broadcast join if its measured size allows, otherwise a salted join."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, how, salt=salt, counts=counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    salt: Column,
    counts: str | None = None,
) -> DataFrame:
    """Run an inner or left join that spreads each hot key's ``rows`` across several tasks by ``salt``.

    Adaptive query execution is not enough: it detects skew by bytes, so it misses narrow rows that each
    join to a large record. Rows are counted per key first, unless ``counts`` names a count column in ``table``.
    """
    key, key_hash = list(key), F.xxhash64(*key)
    rows_per_task = HOT_KEY_ROWS.of(rows.sparkSession)
    key_counts = (
        table.select(key_hash, counts) if counts else rows.groupBy(key_hash).count()
    ).toDF("_hot_key", "_rows")
    hot_keys = materialize(key_counts.filter(F.col("_rows") > rows_per_task))
    num_hot_rows = hot_keys.agg(F.sum("_rows")).first()[0]
    if not num_hot_rows:
        return rows.join(table, key, how)
    salt_counts = hot_keys.filter(
        F.col("_rows") >= num_hot_rows * _MIN_HOT_KEY_FRACTION
    ).select("_hot_key", F.ceil(F.col("_rows") / rows_per_task).alias("_shares"))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash == F.col("_hot_key"), "left"
        )
        return joined.withColumn("_salt", salt_expr).drop("_hot_key", "_shares")

    num_salts = F.coalesce("_shares", F.lit(1))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(rows, F.pmod(F.xxhash64(salt), num_salts))
        .join(replicated, [*key, "_salt"], how)
        .drop("_salt")
    )


def attach_records(hits: DataFrame, records: DataFrame, key: str = "id") -> DataFrame:
    """Join search hits to their records, running the search only once. Hits without a record are dropped."""
    return lookup_join(materialize(hits), records, key)


def fetch_records(
    records: DataFrame, requests: int | Iterable[int] | DataFrame, key: str = "id"
) -> DataFrame:
    """Look up records by a single key, a list of keys or a DataFrame with a ``key`` column, preserving duplicates.

    ``found`` distinguishes an unknown key from a record whose columns are null.
    """
    if not isinstance(requests, DataFrame):
        keys = [requests] if isinstance(requests, int) else list(requests)
        requests = records.sparkSession.createDataFrame(
            pa.table({key: pa.array(keys, pa.int64())})
        )
    return lookup_join(
        requests, records.withColumn("found", F.lit(True)), key, "left"
    ).fillna({"found": False})
