"""Change data capture (CDC) operators for rows with a ``change_type`` and a ``commit_version``.

``insert`` and ``update_postimage`` rows hold new values; ``delete`` and ``update_preimage`` rows hold old values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructType

from lumavec.functions.vectors import fingerprint, is_usable
from lumavec.operators.corpus import Corpus
from lumavec.operators.sizing import broadcast_if_small
from lumavec.workspace import materialize

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
CHANGE_COLUMNS = ("change_type", "commit_version")
# The order in which changes within a commit are applied.
CHANGE_TYPE_ORDER = (DELETE, INSERT, POSTIMAGE)


def change_order_key() -> Column:
    """Return the expression that orders the changes to a key. Rows that were never changed sort first."""
    type_rank = F.array_position(F.lit(list(CHANGE_TYPE_ORDER)), F.col("change_type"))
    return F.struct("commit_version", type_rank.alias("step"))


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Map-side aggregation keeps the shuffle small for hot keys."""
    effective_changes = changes.filter(F.col("change_type").isin(*CHANGE_TYPE_ORDER))
    values = F.struct(*(name for name in changes.columns if name not in key))
    latest = effective_changes.groupBy(*key).agg(
        F.max_by(values, change_order_key()).alias("_last")
    )
    return latest.select(*key, "_last.*").select(*changes.columns)


def current_state(
    snapshot: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply changes to a snapshot, tolerating out-of-order and duplicate changes.

    Each row keeps the type and commit version of its latest change; both are null for unchanged rows.
    """
    latest_changes = get_latest_changes(changes, key)
    unchanged_rows = snapshot.join(
        broadcast_if_small(latest_changes.select(*key)), list(key), "left_anti"
    )
    return drop_deleted_rows(
        unchanged_rows.unionByName(latest_changes, allowMissingColumns=True)
    )


def drop_deleted_rows(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("change_type").eqNullSafe(DELETE))


def snapshot_diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the changes that turn ``old`` into ``new``. The comparison is null-safe, and NaN equals NaN.

    Snapshots are compared by row digest, and only the rows that differ are fetched.
    """
    value_columns = [name for name in new.columns if name not in key]
    row_key = F.struct(*key).alias("_key")
    digest = _row_digest(new.select(*value_columns).schema)
    digest_pairs = old.select(row_key, digest.alias("old")).join(
        new.select(row_key, digest.alias("new")), "_key", "full"
    )
    changed_keys = broadcast_if_small(
        materialize(digest_pairs.filter("NOT old <=> new").select("_key"))
    )
    old, new = (
        snapshot.select("*", row_key).join(changed_keys, "_key", "left_semi")
        for snapshot in (old, new)
    )

    before, after = F.col("_before"), F.col("_after")
    row_pairs = old.select(*key, F.struct(*value_columns).alias("_before")).join(
        new.select(*key, F.struct(*value_columns).alias("_after")), list(key), "full"
    )

    def build_change(
        row: Column, other: Column, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = F.when(other.isNull(), unmatched_type).otherwise(matched_type)
        return F.when(
            row.isNotNull(),
            F.struct(change_type.alias("change_type"), row.alias("row")),
        )

    change_records = F.array_compact(
        F.array(
            build_change(before, after, DELETE, PREIMAGE),
            build_change(after, before, INSERT, POSTIMAGE),
        )
    )
    return (
        row_pairs.filter(~before.eqNullSafe(after))
        .select(*key, F.inline(change_records))
        .select(*key, "change_type", "row.*")
    )


def _row_digest(schema: StructType) -> Column:
    """Build a ``fingerprint`` of the schema's columns that is sensitive to nulls in any position."""
    hash_inputs = []
    for field in schema:
        value = F.col(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, AtomicType
        ):
            hash_inputs += [value, F.array_size(value), F.transform(value, F.isnull)]
        else:
            hash_inputs.append(
                value if isinstance(data_type, AtomicType) else F.to_json(value)
            )
        hash_inputs.append(value.isNull())
    return fingerprint(F.lit(0), *hash_inputs)


def compute_row_digests(corpus: Corpus, columns: Sequence[str] = ()) -> DataFrame:
    """Replace every row's vector and ``columns`` with a compact ``digest``, which is null if the vector is invalid."""
    contents = F.struct(
        fingerprint(F.col(corpus.vector).cast("array<double>")).alias("vector"),
        *columns
    )
    digest = F.when(is_usable(corpus.vector, corpus.dimension), contents)
    return corpus.source.withColumn("digest", digest).drop(corpus.vector, *columns)


def index_coverage(
    entries: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reconcile an index with its source table using ``compute_row_digests`` output, so no vectors are shuffled.

    Returns one row with counts of missing, stale and orphaned entries. The index is ``ready`` if all are zero.
    """
    digest_pairs = source.select(*key, F.col("digest").alias("source")).join(
        entries.select(*key, F.col("digest").alias("entry")), list(key), "full"
    )
    counts = digest_pairs.agg(
        F.count("source").alias("n_source"),
        F.count("entry").alias("n_indexed"),
        F.count_if(F.isnull("entry") & F.isnotnull("source")).alias("n_missing"),
        F.count_if(F.col("source") != F.col("entry")).alias("n_stale"),
        F.count_if(F.isnull("source") & F.isnotnull("entry")).alias("n_orphaned"),
    )
    return counts.withColumn("ready", F.expr("n_missing + n_stale + n_orphaned = 0"))
