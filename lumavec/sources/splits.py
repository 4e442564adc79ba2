"""Dataset storage partitioned by edition and split, so each split can be read independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.operators.datasets import deduplicate_records
from lumavec.sources.catalog import open_table, overwrite_table

_PARTITION_COLUMNS = {"edition": "edition_folder", "split": "split_folder"}
_MAX_PARTITION_VALUE_LENGTH = 64


def _encode_partition_value(value: Column) -> Column:
    # Partition paths can't hold arbitrary strings or distinguish empty from null, so rows keep the original values.
    return F.coalesce(
        F.nullif(
            F.substring(F.url_encode(value), 1, _MAX_PARTITION_VALUE_LENGTH), F.lit("")
        ),
        F.lit("unnamed"),
    )


def store_splits(records: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the deduplicated records, partitioned by edition and split, and return it."""
    partition_cols = {
        partition_col: _encode_partition_value(F.col(name))
        for name, partition_col in _PARTITION_COLUMNS.items()
    }
    return overwrite_table(
        deduplicate_records(records).withColumns(partition_cols),
        table,
        list(partition_cols),
    ).drop(*partition_cols)


def load_split(
    spark: SparkSession, table: str, edition: str, split: str | None
) -> DataFrame:
    """Read one edition and split of a stored dataset, pruning all other partitions."""
    records = open_table(spark, table)
    for name, value in {"edition": edition, "split": split}.items():
        literal = F.lit(value).cast("string")
        records = records.filter(
            (F.col(_PARTITION_COLUMNS[name]) == _encode_partition_value(literal))
            & F.col(name).eqNullSafe(literal)
        )
    return records.drop(*_PARTITION_COLUMNS.values())
