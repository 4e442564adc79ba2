"""Read and write named tables in the session catalog.

Each overwrite writes to a new data directory and then commits a versioned JSON metadata file. A failed
write therefore loses no data, and a process can open a table that is not yet registered in its catalog.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lumavec.sources.change_feed import ChangeFeed
from lumavec.sources.filesystem import Location
from lumavec.sources.tables import SCHEMAS
from lumavec.workspace import materialize

# Table property keys for the change tracking flag and the change feed path.
TRACKED = "lumavec.trackChanges"
FEED = "lumavec.changeFeed"


def register_table(spark: SparkSession, table: str, path: str, like: str) -> str:
    """Register existing Parquet files as an external table with the schema of the standard table ``like``."""
    location = Location(spark, path)
    # Spark would read a missing location as an empty table and resolve a relative one against the database directory.
    if not location.exists():
        raise FileNotFoundError(f"there are no files at {path}")
    statement = f"CREATE TABLE IDENTIFIER(:table) ({SCHEMAS[like]}) USING parquet LOCATION :path"
    spark.sql(statement, {"table": table, "path": location.qualified()})
    return table


def overwrite_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] | None = None,
    *,
    file_format: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace a table and return it. ``file_format`` defaults to the session's default format."""
    spark = df.sparkSession
    table_root = _get_table_root(spark, table)
    file_format = file_format or spark.conf.get("spark.sql.sources.default")
    metadata = {
        "folder": f"data-{uuid.uuid4().hex}",
        "format": file_format,
        "partition_by": list(partition_by or ()),
    }
    df.write.saveAsTable(
        table,
        file_format,
        "overwrite",
        partition_by,
        path=f"{table_root}/{metadata['folder']}",
    )
    _set_properties(spark, table, properties or {})
    written_df = spark.table(table)
    _write_metadata_version(
        spark,
        table_root,
        metadata
        | {"schema": written_df.schema.toDDL(), "properties": dict(properties or {})},
    )
    return written_df


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table by name, even if another process wrote it to the same warehouse without a shared catalog."""
    _register_from_metadata(spark, table)
    return spark.table(table)


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Append rows as new files, matching columns by name, and return the updated table."""
    spark = df.sparkSession
    schema = open_table(spark, table).schema
    table_root = _get_table_root(spark, table)
    metadata = _read_latest_metadata(spark, table_root)
    if metadata and metadata["schema"] != schema.toDDL():
        _write_metadata_version(
            spark, table_root, metadata | {"schema": schema.toDDL()}
        )
    df.to(schema).write.insertInto(table)
    return spark.table(table)


def write_quarantine(rejected_df: DataFrame, table: str) -> DataFrame:
    """Overwrite ``<table>_quarantine`` with the rows rejected from ``table``."""
    return overwrite_table(rejected_df, f"{table}_quarantine")


def overwrite_tracked_table(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Overwrite a table and append the row-level diff to its change feed for downstream indexes.

    The feed is written first. If the job fails between the two writes, the next run emits the same
    changes again, which consumers can safely reapply.
    """
    spark = df.sparkSession
    feed_path = f"{_get_table_root(spark, table)}.changes"
    if _register_from_metadata(spark, table) and dict(
        spark.table(table).dtypes
    ) == dict(df.dtypes):
        df = materialize(df)
        ChangeFeed(spark, feed_path, df.schema).append_difference(
            spark.table(table), df, key
        )
    elif get_change_feed(spark, table):
        raise ValueError(
            f"indexes may follow {table}, so its columns cannot change; write another table"
        )
    return overwrite_table(df, table, properties={TRACKED: "true", FEED: feed_path})


def get_change_feed(spark: SparkSession, table: str) -> ChangeFeed | None:
    """Return a table's change feed, or None if the table does not exist or is not tracked."""
    if not _register_from_metadata(spark, table):
        return None
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table}).collect()
    )
    return (
        ChangeFeed(spark, properties[FEED], spark.table(table).schema)
        if properties.get(TRACKED) == "true"
        else None
    )


def _split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    database, _, name = table.replace("`", "").lower().rpartition(".")
    return database or spark.catalog.currentDatabase(), name


def _get_table_root(spark: SparkSession, table: str) -> str:
    """Return the root path containing a table's data directories and metadata files."""
    database, name = _split_table_name(spark, table)
    if spark.catalog.databaseExists(database):
        return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.rpartition('.')[2]}.db/{name}"


def _read_latest_metadata(spark: SparkSession, table_root: str) -> dict | None:
    file_name = Location(spark, f"{table_root}/versions/*.json").last_match()
    return (
        Location(spark, f"{table_root}/versions/{file_name}").read_json()
        if file_name
        else None
    )


def _write_metadata_version(
    spark: SparkSession, table_root: str, metadata: dict
) -> None:
    version = (_read_latest_metadata(spark, table_root) or {"number": 0})["number"] + 1
    Location(spark, f"{table_root}/versions/{version:012d}.json").create_json(
        metadata | {"number": version}
    )


def _register_from_metadata(spark: SparkSession, table: str) -> bool:
    """Register a table from its latest metadata if it is not in the catalog, and return whether it exists."""
    if spark.catalog.tableExists(table):
        return True
    table_root = _get_table_root(spark, table)
    metadata = _read_latest_metadata(spark, table_root)
    if metadata is None:
        return False
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)",
        {"name": _split_table_name(spark, table)[0]},
    )
    partition_cols = ", ".join(f"`{name}`" for name in metadata["partition_by"])
    storage_clause = f"USING {metadata['format']}" + (
        f" PARTITIONED BY ({partition_cols})" if partition_cols else ""
    )
    statement = f"CREATE TABLE IDENTIFIER(:table) ({metadata['schema']}) {storage_clause} LOCATION :path"
    spark.sql(statement, {"table": table, "path": f"{table_root}/{metadata['folder']}"})
    if partition_cols:
        spark.catalog.recoverPartitions(table)
    _set_properties(spark, table, metadata["properties"])
    return True


def _set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    for name, value in properties.items():
        statement = "ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES (:name = :value)"
        spark.sql(statement, {"table": table, "name": name, "value": value})
