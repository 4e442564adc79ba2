"""Read and write directories of raw files on the executors."""

import os
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lumavec.operators.batches import BatchFunction, derive_columns
from lumavec.sources.filesystem import Location, resolve_arrow_filesystem
from lumavec.workspace import materialize

_ENTRY_TYPE = pa.struct(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "micros": pa.int64(),
        "size_bytes": pa.int64(),
    }
)
_ENTRY_DDL = "name string, is_folder boolean, micros bigint, size_bytes bigint"
_FILES_PER_TASK = 2048
_FILES_PER_BATCH = 32


def read_folder(
    spark: SparkSession, root: str, *, with_content: bool = True
) -> DataFrame:
    """Read all files under ``root`` as ``path``, ``modified_at``, ``size_bytes`` and ``content`` (null if unreadable).

    Spark's ``binaryFile`` source skips empty and hidden files and holds the full listing on the driver.
    Here executors list the tree breadth-first, and the files are then repartitioned evenly for reading.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    root_uri = location.qualified()
    parallelism = spark.sparkContext.defaultParallelism

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_filesystem(root_uri)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            for file_infos in batched(
                _children(filesystem, root_path + folder), _FILES_PER_TASK
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(
                        [_to_entry(folder, info) for info in file_infos], _ENTRY_TYPE
                    )
                )

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while num_folders := folders.count():
        levels.append(
            materialize(
                folders.repartition(min(num_folders, parallelism), "name").mapInArrow(
                    list_entries, _ENTRY_DDL
                )
            )
        )
        folders = levels[-1].filter("is_folder").select("name")
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    if with_content:
        files = files.repartition(
            max(parallelism, files.count() // _FILES_PER_TASK), "name"
        )
        files = _with_content(files, root_uri)
    return _to_library_schema(files, root)


def stream_folder(spark: SparkSession, root: str, ledger: str) -> DataFrame:
    """Stream existing and new files under ``root``, with the same schema as ``read_folder``.

    Spark's file source would skip empty files and names like ``_DSC0001.jpg``. Each listing logs newly
    discovered files in the ``ledger`` directory, which, like a checkpoint, must not be shared between jobs.
    """
    ledger_location = Location(spark, ledger)
    ledger_location.make_folder()
    root_uri = Location(spark, root).qualified()
    spark.dataSource.register(_FileArrivalDataSource)
    # Without this, an AvailableNow query on a Python data source stops after the one batch replayed on restart.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    new_files = spark.readStream.load(
        format=_FileArrivalDataSource.name(),
        root=root_uri,
        ledger=ledger_location.qualified(),
    )
    return _to_library_schema(_with_content(new_files, root_uri), root)


class _FileArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "lumavec_arrivals"

    def schema(self) -> str:
        return _ENTRY_DDL

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options["root"], self.options["ledger"])


class _FileArrivalStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of log files in ``ledger``. They are immutable, so batches can be replayed."""

    def __init__(self, root: str, ledger: str):
        self._root, self._ledger = root, ledger

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        ledger_fs, ledger = resolve_arrow_filesystem(self._ledger)
        log_files = [
            info.path
            for info in ledger_fs.get_file_info(fs.FileSelector(ledger))
            if info.extension == "parquet"
        ]
        seen = {
            name
            for log_file in log_files
            for name in pq.read_table(log_file, filesystem=ledger_fs)[
                "name"
            ].to_pylist()
        }
        new_entries = (
            entry
            for entry in _walk(*resolve_arrow_filesystem(self._root))
            if entry[0] not in seen
        )
        for entries in batched(new_entries, _FILES_PER_TASK):
            log_files.append(f"{ledger}/{len(log_files)}.parquet")
            staging_path = f"{ledger}/{uuid.uuid4().hex}.draft"
            pq.write_table(
                pa.Table.from_struct_array(pa.array(entries, _ENTRY_TYPE)),
                staging_path,
                filesystem=ledger_fs,
            )
            ledger_fs.move(staging_path, log_files[-1])
        return {"pages": len(log_files)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(map(InputPartition, range(start["pages"], end["pages"])))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        ledger_fs, ledger = resolve_arrow_filesystem(self._ledger)
        yield from pq.read_table(
            f"{ledger}/{partition.value}.parquet", filesystem=ledger_fs
        ).to_batches()


def _walk(
    filesystem: fs.FileSystem, root_path: str, folder: str = ""
) -> Iterator[tuple]:
    for info in _children(filesystem, root_path + folder):
        entry = name, is_folder, _, _ = _to_entry(folder, info)
        yield from _walk(filesystem, root_path, name) if is_folder else [entry]


def _with_content(files: DataFrame, root_uri: str) -> DataFrame:
    def create_reader() -> BatchFunction:
        filesystem, root_path = resolve_arrow_filesystem(root_uri)
        return lambda batch: [
            pa.array(
                (
                    _read(filesystem, root_path + name)
                    for name in batch["name"].to_pylist()
                ),
                pa.binary(),
            )
        ]

    return derive_columns(
        files, create_reader, "content binary", batch_size=_FILES_PER_BATCH
    )


def _to_library_schema(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        F.concat(F.lit(root.rstrip("/")), "name").alias("path"),
        F.timestamp_micros("micros").alias("modified_at"),
        F.zeroifnull("size_bytes").alias("size_bytes"),
        *(["content"] if "content" in files.columns else []),
    )


def _children(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Arrow lists eagerly, so local and mounted paths are scanned lazily instead."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def _to_entry(folder: str, info: fs.FileInfo) -> tuple[str, bool, int, int | None]:
    return (
        f"{folder}/{info.base_name}",
        info.type == fs.FileType.Directory,
        (info.mtime_ns or 0) // 1000,
        info.size,
    )


def _read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def write_files(df: DataFrame, folder: str, name_col: str, content_col: str) -> None:
    """Write each row's ``content_col`` to a file under ``folder``, using ``name_col`` as the relative path.

    File names must be unique. Task retries are idempotent because they overwrite the same files.
    """
    location = Location(df.sparkSession, folder)
    location.make_folder()
    root_uri = location.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_filesystem(root_uri)
        for batch in batches:
            for relative_path, data in zip(
                batch[name_col].to_pylist(), batch[content_col]
            ):
                if {"", ".", ".."} & set(relative_path.split("/")):
                    raise ValueError(
                        f"the file name {relative_path!r} does not stay within its folder"
                    )
                filesystem.create_dir(f"{root_path}/{relative_path}".rpartition("/")[0])
                with filesystem.open_output_stream(
                    f"{root_path}/{relative_path}", compression=None
                ) as file:
                    file.write(data.as_buffer())
            yield batch.select([name_col])

    df.select(name_col, content_col).mapInArrow(
        write_partition, f"{name_col} string"
    ).write.format("noop").mode("append").save()
