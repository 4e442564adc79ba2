"""Small-file I/O and directory utilities for any file system Spark is configured to use."""

import json
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path accessed through the session's Hadoop file systems and credentials. Only usable on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark's file sources use."""
        return self._files.makeQualified(self._handle).toString()

    def size(self) -> int:
        return self._files.getContentSummary(self._handle).getLength()

    def last_match(self) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._handle)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        stream = self._files.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        self.create_file(json.dumps(value, indent=2).encode())

    def create_file(self, content: bytes) -> None:
        """Atomically create the file. The path must not already exist."""
        staging = self._draft()
        stream = self._files.create(staging._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._adopt(staging)

    def create_parquet(self, df: DataFrame) -> None:
        """Atomically write ``df`` as a Parquet directory. The path must not already exist."""
        staging = self._draft()
        df.write.parquet(staging.path)
        self._adopt(staging)

    def _draft(self) -> "Location":
        # Spark's readers skip names that start with an underscore.
        return Location(
            self._spark,
            f"{self._handle.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def _adopt(self, staging: "Location") -> None:
        if self.exists() or not self._files.rename(staging._handle, self._handle):
            raise FileExistsError(f"{self.path} was created by another writer")


def resolve_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path that executors can use."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, base_path.rstrip("/") + path
