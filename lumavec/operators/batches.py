"""Convert between Arrow batches and NumPy matrices inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumavec.session import limit_arrow_batch_size

BatchFunction = Callable[[pa.RecordBatch], Sequence[pa.Array]]

ELEMENT_TYPES = {"float": np.float32, "double": np.float64}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so Spark schedules no tasks for it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists without nulls to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks:
        # Concatenating and casting in one step avoids a copy whose memory Arrow's allocator would retain.
        values = np.concatenate(
            [chunk.flatten().to_numpy() for chunk in vectors.chunks],
            dtype=dtype,
            casting="unsafe",
        )
    else:
        values = to_contiguous_array(vectors).flatten().to_numpy()
    return values.reshape(len(vectors), -1 if len(vectors) else 0).astype(
        dtype, copy=False
    )


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to lists. With ``valid_mask``, the rows fill its true positions and the rest are null."""
    if valid_mask is None:
        return to_ragged_list_array(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        )
    return to_ragged_list_array(
        matrix.ravel(), valid_mask * matrix.shape[1], pa.array(~valid_mask)
    )


def to_ragged_list_array(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def derive_columns(
    df: DataFrame,
    load_batch_fn: Callable[[], BatchFunction],
    columns_ddl: str,
    *,
    consumed: Sequence[str] = (),
    batch_size: int = 512,
) -> DataFrame:
    """Add the columns in ``columns_ddl``, computed per batch in Python, and drop the ``consumed`` columns.

    ``load_batch_fn`` runs once per non-empty task. Unlike a UDF, the computation is not repeated for a
    downstream filter on its result. Spark cannot prune columns or push filters through this step, so
    select and filter first.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    passthrough_fields = [field for field in df.schema if field.name not in consumed]
    schema = StructType(passthrough_fields + StructType.fromDDL(columns_ddl).fields)
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or load_batch_fn()
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                yield pa.record_batch(
                    [*chunk.select(passthrough_names).columns, *batch_fn(chunk)],
                    names=output_names,
                )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
