"""Executor-side helpers for runs (contiguous segments) in flat NumPy arrays and size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lumavec.operators.batches import to_contiguous_array

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def to_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary column. The column must have no nulls."""
    column = to_contiguous_array(column.cast(pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run of elements or rows in ``data``."""
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes or list elements of ``column``. Values are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = (
            length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must bound the rows per key."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key_start = run_offsets(batch[key].to_numpy())[-2]
        if last_key_start or buffered and buffered[-1][key][0] != batch[key][0]:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
        buffered.append(batch.slice(last_key_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to a string or array column in chunks, replacing it with the columns in ``result_ddl``.

    Other columns pass through unchanged, unless overwritten by a result column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*(name for name in result_schema.names if name != column))
    output_schema = StructType(
        [field for field in df.schema if field.name != column] + result_schema.fields
    )
    names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column, size):
            yield pa.record_batch(
                [*chunk.drop_columns(column).columns, *func(chunk[column])], names=names
            )

    return df.mapInArrow(map_batches, output_schema)
