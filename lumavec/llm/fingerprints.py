"""Homomorphic fingerprints of the multiset of a text's paragraphs (Bellare and Micciancio, 1997).

Each paragraph (a non-blank line) is hashed to a wide vector. A fingerprint is the sum of these
vectors, with each lane taken modulo a power of two. It is therefore independent of paragraph order,
and can be updated for inserted or deleted paragraphs without rereading the rest of the text.

Eight lanes, modulo 2^64, are uniformly random and distinguish multisets. The other 256, modulo 2^16, are
a count sketch (Charikar, Chen and Farach-Colton, 2002) of the paragraph's shingles: each word with the
two preceding words. Inner products of sketches estimate the overlap between two texts, even within
edited paragraphs. The fingerprint detects accidental changes but is not secure against tampering.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName, as_column
from lumavec.llm.arrays import (
    chunks,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    run_sums,
    to_binary_array,
    to_bytes,
)
from lumavec.llm.words import (
    GOLDEN_GAMMA,
    NEWLINE,
    hash_spans,
    mix64,
    to_newline_terminated_bytes,
    word_spans,
)

SHINGLE_WORDS = 3
WIDE_LANES, SKETCH_ROWS, ROW_LANES = 8, 4, 64
FINGERPRINT_DTYPE = np.dtype(
    [("wide", "<u8", WIDE_LANES), ("signs", "<i2", SKETCH_ROWS * ROW_LANES)]
)

_EMPTY_FINGERPRINT = bytes(FINGERPRINT_DTYPE.itemsize)
# Approximate number of partial sums each task merges in the tree aggregation of a group's fingerprints.
_FAN_IN = 1024


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a text as a binary value.

    Paragraphs are stripped of surrounding whitespace and counted once per occurrence. Null, empty
    and blank texts have no paragraphs, so their fingerprint is all zeros.
    """

    @F.arrow_udf("binary")
    def sum_paragraphs(texts: pa.Array) -> pa.Array:
        return _pack_fingerprints(_compute_fingerprints(texts))

    return sum_paragraphs(as_column(text))


def update_fingerprint(
    current: ColumnOrName, *, deleted: ColumnOrName, inserted: ColumnOrName
) -> Column:
    """Update the ``current`` fingerprint by removing the ``deleted`` paragraphs and adding the ``inserted`` ones.

    The result equals the fingerprint of the revised text. Nulls are treated as empty.
    """

    @F.arrow_udf("binary")
    def revise_sums(
        fingerprints: pa.Array, deleted_texts: pa.Array, inserted_texts: pa.Array
    ) -> pa.Array:
        lanes = _unpack_fingerprints(fingerprints).copy()
        removed = _compute_fingerprints(deleted_texts)
        added = _compute_fingerprints(inserted_texts)
        for name in FINGERPRINT_DTYPE.names:
            lanes[name] += added[name] - removed[name]
        return _pack_fingerprints(lanes)

    return revise_sums(
        as_column(current),
        as_column(deleted).cast("string"),
        as_column(inserted).cast("string"),
    )


def estimate_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the Tanimoto similarity (0 to 1) of two texts' shingle counts from their fingerprints.

    This is the Jaccard similarity when no shingle repeats. The standard error is about 0.03.
    Equal fingerprints, including two empty ones, give exactly 1.
    """

    @F.arrow_udf("double")
    def tanimoto(left: pa.Array, right: pa.Array) -> pa.Array:
        a = _unpack_fingerprints(left)["signs"]
        b = _unpack_fingerprints(right)["signs"]
        intersection, size_a, size_b = (
            np.einsum("ij,ij->i", x, y, dtype=np.int64)
            for x, y in ((a, b), (a, a), (b, b))
        )
        union = size_a + size_b - intersection
        return pa.array(
            np.where(union > 0, intersection.clip(0) / np.maximum(union, 1), 1.0)
        )

    return tanimoto(as_column(first), as_column(second))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``, preserving all rows and other columns."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint_groups(fingerprinted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate row fingerprints into one ``fingerprint`` per group. Null keys form their own group.

    Use this to compare two copies of a corpus source by source, regardless of ordering or document
    boundaries. Rows are pre-aggregated before each of the two shuffles, so hot keys do not cause skew.
    """
    keyed = fingerprinted.select(F.struct(*by).alias("key"), "fingerprint").withColumn(
        "name", F.to_json("key")
    )
    partial_sums = keyed.sortWithinPartitions("name").mapInArrow(
        _sum_fingerprints_by_key, keyed.schema
    )
    for num_salts in (_FAN_IN, 1):
        shuffled = partial_sums.repartition(
            "name", F.pmod(F.xxhash64("fingerprint"), F.lit(num_salts))
        )
        partial_sums = shuffled.sortWithinPartitions("name").mapInArrow(
            _sum_fingerprints_by_key, keyed.schema
        )
    return partial_sums.select("key.*", "fingerprint")


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return to_bytes(fingerprints.fill_null(_EMPTY_FINGERPRINT))[0].view(
        FINGERPRINT_DTYPE
    )


def _pack_fingerprints(lanes: np.ndarray) -> pa.Array:
    return to_binary_array(lanes, np.arange(len(lanes) + 1))


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    lanes = np.zeros(len(texts), FINGERPRINT_DTYPE)
    offset = 0
    for chunk in chunks(
        [pa.record_batch({"text": texts.cast(pa.large_binary())})], "text"
    ):
        rows = lanes[offset : offset + len(chunk)]
        rows["wide"], rows["signs"] = _sum_paragraph_digests(
            chunk["text"]
        ), _compute_shingle_sketches(chunk["text"])
        offset += len(chunk)
    return lanes


def _sum_paragraph_digests(texts: pa.Array) -> np.ndarray:
    paragraphs = [
        list(filter(None, map(bytes.strip, (text or b"").split(b"\n"))))
        for text in texts.to_pylist()
    ]
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(8 * WIDE_LANES)
        for paragraph in chain.from_iterable(paragraphs)
    )
    return run_sums(
        np.frombuffer(digests, "<u8").reshape(-1, WIDE_LANES),
        lengths_to_offsets(list(map(len, paragraphs))),
    )


def _compute_shingle_sketches(texts: pa.Array) -> np.ndarray:
    """Compute each text's count sketch. Shingles never span lines, so it is the sum of its paragraphs' sketches."""
    data, offsets = to_newline_terminated_bytes(texts)
    starts, ends = word_spans(data)
    word_hashes = hash_spans(data, starts, ends)
    line_ids = np.searchsorted(np.flatnonzero(data == NEWLINE), starts)
    shingle_hashes = word_hashes.copy()
    for lag in range(1, SHINGLE_WORDS):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes[lag:] += word_hashes[:-lag] * (line_ids[lag:] == line_ids[:-lag])

    # Each sketch row uses one byte of the shingle hash to select a lane and a sign.
    num_slots, sketch_rows = 2 * ROW_LANES, []
    slot_offsets = num_slots * offsets_to_run_ids(np.searchsorted(starts, offsets))
    for hash_bytes in (
        mix64(shingle_hashes).view(np.uint8).reshape(-1, 8).T[:SKETCH_ROWS]
    ):
        counts = np.bincount(
            slot_offsets + hash_bytes % num_slots, minlength=num_slots * len(texts)
        ).reshape(-1, ROW_LANES, 2)
        sketch_rows.append((counts[..., 1] - counts[..., 0]).astype(np.int16))
    return np.hstack(sketch_rows)


def _sum_fingerprints_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the fingerprints of consecutive rows with the same ``name``, carrying each batch's last sum over."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        key_offsets = run_offsets(rows["name"].dictionary_encode().indices.to_numpy())
        lanes = _unpack_fingerprints(rows["fingerprint"])
        sums = np.zeros(len(key_offsets) - 1, FINGERPRINT_DTYPE)
        for name in FINGERPRINT_DTYPE.names:
            sums[name] = run_sums(lanes[name], key_offsets)
        aggregated = rows.take(key_offsets[:-1]).set_column(
            1, rows.field(1), _pack_fingerprints(sums)
        )
        yield aggregated[:-1]
        carryover = [aggregated[-1:]]
    yield from carryover
