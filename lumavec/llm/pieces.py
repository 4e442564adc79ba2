"""N-best SentencePiece encoding and decoding.

Text is not normalised and out-of-vocabulary characters use byte fallback, so the round trip is
lossless. Piece ids match the model's and are compatible with the SentencePiece decoder.
"""

import functools
import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.llm.arrays import (
    map_column,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_binary_array,
    to_bytes,
)
from lumavec.llm.lattice import UNREACHABLE_SCORE, SCORE_UNIT, Lattice, Vocabulary
from lumavec.models.files import broadcast_model_file
from lumavec.operators.batches import to_ragged_list_array
from lumavec.operators.sizing import ensure_parallelism

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_SEGMENTATIONS_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "ids array<int>, "
    "segmentations array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>"
)
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PieceCodec:
    """A SentencePiece encoder and decoder backed by a broadcast vocabulary. Create one with ``load_codec``."""

    tables: Broadcast

    def encode(self, documents: DataFrame, n_best: int = 1) -> DataFrame:
        """Replace ``text`` with the ``ids`` of its best segmentation and its n-best ``segmentations``.

        Up to ``n_best`` segmentations are returned, best first. Each has a log-probability ``score``
        and a list of ``edits`` relative to ``ids``, which ``segmentation_ids`` applies. Ties for the best
        go to the segmentation whose last differing piece is longer. Empty text yields one segmentation
        with no pieces, and null text yields nulls. Duplicate rows get identical encodings. Other columns
        pass through unless they share a name with an output column. Empty input yields empty output.
        """
        if n_best < 1:
            raise ValueError(f"n_best must be at least 1, not {n_best}")

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return _encode(Vocabulary(**self.tables.value), texts, n_best)

        return map_column(
            ensure_parallelism(documents, "text"),
            "text",
            encode_batch,
            _ENCODING_SCHEMA,
            _CHUNK_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` into a new ``text`` column.

        A null list yields null text. Control pieces, null ids and out-of-vocabulary ids are skipped,
        and invalid UTF-8 is replaced with U+FFFD. Other columns pass through as in ``encode``.
        """

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            return [ids, _decode(Vocabulary(**self.tables.value), ids)]

        decoded = map_column(
            encoded,
            "ids",
            decode_batch,
            f"ids {dict(encoded.dtypes)['ids']}, text binary",
        )
        return decoded.withColumn(
            "text", F.make_valid_utf8(F.col("text").cast("string"))
        )


def load_codec(spark: SparkSession, model_path: str) -> PieceCodec:
    """Load a unigram or BPE SentencePiece model with byte fallback from any storage that Spark can read."""
    vocabulary = Vocabulary.from_model(
        broadcast_model_file(spark, model_path).content.value
    )
    return PieceCodec(spark.sparkContext.broadcast(vars(vocabulary)))


def segmentation_ids(rank: Column | int) -> Column:
    """Return the ids of an encoded row's segmentation at the 1-based ``rank``, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("segmentations", F.lit(rank) - 1)["edits"]),
        F.col("ids"),
        apply_edit,
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> list[pa.Array]:
    """Encode texts by splitting them at boundaries no piece can cross and segmenting each distinct span once."""
    data, text_offsets = to_bytes(texts.fill_null(""))
    if vocabulary.prefix:
        is_non_empty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_non_empty], ord(vocabulary.prefix))
        text_offsets = text_offsets + lengths_to_offsets(is_non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.take(data[:-1] * np.uint16(256) + data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded_spans = to_binary_array(data, boundaries).dictionary_encode()
    span_ids = encoded_spans.indices.to_numpy()
    span_offsets = np.searchsorted(boundaries, text_offsets)

    distinct_data, distinct_offsets = to_bytes(encoded_spans.dictionary)
    lattice = Lattice(vocabulary, distinct_data, distinct_offsets)
    pieces, piece_offsets, margins = lattice.best_paths()
    piece_counts = np.diff(piece_offsets)[span_ids]
    output_offsets = lengths_to_offsets(piece_counts)
    margins = margins[span_ids]
    scores = run_sums(lattice.forward[distinct_offsets[1:] - 1][span_ids], span_offsets)

    get_paths = functools.cache(lambda span_id: lattice.n_best(span_id, n_best))
    segmentations = []
    for score, (start, end) in zip(scores.tolist(), pairwise(span_offsets.tolist())):
        # The n best segmentations can only differ from the best in the n - 1 spans with the smallest runner-up margin.
        candidates = start + _smallest_margin_indices(margins[start:end], n_best - 1)
        candidate_spans = zip(
            span_ids[candidates].tolist(),
            (output_offsets[candidates] - output_offsets[start]).tolist(),
        )
        segmentations.append(
            _combine_n_best_paths(score, list(candidate_spans), get_paths, n_best)
        )

    null_mask = texts.is_null()
    ids = to_ragged_list_array(
        pieces[concat_ranges(piece_offsets[span_ids], piece_counts)],
        np.diff(output_offsets[span_offsets]),
        null_mask,
    )
    return [
        ids,
        pa.array(
            segmentations,
            _SEGMENTATIONS_TYPE,
            mask=null_mask.to_numpy(zero_copy_only=False),
        ),
    ]


def _smallest_margin_indices(margins: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the smallest margins, breaking ties by index and excluding single-path spans."""
    if not count or not len(margins):
        return np.empty(0, np.int64)
    cutoff = min(
        np.partition(margins, min(count, len(margins)) - 1)[:count].max(),
        -UNREACHABLE_SCORE // 2,
    )
    indices = np.flatnonzero(margins <= cutoff)
    return np.sort(indices[np.argsort(margins[indices], kind="stable")[:count]])


def _combine_n_best_paths(
    score: int, spans: list[tuple[int, int]], get_paths: Callable, n_best: int
) -> list[tuple[float, list]]:
    """Return the n best combinations of paths through ``spans``, given as (span id, first piece offset) pairs."""
    combinations = [(0, [])]
    for span_id, offset in spans:
        (best_score, best_pieces), *alternatives = get_paths(span_id)
        candidates = [
            (
                loss + best_score - alt_score,
                [*edits, (offset, len(best_pieces), pieces)],
            )
            for loss, edits in combinations
            for alt_score, pieces in alternatives
        ]
        combinations = heapq.nsmallest(n_best, combinations + candidates)
    return [((score - loss) * SCORE_UNIT, edits) for loss, edits in combinations]


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    piece_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())
    ids = lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.spellings))
    data, piece_offsets = to_bytes(
        piece_bytes.take(np.where(in_vocabulary, ids, len(vocabulary.spellings)))
    )
    texts = to_binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        ],
    )
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(
        lists.is_null(),
        None,
        pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts),
    )
