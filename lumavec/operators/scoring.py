"""Executor-side scoring, filtering and top-k selection for blocks of queries and candidates."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumavec.functions.vectors import SCORE_DECIMALS, validate_metric
from lumavec.operators.batches import to_contiguous_array, row_norms, to_matrix

# Sentinel score for pairs that must not be returned.
EXCLUDED_SCORE = -np.inf
# Thresholds, in bytes and in blocks, above which a task merges its buffered hits.
_SMALLEST_MERGE, _MOST_PIECES = 1 << 21, 1 << 10
# Below this many pairs per block, scoring them all is cheaper than prefiltering.
_MIN_PREFILTER_PAIRS = 1 << 16
# Pruning copies the block, which is not worthwhile if more than this fraction of the pairs remains.
_PRUNING_THRESHOLD = 0.8


@dataclass(frozen=True)
class Block:
    """A batch of rows, with their vectors as a matrix and the L2 norm of each vector."""

    rows: pa.Table
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(
        cls,
        table: pa.Table,
        vector: str,
        decode: Callable[[pa.ChunkedArray], np.ndarray] = to_matrix,
    ) -> "Block":
        vectors = decode(table[vector])
        return cls(
            table.drop_columns(vector).combine_chunks(), vectors, row_norms(vectors)
        )

    def __len__(self) -> int:
        return len(self.vectors)

    @cached_property
    def directions(self) -> np.ndarray:
        """Unit vectors in float32; NaN where the norm is too small or too large to normalize reliably."""
        safe_norms = np.where(
            (self.norms > 1e-100) & (self.norms < 1e100), self.norms, np.nan
        )
        return np.multiply(
            self.vectors,
            1 / safe_norms[:, None],
            out=np.empty(self.vectors.shape, np.float32),
        )

    def take(self, indices: np.ndarray) -> "Block":
        return Block(
            self.rows.take(indices), self.vectors[indices], self.norms[indices]
        )

    def slices(self, size: int) -> Iterator["Block"]:
        for start in range(0, len(self), size):
            span = slice(start, start + size)
            yield Block(self.rows[span], self.vectors[span], self.norms[span])


def group_indices_by_value(column: pa.Array | pa.ChunkedArray) -> dict[Any, np.ndarray]:
    """Map each distinct value of a column, including null, to its row indices in ascending order."""
    encoded = pc.dictionary_encode(to_contiguous_array(column), null_encoding="encode")
    codes = encoded.indices.to_numpy()
    indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), indices))


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores for comparison. This is the NumPy counterpart of ``functions.vectors.rounded_score``."""
    return scores.round(SCORE_DECIMALS)


def score_block(queries: Block, candidates: Block, metric: str) -> np.ndarray:
    """Compute the score matrix, one row per query, with a single float64 matrix multiplication."""
    scores = queries.vectors @ candidates.vectors.T
    if validate_metric(metric) == "l2":
        return -_l2_distances(queries, candidates, scores)
    if metric != "dot":
        scores /= np.where(candidates.norms > 0, candidates.norms, 1)
    if metric == "cosine":
        scores /= np.where(queries.norms > 0, queries.norms, 1)[:, None]
    return scores


def _l2_distances(
    queries: Block, candidates: Block, dot_products: np.ndarray
) -> np.ndarray:
    sq_norm_sums = queries.norms[:, None] ** 2 + candidates.norms**2
    sq_distances = sq_norm_sums - 2 * dot_products
    # The subtraction suffers catastrophic cancellation for nearly equal vectors, so compute those distances directly.
    is_close = sq_distances < 1e-6 * sq_norm_sums
    for row in np.flatnonzero(is_close.any(axis=1)):
        sq_distances[row, is_close[row]] = (
            row_norms(candidates.vectors[is_close[row]] - queries.vectors[row]) ** 2
        )
    return np.sqrt(sq_distances)


def exclude_unmatched(
    scores: np.ndarray, conditions: pa.ChunkedArray, candidates: pa.Table
) -> None:
    """Mask, in place, the scores of candidates that fail any of the query's ``(column, low, high)`` conditions."""
    np.putmask(scores, _unmatched_mask(conditions, candidates), EXCLUDED_SCORE)


def _unmatched_mask(conditions: pa.ChunkedArray, candidates: pa.Table) -> np.ndarray:
    conditions = to_contiguous_array(conditions)
    parent_idx = pc.list_parent_indices(conditions).to_numpy()
    ranges = conditions.flatten()
    unmatched = np.zeros((len(conditions), len(candidates)), bool)
    for column, indices in group_indices_by_value(ranges.field("column")).items():
        query_idx, group_starts = np.unique(parent_idx[indices], return_index=True)
        lower_bounds = np.maximum.reduceat(
            ranges.field("low").to_numpy()[indices], group_starts
        )[:, None]
        upper_bounds = np.minimum.reduceat(
            ranges.field("high").to_numpy()[indices], group_starts
        )[:, None]
        values = candidates[column].fill_null(0).to_numpy()
        is_null = candidates[column].is_null().to_numpy()
        unmatched[query_idx] |= (
            is_null | (values < lower_bounds) | (values > upper_bounds)
        )
    return unmatched


def prefilter_pairs(
    queries: Block, candidates: Block, metric: str, thresholds: np.ndarray
) -> tuple[Block, Block]:
    """Prune queries and candidates with no pair that passes the query's filter and could reach its score threshold.

    Row order is preserved. Float32 cosines cost a third as much as exact scores. A pair is pruned only
    if it misses the threshold by more than the worst-case rounding error, so no hit is lost.
    """
    if len(queries) * len(candidates) < _MIN_PREFILTER_PAIRS:
        return queries, candidates
    excluded = np.zeros((len(queries), len(candidates)), bool)
    if "conditions" in queries.rows.column_names:
        excluded = _unmatched_mask(queries.rows["conditions"], candidates.rows)
        query_idx, candidate_idx = _unmasked_indices(excluded)
        if len(query_idx) * len(candidate_idx) < _PRUNING_THRESHOLD * excluded.size:
            queries = queries.take(query_idx)
            candidates = candidates.take(candidate_idx)
            thresholds = thresholds[query_idx]
            excluded = excluded[query_idx][:, candidate_idx]
    if metric in ("projection", "cosine") and (thresholds > EXCLUDED_SCORE).any():
        excluded |= _below_threshold_mask(queries, candidates, metric, thresholds)
    query_idx, candidate_idx = _unmasked_indices(excluded)
    if len(query_idx) * len(candidate_idx) > _PRUNING_THRESHOLD * excluded.size:
        return queries, candidates
    return queries.take(query_idx), candidates.take(candidate_idx)


def _below_threshold_mask(
    queries: Block, candidates: Block, metric: str, thresholds: np.ndarray
) -> np.ndarray:
    error_bound = (queries.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    # Comparisons with NaN are false, so pairs with a vector that cannot be normalized are never pruned.
    with np.errstate(all="ignore"):
        min_cosines = (thresholds - 2 * 10.0**-SCORE_DECIMALS) / (
            queries.norms if metric == "projection" else 1
        ) - error_bound
        return (
            queries.directions @ candidates.directions.T
            < min_cosines.astype(np.float32)[:, None]
        )


def _unmasked_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(~mask.all(axis=1))
    return rows, np.flatnonzero(~mask[rows].all(axis=0))


def top_k_indices(
    scores: np.ndarray,
    counts: np.ndarray,
    thresholds: np.ndarray | float = EXCLUDED_SCORE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``counts`` scores, not sorted by score.

    Ties are broken by the lower column index. Scores below a row's threshold are ignored, which lets
    most rows skip the selection step entirely.
    """
    num_cols = scores.shape[1]
    # A score just below the threshold may still tie with it after rounding.
    min_scores = np.maximum(
        thresholds - 2 * 10.0**-SCORE_DECIMALS, np.nextafter(EXCLUDED_SCORE, 0)
    )
    keep_mask = scores >= np.reshape(min_scores, (-1, 1))
    rows_over_limit = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > counts)
    for k in np.unique(counts[rows_over_limit]):
        rows = rows_over_limit[counts[rows_over_limit] == k]
        rounded = round_scores(scores[rows])
        cutoffs = np.partition(rounded, num_cols - k, axis=1)[:, [num_cols - k]]
        selected = rounded >= cutoffs
        excess_ties = np.count_nonzero(selected, axis=1) - k
        for row in np.flatnonzero(excess_ties):
            selected[
                row, np.flatnonzero(rounded[row] == cutoffs[row])[-excess_ties[row] :]
            ] = False
        keep_mask[rows] = selected
    return np.divmod(np.flatnonzero(keep_mask), num_cols)


class TopKAccumulator:
    """Track each query's top hits across all the candidate blocks that a task processes."""

    def __init__(self, key: Sequence[str], columns: Sequence[str], score: str):
        self._columns, self._score = list(columns), score
        self._order = [
            ("_slot", "ascending"),
            ("_rounded", "descending"),
            *((name, "ascending") for name in key),
        ]
        # Per-query score threshold: at least ``num_results`` hits are known to score this high.
        self._floors = np.empty(0)
        self._pieces: list[pa.Table] = []
        self._merged_bytes = self.bytes = 0

    def floors(self, queries: Block) -> np.ndarray:
        """Return the minimum score that a new hit must reach for each query."""
        slots = queries.rows["_slot"].to_numpy()
        if slots.max() >= len(self._floors):
            self._floors = np.pad(
                self._floors, (0, slots.max() + 1), constant_values=EXCLUDED_SCORE
            )
        return self._floors[slots]

    def add(self, queries: Block, candidates: Block, scores: np.ndarray) -> None:
        """Buffer the top hits from one block's score matrix."""
        query_idx, candidate_idx = top_k_indices(
            scores, queries.rows["num_results"].to_numpy(), self.floors(queries)
        )
        query_cols = ["_slot", "query_id", "num_results"]
        top_scores = scores[query_idx, candidate_idx]
        arrays = queries.rows.select(query_cols).take(query_idx).columns
        arrays += [
            *candidates.rows.select(self._columns).take(candidate_idx).columns,
            top_scores,
            round_scores(top_scores),
        ]
        self._keep(
            pa.table(
                arrays, names=[*query_cols, *self._columns, self._score, "_rounded"]
            )
        )
        if (
            self.bytes > max(_SMALLEST_MERGE, 3 * self._merged_bytes)
            or len(self._pieces) > _MOST_PIECES
        ):
            self._keep(self._merged())
            self._merged_bytes = self.bytes

    def drain(self) -> Iterator[pa.Table]:
        """Yield the merged hits and clear the buffer."""
        if self._pieces:
            yield self._merged().drop_columns(["_slot", "_rounded"])

    def _keep(self, hits: pa.Table) -> None:
        self._pieces.append(hits)
        self.bytes += hits.get_total_buffer_size()
        slots = hits["_slot"].to_numpy()
        group_starts = np.flatnonzero(np.diff(slots, prepend=-1))
        is_full = (
            np.diff(group_starts, append=len(slots))
            == hits["num_results"].to_numpy()[group_starts]
        )
        min_scores = np.minimum.reduceat(hits[self._score].to_numpy(), group_starts)
        np.maximum.at(self._floors, slots[group_starts][is_full], min_scores[is_full])

    def _merged(self) -> pa.Table:
        hits = pa.concat_tables(self._pieces).combine_chunks()
        is_single_table, self._pieces, self.bytes = len(self._pieces) == 1, [], 0
        if is_single_table:
            return hits
        order = pc.sort_indices(hits, self._order).to_numpy()
        slots = hits["_slot"].to_numpy()[order]
        ranks = np.arange(len(order)) - np.searchsorted(slots, slots)
        return hits.take(order[ranks < hits["num_results"].to_numpy()[order]])
