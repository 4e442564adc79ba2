"""K-means (Lloyd's algorithm) over all unit vectors of a corpus, training many groups at once.

MLlib's k-means trains one model per job and does not accept initial centroids. Here a single pass
over the data updates every group's model: one model for an index, one per class for splitting
cells, or one per subvector for product quantisation.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.limits import MODEL_BYTES, TILE_BYTES
from lumavec.operators.batches import to_list_array, to_matrix, normalize_rows
from lumavec.operators.corpus import Corpus
from lumavec.operators.scoring import group_indices_by_value
from lumavec.operators.sizing import get_max_model_rows
from lumavec.operators.totals import accumulate_totals
from lumavec.session import limit_arrow_batch_size

# Repeatable training rounds squared distances to this many decimals, so summation order cannot affect the result.
DISTANCE_DECIMALS = 9
_BLOCK_ROWS = 512
# Repartition if a task would otherwise cache more than this multiple of TILE_BYTES in decoded vectors.
_MAX_TILES_PER_TASK = 2.5
_PARTS_SCHEMA = "cell bigint, part bigint, packed binary"

Centroids = dict[int, np.ndarray]


class CellTotals(NamedTuple):
    """Per-cell aggregates of the assigned vectors: count, sum of squared distances, and vector sum."""

    sizes: np.ndarray
    inertia: np.ndarray
    sums: np.ndarray


def nearest_centroid(
    vectors: np.ndarray, centroids: np.ndarray, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it.

    Distances are compared after rounding to ``decimals``, if given. Ties go to the lowest index.
    """
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    partial_dists = vectors @ centroids.T
    partial_dists *= -2
    partial_dists += np.einsum("ij,ij->i", centroids, centroids)
    cells = (
        partial_dists
        if decimals is None
        else (partial_dists + sq_norms[:, None]).round(decimals)
    ).argmin(axis=1)
    return cells, np.maximum(partial_dists[np.arange(len(cells)), cells] + sq_norms, 0)


class TrainingSet:
    """A corpus's unit vectors, cached as packed blocks to avoid decoding them on every iteration.

    Use as a context manager. ``group`` assigns rows to independent models; ``slices`` instead splits
    each vector into that many equal subvectors, with one group for each. Lost blocks are recomputed.
    ``repeatable`` trades the speed of single precision for identical centroids on any cluster.
    """

    def __init__(
        self,
        corpus: Corpus,
        *,
        group: Column | None = None,
        slices: int = 1,
        repeatable: bool = False,
    ):
        if slices < 1 or corpus.dimension % slices:
            raise ValueError(
                f"{corpus.dimension} values cannot be cut into {slices} equal slices"
            )
        dtype, self._decimals = (
            (np.float64, DISTANCE_DECIMALS) if repeatable else (np.float32, None)
        )
        self._width = corpus.dimension // slices
        self._dtype = dtype

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group_id, indices in group_indices_by_value(batch[0]).items():
                    for start in range(0, len(indices), _BLOCK_ROWS):
                        block = normalize_rows(
                            to_matrix(
                                batch[1].take(indices[start : start + _BLOCK_ROWS])
                            )
                        ).astype(dtype)
                        packed = [
                            subvectors.tobytes()
                            for subvectors in np.hsplit(block, slices)
                        ]
                        groups = group_id * slices + np.arange(slices)
                        yield pa.record_batch(
                            {
                                "group": groups,
                                "size": [len(block)] * slices,
                                "packed": packed,
                            }
                        )

        limit_arrow_batch_size(corpus.source.sparkSession)
        rows = _partition_by_decoded_size(
            corpus, corpus.dimension * np.dtype(dtype).itemsize
        )
        rows = rows.select(F.lit(0) if group is None else group, corpus.vector)
        self._blocks = rows.mapInArrow(
            pack_blocks, "group bigint, size bigint, packed binary"
        )

    def __enter__(self) -> "TrainingSet":
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The number of vectors in each group."""
        return dict(self._blocks.groupBy("group").sum("size").collect())

    def seeds(self, counts: Mapping[int, int]) -> Centroids:
        """Sample up to ``counts[group]`` distinct vectors from each group as initial centroids.

        The vectors with the lowest hashes are selected, so the sample is pseudorandom, does not
        depend on the table's physical layout, and counts duplicate vectors once.
        """
        self._require_room(sum(counts.values()))
        fractions = {
            group: (2 * count + 16) / self.sizes[group]
            for group, count in counts.items()
        }
        seeds = {}
        while fractions:
            samples = self._with_low_hashes(fractions)
            seeds |= {
                group: vectors[: counts[group]] for group, vectors in samples.items()
            }
            undersampled = (
                group
                for group in fractions
                if len(seeds.get(group, ())) < counts[group]
            )
            fractions = {
                group: 4 * fractions[group]
                for group in undersampled
                if fractions[group] < 1
            }
        return seeds

    def _with_low_hashes(self, fractions: dict[int, float]) -> Centroids:
        width, dtype = self._width, self._dtype

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            samples = {}
            for batch in batches:
                for group, vectors in _unpack(batch, width, dtype):
                    hashes = _uniform_hashes(vectors)
                    mask = hashes < fractions.get(group, 0)
                    samples |= {
                        (group, hash_value): vector
                        for hash_value, vector in zip(hashes[mask], vectors[mask])
                    }
            if samples:
                groups, hashes = zip(*samples)
                vectors = to_list_array(np.array(list(samples.values()), np.float64))
                yield pa.record_batch(
                    {"group": groups, "hash": hashes, "vector": vectors}
                )

        sampled_df = self._blocks.mapInArrow(
            sample_partition, "group bigint, hash double, vector array<double>"
        )
        table = sampled_df.dropDuplicates(["group", "hash"]).toArrow().sort_by("hash")
        vectors = to_matrix(table["vector"])
        return {
            group: vectors[indices]
            for group, indices in group_indices_by_value(table["group"]).items()
        }

    def assign(self, centroids: Centroids) -> dict[int, CellTotals]:
        """Assign every vector to its nearest centroid and aggregate by cell, in a single pass."""
        if not centroids:
            return {}
        width = self._width
        dtype = self._dtype
        decimals = self._decimals
        end_offsets = np.cumsum([len(cells) for cells in centroids.values()])
        spans = {
            group: slice(end - len(centroids[group]), end)
            for group, end in zip(centroids, end_offsets)
        }
        sc = self._blocks.sparkSession.sparkContext
        centroids_bc = sc.broadcast(
            {group: cells.astype(dtype) for group, cells in centroids.items()}
        )

        def add_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            for group, vectors in _unpack(batch, width, dtype):
                cells, distances = nearest_centroid(
                    vectors, centroids_bc.value[group], decimals
                )
                unique_cells, cells = np.unique(cells, return_inverse=True)
                terms = np.column_stack([np.ones(len(cells)), distances, vectors])
                flat_indices = cells[:, None] * (width + 2) + np.arange(width + 2)
                sums = np.bincount(flat_indices.ravel(), terms.ravel()).reshape(
                    -1, width + 2
                )
                totals.reshape(-1, width + 2)[spans[group]][unique_cells] += sums

        totals = accumulate_totals(
            self._blocks, int(end_offsets[-1]) * (width + 2), add_batch
        ).reshape(-1, width + 2)
        centroids_bc.unpersist()
        return {
            group: CellTotals(totals[span, 0], totals[span, 1], totals[span, 2:])
            for group, span in spans.items()
        }

    def fit(self, centroids: Centroids, iterations: int) -> Centroids:
        """Run Lloyd's algorithm for ``iterations`` steps. Centroids of empty cells are left unchanged."""
        for _ in range(iterations):
            centroids = {
                group: np.divide(
                    sums,
                    sizes[:, None],
                    out=centroids[group].copy(),
                    where=sizes[:, None] > 0,
                )
                for group, (sizes, _, sums) in self.assign(centroids).items()
            }
        return centroids

    def subdivide(
        self, coarse_centroids: np.ndarray, max_centroids: int, iterations: int
    ) -> np.ndarray:
        """Train up to ``max_centroids`` centroids within the coarse cells, allocated in proportion to cell size.

        A cell too large for one task is split into parts. Each part is reduced to weighted
        centroids, which are then clustered in turn (Guha et al., 2003).
        """
        self._require_room(max_centroids)
        width = self._width
        dtype = self._dtype
        sizes = self.assign({0: coarse_centroids})[0].sizes
        cumulative_extra = np.floor(
            (max_centroids - np.count_nonzero(sizes)) * sizes.cumsum() / sizes.sum()
        )
        cell_k = 1 + np.diff(cumulative_extra, prepend=0).astype(int)
        part_rows = max(
            TILE_BYTES.of(self._blocks.sparkSession) // (8 * width),
            2 * int(cell_k.max()),
        )
        cell_parts = np.ceil(sizes / part_rows).astype(int)

        def assign_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                vectors
                for batch in batches
                for _, vectors in _unpack(batch, width, dtype)
            )
            for block_index, vectors in enumerate(
                blocks, start=hash((TaskContext.get().partitionId(),))
            ):
                members = group_indices_by_value(
                    pa.array(
                        nearest_centroid(vectors, coarse_centroids.astype(dtype))[0]
                    )
                )
                weighted = np.column_stack([np.ones(len(vectors), dtype), vectors])
                packed = [weighted[indices].tobytes() for indices in members.values()]
                part_ids = [
                    block_index % int(max(cell_parts[cell], 1)) for cell in members
                ]
                yield pa.record_batch(
                    {"cell": list(members), "part": part_ids, "packed": packed}
                )

        def cluster_part(part: pa.Table) -> pa.Table:
            weighted = np.frombuffer(
                b"".join(part["packed"].to_pylist()), dtype
            ).reshape(-1, 1 + width)
            centroids = _weighted_kmeans(
                weighted, cell_k[part["cell"][0].as_py()], iterations
            )
            return part[:1].set_column(
                2, "packed", pa.array([centroids.astype(dtype).tobytes()])
            )

        parts_df = self._blocks.mapInArrow(assign_parts, _PARTS_SCHEMA)
        num_parts = cell_parts.max()
        fan_in = part_rows // int(cell_k.max())
        while num_parts > 1:
            parts_df = parts_df.groupBy("cell", "part").applyInArrow(
                cluster_part, _PARTS_SCHEMA
            )
            parts_df = parts_df.withColumn("part", F.expr(f"part div {fan_in}"))
            num_parts = -(-num_parts // fan_in)
        result = (
            parts_df.groupBy("cell")
            .applyInArrow(cluster_part, _PARTS_SCHEMA)
            .toArrow()
            .sort_by("cell")
        )
        return np.frombuffer(b"".join(result["packed"].to_pylist()), dtype).reshape(
            -1, 1 + width
        )[:, 1:]

    def _require_room(self, num_centroids: int) -> None:
        if num_centroids > get_max_model_rows(self._blocks.sparkSession, self._width):
            raise ValueError(
                f"{num_centroids} centroids are more than {MODEL_BYTES.setting} lets a task hold"
            )


def _partition_by_decoded_size(corpus: Corpus, row_bytes: int) -> DataFrame:
    """Repartition the rows, if needed, by decoded vector size, which can be many times the size on disk."""
    spark = corpus.source.sparkSession
    tiles = corpus.source.count() * row_bytes / TILE_BYTES.of(spark)
    cores = spark.sparkContext.defaultParallelism
    if (
        tiles <= _MAX_TILES_PER_TASK
        or tiles <= _MAX_TILES_PER_TASK * corpus.source.rdd.getNumPartitions()
    ):
        return corpus.rows
    return corpus.rows.repartition(cores * math.ceil(tiles / cores), *corpus.key)


def _weighted_kmeans(weighted: np.ndarray, k: int, iterations: int) -> np.ndarray:
    """Cluster ``[weight, *vector]`` rows into at most ``k`` rows of the same form, with k-means++ initialisation."""
    blocks = np.split(weighted[:, 1:], range(_BLOCK_ROWS, len(weighted), _BLOCK_ROWS))
    hashes = np.concatenate(
        [_uniform_hashes(np.ascontiguousarray(block)) for block in blocks]
    )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse, weighted[:, 0])
    vectors = weighted[first_indices, 1:]
    rng = np.random.default_rng(0)
    seeds = [0]
    distances = nearest_centroid(vectors, vectors[:1])[1]
    while (
        len(seeds) < min(k, len(vectors))
        and (sampling_weights := weights * distances).any()
    ):
        seeds.append(
            rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
        )
        distances = np.minimum(
            distances, nearest_centroid(vectors, vectors[seeds[-1:]])[1]
        )
    centroids = vectors[seeds]
    for _ in range(max(iterations, 1)):
        cells = nearest_centroid(vectors, centroids)[0]
        member_weights = (np.unique(cells)[:, None] == cells) * weights.astype(
            vectors.dtype
        )
        centroids = member_weights @ vectors / member_weights.sum(axis=1, keepdims=True)
    return np.column_stack([member_weights.sum(axis=1), centroids])


def _unpack(
    batch: pa.RecordBatch, width: int, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for group, packed in zip(batch["group"].to_pylist(), batch["packed"]):
        yield group, np.frombuffer(packed.as_buffer(), dtype).reshape(-1, width)


def _uniform_hashes(vectors: np.ndarray) -> np.ndarray:
    """Return a multiply-add hash of each row's bits, scaled to [0, 1)."""
    words = vectors.view(np.uint32)
    multipliers = np.random.default_rng(0).integers(
        1 << 64, size=words.shape[1], dtype=np.uint64
    ) | np.uint64(1)
    return (words @ multipliers >> np.uint64(11)) / float(1 << 53)
