"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with a calibrated probe count.

The tree is small enough to broadcast. The vectors stay in a DataFrame, sharded by adjacent leaves. Each query
traverses the tree, is shuffled to the shards holding the leaves it probes, and is scored against only those leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lumavec.limits import IntConfig
from lumavec.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from lumavec.llm.kmeans_tree import (
    KMeansTree,
    to_unit_vectors,
    build_kmeans_tree,
    count_rows_by_leaf,
    to_scaled_matrix,
)
from lumavec.operators.batches import (
    to_contiguous_array,
    derive_columns,
    to_ragged_list_array,
    normalize_rows,
)
from lumavec.operators.sizing import broadcast_if_small, ensure_parallelism
from lumavec.workspace import stored

# Approximate number of a shard's vectors, and of its queries, held in memory at a time.
SHARD_ROWS = IntConfig("spark.lumavec.shardRows", 4096)

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "leaf": pa.int64(),
        "score": pa.float64(),
    }
)
_MAX_SCORES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeIndex:
    """A vector index: the ``entries`` ``(id, vector, leaf)`` and a broadcast of the tree and its per-leaf row counts."""

    entries: DataFrame
    shared: Broadcast

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int
    ) -> int:
        """Return the number of leaves to probe, increased until a sample of the queries reaches the target ``recall``.

        The ground truth comes from a brute-force scan of all entries. Unless the sample includes every
        query, its recall must exceed the target by two standard errors.
        """
        sample = queries.orderBy(F.xxhash64("id"), "id").limit(sample_queries).toArrow()
        ground_truth = self._true_neighbours(sample, k)
        if not ground_truth:
            return 1
        nodes, leaf_sizes = self.shared.value
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        probes_needed = np.zeros(len(ground_truth), np.int64)
        leaf_ranks = np.zeros(len(leaf_sizes), np.int64)
        for query_id, unit_vector in zip(
            sample["id"].to_pylist(), to_unit_vectors(sample["vector"])
        ):
            probe_order = list(KMeansTree(*nodes).best_bins_first(unit_vector))
            leaf_ranks[probe_order] = np.arange(1, len(probe_order) + 1)
            probes_needed[query_ids == query_id] = leaf_ranks[
                leaves[query_ids == query_id]
            ]

        query_indices = np.unique(query_ids, return_inverse=True)[1]
        unsampled_fraction = 1 - len(sample) / queries.count()
        num_probes = 1
        while True:
            recalls = np.bincount(
                query_indices, probes_needed <= num_probes
            ) / np.bincount(query_indices)
            if (
                recalls.mean()
                - 2 * math.sqrt(unsampled_fraction * recalls.var() / len(recalls))
                >= recall
            ):
                return num_probes
            num_probes = math.ceil(1.1 * num_probes)

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return the top ``k`` hits per query ``(id, vector)``, probing ``num_probes`` leaves, or more to reach ``k`` hits."""
        shard_rows = SHARD_ROWS.of(queries.sparkSession)
        first_shards, shard_counts = _assign_shards(self.shared.value[1], shard_rows)
        layout = pa.table(
            {
                "leaf": range(len(first_shards)),
                "first": first_shards,
                "count": shard_counts,
            }
        )
        sharded_entries = self.entries.join(
            F.broadcast(queries.sparkSession.createDataFrame(layout)), "leaf"
        )
        sharded_entries = sharded_entries.withColumn(
            "shard", F.col("first") + F.pmod(F.xxhash64("id"), F.col("count"))
        )

        routed_queries = stored(self._visits(queries, k, num_probes, shard_rows))
        # Salt hot shards: split their queries into blocks and replicate their entries to each block.
        block_counts = routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / shard_rows).alias("blocks")
        )
        block_counts = broadcast_if_small(stored(block_counts))
        query_block = F.pmod(F.xxhash64("id"), "blocks")
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        left = routed_queries.join(block_counts, "shard").select(
            "shard", query_block.alias("block"), "id", "vector", "leaves"
        )
        right = sharded_entries.join(block_counts, "shard").select(
            "shard", all_blocks.alias("block"), "id", "vector", "leaf"
        )

        def search_block(block_queries: pa.Table, block_entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _compute_top_k_hits(block_queries, block_entries.sort_by("leaf"), k),
                _HITS_SCHEMA,
            )

        blocks = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
        hits = blocks.applyInArrow(search_block, from_arrow_schema(_HITS_SCHEMA))
        return _rank_top_k(hits, k).select("query_id", "rank", "id", "score")

    def _visits(
        self, queries: DataFrame, k: int, num_probes: int, shard_rows: int
    ) -> DataFrame:
        """Route queries to shards, returning one row per query and shard with the leaves to probe there."""
        tree_broadcast = self.shared
        column_names = ["id", "vector", "shard", "leaves"]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes, leaf_sizes = tree_broadcast.value
            tree = KMeansTree(*nodes)
            sizes = leaf_sizes.tolist()
            layout = _assign_shards(leaf_sizes, shard_rows)
            for batch in batches:
                for chunk in pa.table(batch).to_batches(1 + shard_rows // num_probes):
                    probe_lists = (
                        _select_probe_leaves(tree, sizes, vector, num_probes, k)
                        for vector in to_unit_vectors(chunk["vector"])
                    )
                    routes = [
                        _group_leaves_by_shard(leaves, *layout)
                        for leaves in probe_lists
                    ]
                    repeated_queries = chunk.take(
                        np.repeat(np.arange(len(chunk)), list(map(len, routes)))
                    )
                    yield pa.record_batch(
                        repeated_queries.columns + pa.concat_batches(routes).columns,
                        names=column_names,
                    )

        return ensure_parallelism(queries, "id").mapInArrow(
            route_queries,
            "id long, vector array<double>, shard long, leaves array<long>",
        )

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        queries = self.entries.sparkSession.sparkContext.broadcast(sample)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _compute_top_k_hits(queries.value, pa.table(batch), k)

        return _rank_top_k(
            self.entries.mapInArrow(scan_partition, from_arrow_schema(_HITS_SCHEMA)), k
        ).toArrow()


def index_vectors(
    vectors: DataFrame, dimension: int, *, branching: int, node_sample: int
) -> TreeIndex:
    """Build a k-means tree over the rows ``(id, vector)`` and assign each row to a leaf."""
    sc = vectors.sparkSession.sparkContext
    tree = build_kmeans_tree(
        vectors, dimension, branching=branching, node_sample=node_sample
    )
    nodes = sc.broadcast(tuple(tree))

    def assign_leaves(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [KMeansTree(*nodes.value).leaves_of(to_unit_vectors(batch["vector"]))]

    entries = stored(
        derive_columns(vectors, lambda: assign_leaves, "leaf long", batch_size=8192)
    )
    return TreeIndex(
        entries, sc.broadcast((tuple(tree), count_rows_by_leaf(entries, tree)))
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.95,
    branching: int = 16,
    node_sample: int = 8192,
    sample_queries: int = 256,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, as ``(query_id, rank, vec_id, score)``.

    Both DataFrames need ``vec_id`` and ``embedding``; extra columns are ignored. A query never matches
    its own id. The score is the exact cosine similarity, with ties going to the smaller id. Each tree node
    is fitted on about ``node_sample`` rows, and ``sample_queries`` queries are used to calibrate for ``recall``.

    A row is dropped if its id is null, or if its vector is null, is zero, contains a null or non-finite
    value, or differs from the most common dimension in ``vectors``. Duplicate ids keep the lexicographically
    smallest vector. A query with fewer than ``k`` candidates gets them all, and empty input gives empty output.
    """
    if k < 1 or branching < 2 or not 0 < recall <= 1:
        raise ValueError(
            "a search needs k of at least 1, branching of at least 2 and a recall in (0, 1]"
        )
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("vector").alias("dimension"))
        .count()
    )
    dimension = (dimension_counts.orderBy(F.desc("count"), "dimension").first() or [1])[
        0
    ]

    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(df)
            .where(F.size("vector") == dimension)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )

    # Duplicate vectors tie for every query, so only their k + 1 smallest ids can appear in a result.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = stored(
        clean_and_deduplicate(vectors)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    index = index_vectors(
        candidates, dimension, branching=branching, node_sample=node_sample
    )
    queries = stored(clean_and_deduplicate(queries))
    hits = index.search(queries, k, index.calibrate(queries, k, recall, sample_queries))
    return hits.withColumnRenamed("id", "vec_id")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).dropna()
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    # The NaN check also drops vectors with a null element, because array_contains returns null for them.
    return vectors.where(
        ~F.array_contains("vector", math.nan) & (max_abs > 0) & (max_abs < math.inf)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _assign_shards(
    leaf_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Small leaves share a shard; large leaves span several."""
    return lengths_to_offsets(leaf_sizes)[:-1] // shard_rows, np.maximum(
        leaf_sizes // shard_rows, leaf_sizes > 0
    )


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: list[int],
    unit_vector: np.ndarray,
    num_probes: int,
    k: int,
) -> np.ndarray:
    leaves, num_candidates = [], 0
    for leaf in tree.best_bins_first(unit_vector):
        leaves.append(leaf)
        num_candidates += leaf_sizes[leaf]
        if len(leaves) >= num_probes and num_candidates > k:
            break
    return np.sort(leaves)


def _group_leaves_by_shard(
    leaves: np.ndarray, first_shards: np.ndarray, shard_counts: np.ndarray
) -> pa.RecordBatch:
    shards = concat_ranges(first_shards[leaves], shard_counts[leaves])
    offsets = run_offsets(shards)
    shard_leaves = to_ragged_list_array(
        np.repeat(leaves, shard_counts[leaves]), np.diff(offsets)
    )
    return pa.record_batch({"shard": shards[offsets[:-1]], "leaves": shard_leaves})


def _compute_top_k_hits(
    queries: pa.Table, entries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries within its ``leaves``, or among all entries if that column is absent."""
    vectors = to_scaled_matrix(entries["vector"])
    ids = entries["id"].to_numpy()
    leaves = entries["leaf"].to_numpy()
    unit_vectors = normalize_rows(vectors)
    for batch in (
        queries.to_batches(1 + _MAX_SCORES_PER_BATCH // len(entries)) if entries else []
    ):
        query_vectors = to_scaled_matrix(batch["vector"])
        query_ids = batch["id"].to_numpy()
        if "leaves" in batch.column_names:
            approx_scores = _score_probed_leaves(
                normalize_rows(query_vectors),
                to_contiguous_array(batch["leaves"]),
                unit_vectors,
                leaves,
            )
        else:
            approx_scores = normalize_rows(query_vectors) @ unit_vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        cutoffs = np.partition(approx_scores, -min(k, len(entries)), axis=1)[
            :, [-min(k, len(entries))]
        ]
        query_idx, entry_idx = np.nonzero(
            (approx_scores >= cutoffs - _ROUNDING_TOLERANCE) & (approx_scores > -np.inf)
        )

        # Matmul rounding depends on a pair's position in the matrix, so rescore to give equal pairs equal scores.
        scores = np.zeros(len(entry_idx))
        for chunk in np.array_split(
            np.arange(len(entry_idx)),
            1 + len(entry_idx) * vectors.shape[1] // _MAX_SCORES_PER_BATCH,
        ):
            a = query_vectors[query_idx[chunk]]
            b = vectors[entry_idx[chunk]]
            scores[chunk] = (a * b).sum(axis=1) / (
                np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            )
        top_k = np.lexsort((ids[entry_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        yield pa.record_batch(
            [
                query_ids[query_idx[top_k]],
                ids[entry_idx[top_k]],
                leaves[entry_idx[top_k]],
                scores[top_k],
            ],
            schema=_HITS_SCHEMA,
        )


def _score_probed_leaves(
    queries: np.ndarray,
    probe_lists: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return query-vector dot products within probed leaves and -inf elsewhere. ``vectors`` must be sorted by leaf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probed_leaves = probe_lists.flatten().to_numpy()
    order = np.argsort(probed_leaves, kind="stable")
    probed_leaves = probed_leaves[order]
    query_idx = np.repeat(np.arange(len(queries)), probe_lists.value_lengths())[order]
    for start, end in pairwise(run_offsets(probed_leaves)):
        leaf_slice = slice(
            *np.searchsorted(leaves, [probed_leaves[start], probed_leaves[start] + 1])
        )
        scores[query_idx[start:end], leaf_slice] = (
            queries[query_idx[start:end]] @ vectors[leaf_slice].T
        )
    return scores
