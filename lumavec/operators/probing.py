"""Approximate nearest neighbor search that scores only the cells closest to each query.

Implements the inverted file (IVF) index of Jégou, Douze and Schmid, "Product Quantization for Nearest
Neighbor Search" (2011), as a join on the cell ID. Scores of returned hits are always exact.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.vectors import is_well_formed
from lumavec.operators.batches import to_matrix
from lumavec.operators.cells import train_centroids, square_root_cells, with_cells
from lumavec.operators.corpus import Corpus
from lumavec.operators.joins import semi_join
from lumavec.operators.nearest import Anchors, anchors_from_matrix, with_nearest_anchors
from lumavec.operators.search import (
    DEFAULT_NUM_RESULTS,
    SCORE_COLUMN,
    best_of_lists,
    get_query_broadcast_limit,
    top_k,
    prepare_queries,
)
from lumavec.workspace import materialize

# Multiplier applied to ``n_probe`` for queries that need another round of probing.
PROBE_EXPANSION_FACTOR = 4
NUM_TUNING_QUERIES = 256
DEFAULT_RECALL = 0.96

logger = logging.getLogger(__name__)


def batch_cells(vectors: int) -> int:
    """Return the number of cells for a large batch of queries.

    Each query is replicated to every cell it probes, so this uses fewer, larger cells.
    """
    return math.ceil(square_root_cells(vectors) / 2)


def default_probe_count(num_cells: int) -> int:
    """Return a default ``n_probe`` that gives high recall on clustered vectors."""
    return math.ceil(1.5 * math.sqrt(num_cells))


def with_probes(
    queries: DataFrame, centroids: Anchors, n_probe: int, dimension: int
) -> DataFrame:
    """Add a ``groups`` column with each query's ``n_probe`` nearest cells, nearest first."""
    valid_queries = queries.filter(is_well_formed("query_vector", dimension))
    matched = with_nearest_anchors(
        Corpus(valid_queries, ("query_id",), "query_vector", dimension, checked=True),
        centroids,
        n_probe,
    )
    return matched.withColumnRenamed("nearest", "groups").drop("cosines")


def probe_search(
    queries: DataFrame,
    corpus: Corpus,
    centroids: Anchors,
    n_probe: int,
    k: int = DEFAULT_NUM_RESULTS,
    *,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Run an approximate ``top_k`` over a corpus with a ``cell`` column. Every query still gets a full result list.

    Filters are applied within the probed cells, so the matching hits may be far from the query. Each query
    therefore probes more cells until it has enough hits and, if it is filtered, all of them lie in the
    nearer half of the probed cells.
    """
    if n_probe < 1:
        raise ValueError(f"n_probe must be at least 1, not {n_probe}")
    num_cells = (
        centroids.num_rows if isinstance(centroids, pa.Table) else centroids.count()
    )
    output_cols = [*dict.fromkeys([*corpus.key, *columns]), SCORE_COLUMN]
    num_probed = 0
    final_hits = []
    partial_hits = []
    queries = materialize(
        with_probes(prepare_queries(queries, k), centroids, n_probe, corpus.dimension)
    )
    num_pending, max_results = queries.agg(
        F.count("*"), F.coalesce(F.max("num_results"), F.lit(k))
    ).first()
    has_filter = (
        F.size("conditions") > 0 if "conditions" in queries.columns else F.lit(False)
    )
    while True:
        next_probes = queries.withColumn(
            "groups", F.slice("groups", num_probed + 1, n_probe)
        )
        many_queries = num_pending > get_query_broadcast_limit(corpus)
        hits = top_k(
            next_probes,
            corpus,
            columns=[*columns, "cell"],
            within="cell",
            many_queries=many_queries,
        ).drop("rank")
        hits = reduce(DataFrame.unionByName, partial_hits, hits).join(
            queries, "query_id"
        )
        is_near = ~has_filter | (
            2 * F.array_position("groups", F.col("cell")) <= n_probe + 1
        )
        hits = hits.select(
            *dict.fromkeys(["query_id", "num_results", "cell", *output_cols]),
            is_near.alias("_near"),
        )
        hits = materialize(best_of_lists(hits, max_results, corpus.key))

        near_counts = hits.groupBy("query_id", "num_results").agg(
            F.count_if("_near").alias("_near")
        )
        pending_ids = queries.select("query_id").join(
            near_counts.filter("_near = num_results"), "query_id", "left_anti"
        )
        pending_ids = materialize(pending_ids.filter(F.lit(n_probe < num_cells)))
        if not (num_pending := pending_ids.count()):
            return reduce(DataFrame.unionByName, final_hits, hits).select(
                "query_id", "rank", *output_cols
            )
        final_hits.append(hits.join(pending_ids, "query_id", "left_anti"))
        partial_hits = [
            hits.join(pending_ids, "query_id", "left_semi").drop(
                "rank", "num_results", "_near"
            )
        ]
        num_probed = n_probe
        n_probe = PROBE_EXPANSION_FACTOR * n_probe
        pending_queries = semi_join(queries.drop("groups"), pending_ids, ["query_id"])
        queries = materialize(
            with_probes(pending_queries, centroids, n_probe, corpus.dimension)
        )


def tune_probes(
    queries: DataFrame,
    corpus: Corpus,
    centroids: pa.Table,
    recall: float,
    k: int = DEFAULT_NUM_RESULTS,
    tuning_queries: int = NUM_TUNING_QUERIES,
) -> int:
    """Return the smallest initial ``n_probe`` that reaches ``recall``. ``centroids`` must be numbered from 0.

    Recall is measured with one exact search of the whole corpus for ``tuning_queries`` unfiltered
    queries, sampled by hash. Filtered queries expand their own probes at search time.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    if recall == 1:
        return max(1, centroids.num_rows)
    unfiltered = (
        queries.filter(F.size("conditions") == 0).drop("conditions")
        if "conditions" in queries.columns
        else queries
    )
    sample_ids = (
        unfiltered.select("query_id")
        .orderBy(F.xxhash64("query_id"))
        .limit(tuning_queries)
    )
    sample = prepare_queries(
        unfiltered.join(F.broadcast(sample_ids), "query_id"), k
    ).drop("query_id")
    sample = sample.filter(is_well_formed("query_vector", corpus.dimension)).toArrow()
    indexed_sample = sample.append_column("query_id", pa.arange(0, sample.num_rows))
    hits = top_k(
        queries.sparkSession.createDataFrame(indexed_sample), corpus, columns=["cell"]
    )
    # At most one row per sampled query and cell.
    hit_counts = hits.groupBy("query_id", "cell").count().toArrow()
    if not hit_counts:
        return max(1, default_probe_count(centroids.num_rows))
    # A hit is found once its cell is probed, so count the hits by their cell's rank in the query's probe order.
    similarities = to_matrix(sample["query_vector"]) @ to_matrix(centroids["vector"]).T
    cell_ranks = (-similarities).argsort(axis=1, kind="stable").argsort(axis=1)
    hits_by_rank = np.bincount(
        cell_ranks[hit_counts["query_id"].to_numpy(), hit_counts["cell"].to_numpy()],
        hit_counts["count"].to_numpy(),
    )
    return int(np.searchsorted(hits_by_rank.cumsum(), recall * hits_by_rank.sum())) + 1


class CellSearch:
    """A corpus clustered into IVF cells, for batch search with a large table of queries."""

    def __init__(self, corpus: Corpus):
        self.centroids = anchors_from_matrix(train_centroids(corpus, batch_cells))
        clustered = with_cells(corpus, self.centroids)
        # Sort by cell; otherwise a scan's blocks would shrink as the number of cells grows.
        self.cells = clustered.with_rows(
            clustered.rows.sortWithinPartitions("cell")
        ).stored("cell", *corpus.filterable)

    def top_k(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NUM_RESULTS,
        recall: float = DEFAULT_RECALL,
        tuning_queries: int = NUM_TUNING_QUERIES,
    ) -> DataFrame:
        """Tune ``n_probe`` to reach ``recall`` on these queries, then run the search.

        ``queries`` is read several times.
        """
        n_probe = tune_probes(
            queries, self.cells, self.centroids, recall, k, tuning_queries
        )
        logger.info(
            "probing %d of %d cells for a recall of %.3f",
            n_probe,
            self.centroids.num_rows,
            recall,
        )
        return probe_search(queries, self.cells, self.centroids, n_probe, k)
