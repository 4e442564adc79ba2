"""Reranking and relevance feedback on initial search hits. Each query's hit list is bounded, so it fits in one task."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.vectors import normalize
from lumavec.operators.batches import to_matrix, normalize_rows
from lumavec.operators.corpus import Corpus
from lumavec.operators.scoring import EXCLUDED_SCORE, round_scores
from lumavec.operators.search import DEFAULT_NUM_RESULTS, SCORE_COLUMN, top_k
from lumavec.workspace import materialize


def diverse_top_k(
    queries: DataFrame,
    corpus: Corpus,
    k: int = DEFAULT_NUM_RESULTS,
    *,
    pool: int = 100,
    relevance: float = 0.7
) -> DataFrame:
    """Select ``k`` of each query's top ``pool`` hits by maximal marginal relevance (Carbonell and Goldstein, 1998).

    ``relevance`` trades off a hit's ``cosine`` similarity to the query against its maximum similarity to the
    hits already selected, so that near-duplicates don't dominate the results. ``rank`` is the selection order.
    """
    key, vector_col = corpus.key, corpus.vector

    def rerank_by_mmr(hits: pa.Table) -> pa.Table:
        hits = hits.sort_by([(name, "ascending") for name in key])
        unit_vectors = normalize_rows(to_matrix(hits[vector_col]))
        cosines = hits["cosine"].to_numpy()
        similarities = unit_vectors @ unit_vectors.T
        selected = []
        while len(selected) < min(k, len(unit_vectors)):
            redundancy = similarities[selected].max(axis=0) if selected else 0
            mmr_scores = round_scores(
                relevance * cosines - (1 - relevance) * redundancy
            )
            mmr_scores[selected] = EXCLUDED_SCORE
            selected.append(mmr_scores.argmax())
        ranks = pa.array(range(1, len(selected) + 1), pa.int32())
        return (
            hits.select(["query_id", *key, "cosine"])
            .take(selected)
            .add_column(1, "rank", ranks)
        )

    candidates = top_k(
        queries.select("query_id", "query_vector"),
        corpus,
        pool,
        metric="cosine",
        columns=[vector_col],
    )
    candidates = candidates.withColumnRenamed(SCORE_COLUMN, "cosine")
    return candidates.groupBy("query_id").applyInArrow(
        rerank_by_mmr, candidates.drop(vector_col).schema
    )


def feedback_top_k(
    queries: DataFrame,
    corpus: Corpus,
    k: int = DEFAULT_NUM_RESULTS,
    *,
    steps: int = 3,
    weight: float = 0.5
) -> DataFrame:
    """Search after ``steps`` rounds of Rocchio pseudo-relevance feedback, which moves each query towards its top hits.

    Each round adds ``weight`` times the mean of the normalized hit vectors to the original normalized query.
    """
    original_queries = materialize(
        queries.select("query_id", normalize("query_vector").alias("query_vector"))
    )
    current_queries = original_queries
    for _ in range(steps):
        hits = top_k(current_queries, corpus, k, columns=[corpus.vector])
        hit_vectors = hits.groupBy("query_id").agg(
            F.collect_list(normalize(corpus.vector)).alias("units")
        )
        updated_vector = F.aggregate(
            "units",
            "query_vector",
            lambda acc, unit_vector: F.zip_with(
                acc, unit_vector, lambda q, u: q + u * weight / F.size("units")
            ),
            lambda acc: normalize(acc),
        )
        current_queries = hit_vectors.join(original_queries, "query_id").select(
            "query_id", updated_vector.alias("query_vector")
        )
    return top_k(current_queries, corpus, k)
