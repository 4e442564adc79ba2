"""Match each row of a large table to its nearest *anchors*: reference vectors such as centroids or class prompts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.limits import MODEL_BYTES
from lumavec.operators.batches import (
    BatchFunction,
    derive_columns,
    to_ragged_list_array,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from lumavec.operators.corpus import Corpus
from lumavec.operators.scoring import top_k_indices, round_scores
from lumavec.operators.search import SCORE_COLUMN, top_k
from lumavec.operators.sizing import collect_if_small

# A DataFrame, or an Arrow table known to be small, with the schema ``anchor bigint, vector array<double>``.
Anchors = DataFrame | pa.Table

_SCORES_PER_BATCH = 1 << 22


def as_anchors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Convert a DataFrame of vectors, keyed by the integer column ``id_col``, to the anchor schema."""
    return df.select(
        F.col(id_col).cast("bigint").alias("anchor"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )


def anchors_from_matrix(vectors: np.ndarray) -> pa.Table:
    """Convert the rows of a matrix to anchors with IDs starting at 0."""
    return pa.table(
        {
            "anchor": np.arange(len(vectors)),
            "vector": to_list_array(vectors.astype(np.float64)),
        }
    )


def with_nearest_anchors(
    corpus: Corpus, anchors: Anchors, k: int = 1, *, keep_vector: bool = True
) -> DataFrame:
    """Add the arrays ``nearest`` and ``cosines``: each row's top ``k`` anchors by descending cosine similarity.

    Ties are broken by the lowest anchor ID, and null vectors get empty arrays. Anchors small enough to
    broadcast need no shuffle; larger sets use a tiled search whose results are joined back.
    """
    vector_col = corpus.vector
    dimension = corpus.dimension
    anchor_table = (
        anchors
        if isinstance(anchors, pa.Table)
        else collect_if_small(anchors, 8 * dimension, MODEL_BYTES)
    )
    drop_cols = [] if keep_vector else [vector_col]
    if anchor_table is None:
        return _with_nearest_by_search(corpus, anchors, k).drop(*drop_cols)
    broadcast_anchors = corpus.source.sparkSession.sparkContext.broadcast(
        anchor_table.sort_by("anchor")
    )

    def load_matcher() -> BatchFunction:
        anchor_ids = broadcast_anchors.value["anchor"].to_numpy()
        unit_anchors = normalize_rows(
            to_matrix(broadcast_anchors.value["vector"])
        ).reshape(-1, dimension)

        def match_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            non_null_idx = np.flatnonzero(batch[vector_col].is_valid())
            scores = (
                normalize_rows(
                    to_matrix(batch[vector_col].drop_null()).reshape(-1, dimension)
                )
                @ unit_anchors.T
            )
            row_idx, anchor_idx = top_k_indices(scores, np.full(len(non_null_idx), k))
            cosines = scores[row_idx, anchor_idx]
            order = np.lexsort((anchor_idx, -round_scores(cosines), row_idx))
            lengths = np.bincount(non_null_idx[row_idx], minlength=batch.num_rows)
            return [
                to_ragged_list_array(anchor_ids[anchor_idx[order]], lengths),
                to_ragged_list_array(cosines[order], lengths),
            ]

        return match_batch

    batch_size = min(512, max(16, _SCORES_PER_BATCH // max(1, anchor_table.num_rows)))
    output_schema = "nearest array<bigint>, cosines array<double>"
    return derive_columns(
        corpus.rows,
        load_matcher,
        output_schema,
        consumed=drop_cols,
        batch_size=batch_size,
    )


def _with_nearest_by_search(corpus: Corpus, anchors: DataFrame, k: int) -> DataFrame:
    anchor_corpus = Corpus(
        anchors, ("anchor",), "vector", corpus.dimension, checked=True
    )
    hits = top_k(
        corpus.as_queries(), anchor_corpus, k, metric="cosine", many_queries=True
    )
    sorted_hits = F.array_sort(F.collect_list(F.struct("rank", "anchor", SCORE_COLUMN)))
    hits_by_row = hits.groupBy(F.col("query_id").alias("_row")).agg(
        sorted_hits.alias("_best")
    )
    output_cols = {
        "nearest": F.coalesce("_best.anchor", F.array()),
        "cosines": F.coalesce(f"_best.{SCORE_COLUMN}", F.array()),
    }
    return (
        corpus.rows.join(hits_by_row, corpus.row_id == F.col("_row"), "left")
        .withColumns(output_cols)
        .drop("_row", "_best")
    )


def with_best_anchor(
    corpus: Corpus, anchors: Anchors, output_col: str, *, keep_vector: bool = True
) -> DataFrame:
    """Add each row's nearest anchor as ``output_col``, and its ``cosine``. Both are null if there are no anchors."""
    matched = with_nearest_anchors(corpus, anchors, keep_vector=keep_vector)
    return matched.withColumns(
        {output_col: F.get("nearest", 0), "cosine": F.get("cosines", 0)}
    ).drop("nearest", "cosines")
