"""Vector compression: int8 scalar quantisation, product quantisation and PCA."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.functions.vectors import max_abs_value, similarity
from lumavec.operators.batches import (
    derive_columns,
    row_norms,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from lumavec.operators.clustering import TrainingSet, nearest_centroid
from lumavec.operators.corpus import Corpus
from lumavec.operators.joins import attach_records
from lumavec.operators.scoring import group_indices_by_value
from lumavec.operators.search import DEFAULT_NUM_RESULTS, SCORE_COLUMN, top_k, with_rank
from lumavec.operators.sizing import collect_model
from lumavec.operators.totals import accumulate_totals

CODEWORDS = 256
CODEBOOK_SCHEMA = "slice int, code int, codeword array<double>"
PROJECTION_SCHEMA = "component int, vector array<double>"
# Sentinel component index for the mean vector, which is stored alongside the principal components.
MEAN_COMPONENT = -1


def quantize(corpus: Corpus) -> DataFrame:
    """Quantise each vector to ``codes`` in [-127, 127] and a ``step``. The error per value is at most half a step."""
    with_step = corpus.rows.withColumn("step", max_abs_value(corpus.vector) / 127)
    codes = F.transform(
        corpus.vector, lambda value: F.rint(value / F.col("step")).cast("tinyint")
    )
    return with_step.select(*corpus.key, "step", codes.alias("codes"))


def train_codebooks(corpus: Corpus, slices: int = 64, iterations: int = 3) -> DataFrame:
    """Train product quantisation codebooks: up to 256 codewords for each of ``slices`` parts of the unit vectors."""
    with TrainingSet(corpus, slices=slices) as training_set:
        codebooks = training_set.fit(
            training_set.seeds(dict.fromkeys(training_set.sizes, CODEWORDS)), iterations
        )
    tables = [
        pa.table(
            {
                "slice": np.full(len(codebook), slice_id),
                "code": np.arange(len(codebook)),
                "codeword": to_list_array(codebook),
            }
        )
        for slice_id, codebook in codebooks.items()
    ]
    return corpus.source.sparkSession.createDataFrame(
        pa.concat_tables(tables) if tables else [], CODEBOOK_SCHEMA
    )


def _broadcast_codebooks(codebooks: DataFrame, dimension: int) -> Broadcast:
    table = collect_model(codebooks, dimension).sort_by(
        [("slice", "ascending"), ("code", "ascending")]
    )
    codewords = to_matrix(table["codeword"])
    codewords_by_slice = [
        codewords[indices]
        for indices in group_indices_by_value(table["slice"]).values()
    ]
    return codebooks.sparkSession.sparkContext.broadcast(codewords_by_slice)


def encode(corpus: Corpus, codebooks: DataFrame) -> DataFrame:
    """Return each key with its ``codes``: one byte per slice, holding the index of the nearest codeword."""
    codebooks_bc = _broadcast_codebooks(codebooks, corpus.dimension)
    vector_col = corpus.vector

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = np.hsplit(
            normalize_rows(to_matrix(batch[vector_col])), len(codebooks_bc.value)
        )
        codes = np.column_stack(
            [
                nearest_centroid(part, codebook)[0]
                for part, codebook in zip(parts, codebooks_bc.value)
            ]
        )
        return [pa.array(map(bytes, codes.astype(np.uint8)), pa.binary())]

    rows = corpus.rows.select(*corpus.key, vector_col)
    return derive_columns(
        rows,
        lambda: encode_batch,
        "codes binary",
        consumed=[vector_col],
        batch_size=512,
    )


def unpack_codes(codes_col: str) -> Column:
    """Unpack a binary column of codes into an array of integers from 0 to 255."""
    hex_pairs = F.regexp_extract_all(F.hex(codes_col), F.lit(".."), 0)
    return F.transform(hex_pairs, lambda pair: F.conv(pair, 16, 10).cast("int"))


def compressed_top_k(
    queries: DataFrame,
    corpus: Corpus,
    codes: DataFrame,
    codebooks: DataFrame,
    k: int = DEFAULT_NUM_RESULTS,
    num_candidates: int | None = None,
) -> DataFrame:
    """Approximate ``top_k``: retrieve candidates using the codes, then rerank them using the full vectors.

    By default ``num_candidates`` grows with the square root of the row count. It is capped at 1% of
    the rows, but is never less than 100.
    """
    (key,) = corpus.key
    if num_candidates is None:
        num_rows = codes.count()
        num_candidates = max(100, min(num_rows // 100, 2 * math.isqrt(num_rows)))
    codebooks_bc = _broadcast_codebooks(codebooks, corpus.dimension)

    def decode_codes(column: pa.ChunkedArray) -> np.ndarray:
        code_matrix = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            len(column), -1
        )
        return np.hstack(
            [
                codebook[code_matrix[:, slice_id]]
                for slice_id, codebook in enumerate(codebooks_bc.value)
            ]
        )

    queries = queries.select("query_id", "query_vector")
    compressed = Corpus(
        codes, corpus.key, "codes", corpus.dimension, checked=True, decode=decode_codes
    )
    candidates = top_k(queries, compressed, max(k, num_candidates)).select(
        "query_id", key
    )
    with_vectors = attach_records(
        candidates, corpus.rows.select(key, corpus.vector), key
    ).join(queries, "query_id")
    scored = with_vectors.select(
        "query_id", key, similarity("query_vector", corpus.vector).alias(SCORE_COLUMN)
    )
    return (
        with_rank(scored, corpus.key)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", key, SCORE_COLUMN)
    )


def fit_pca(corpus: Corpus, num_components: int) -> DataFrame:
    """Compute the mean and principal components of the unit vectors in one pass, ordered by decreasing variance."""
    dimension = corpus.dimension
    if not 1 <= num_components <= dimension:
        raise ValueError(f"cannot reduce {dimension} dimensions to {num_components}")

    def add_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        # Append a column of ones so that the same matrix product also yields the sums and the row count.
        augmented = np.column_stack(
            [normalize_rows(to_matrix(batch[0])), np.ones(batch.num_rows)]
        )
        totals += (augmented.T @ augmented).ravel()

    moments = accumulate_totals(
        corpus.rows.select(corpus.vector), (dimension + 1) ** 2, add_batch
    ).reshape(dimension + 1, -1)
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    components = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(mean, mean)
    ).eigenvectors.T[::-1][:num_components]
    data = {
        "component": np.arange(MEAN_COMPONENT, num_components),
        "vector": to_list_array(np.vstack([mean, components])),
    }
    return corpus.source.sparkSession.createDataFrame(pa.table(data), PROJECTION_SCHEMA)


def project_vectors(corpus: Corpus, projection: DataFrame) -> DataFrame:
    """Return each key with its ``reduced`` coordinates and ``residual``, the squared reconstruction error."""
    model = to_matrix(
        collect_model(projection, corpus.dimension).sort_by("component")["vector"]
    )
    model_bc = projection.sparkSession.sparkContext.broadcast(model)
    vector_col = corpus.vector

    def project_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        centred = normalize_rows(to_matrix(batch[vector_col])) - model_bc.value[0]
        reduced = centred @ model_bc.value[1:].T
        residual = np.maximum(row_norms(centred) ** 2 - row_norms(reduced) ** 2, 0)
        return [to_list_array(reduced.astype(np.float32)), pa.array(residual)]

    rows = corpus.rows.select(*corpus.key, vector_col)
    return derive_columns(
        rows,
        lambda: project_batch,
        "reduced array<float>, residual double",
        consumed=[vector_col],
    )
