"""Batch inference over a text or image column. Each task loads the model once and reuses it across batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.vectors import is_usable
from lumavec.imaging.decode import DecodeResult, load_decoder
from lumavec.models.encoders import ImageEncoder, TextEncoder
from lumavec.models.linear import WordAverage
from lumavec.models.tokenizer import Tokenizer
from lumavec.operators.batches import (
    ELEMENT_TYPES,
    BatchFunction,
    derive_columns,
    row_norms,
    to_list_array,
    to_matrix,
)

# Default number of texts or images per inference batch.
BATCH_SIZE = 16
_MAX_BATCH_PIXEL_BYTES = 1 << 27


def _embed_non_null(
    encode: Callable[[list], np.ndarray], inputs: Sequence, dimension: int, element: str
) -> pa.Array:
    """Return one vector per input, or null if the input is null or the model's output is not finite."""
    is_valid = np.array([value is not None for value in inputs])
    non_null = [value for value in inputs if value is not None]
    vectors = np.asarray(encode(non_null)) if non_null else np.empty((0, dimension))
    if vectors.shape != (len(non_null), dimension):
        raise ValueError(
            f"the model gave shape {vectors.shape} for {len(non_null)} inputs of dimension {dimension}"
        )
    is_finite = np.isfinite(vectors).all(axis=1)
    is_valid[is_valid] = is_finite
    return to_list_array(vectors[is_finite].astype(ELEMENT_TYPES[element]), is_valid)


def _batch_by_memory(images: Iterator[DecodeResult]) -> Iterator[list[DecodeResult]]:
    """Batch images, flushing once the pixel byte limit is exceeded so that huge images are held one at a time."""
    batch, batch_bytes = [], 0
    for decoded in images:
        batch.append(decoded)
        batch_bytes += 0 if decoded.problem else decoded.pixels.nbytes
        if batch_bytes > _MAX_BATCH_PIXEL_BYTES:
            yield batch
            batch.clear()
            batch_bytes = 0
    if batch:
        yield batch


def embed_texts(
    df: DataFrame,
    encoder: TextEncoder,
    text_col: str = "text",
    output_col: str = "text_embedding",
    *,
    batch_size: int = BATCH_SIZE,
    element: str = "float",
    keep_text: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with its embedding as an array of ``element``, or null if it cannot be embedded."""

    def load_batch_fn() -> BatchFunction:
        encode = encoder.load()
        return lambda batch: [
            _embed_non_null(
                encode, batch[text_col].to_pylist(), encoder.dimension, element
            )
        ]

    consumed = [] if keep_text else [text_col]
    return derive_columns(
        df,
        load_batch_fn,
        f"{output_col} array<{element}>",
        consumed=consumed,
        batch_size=batch_size,
    )


def embed_known_words(
    df: DataFrame, model: WordAverage, text_col: str = "text"
) -> DataFrame:
    """Replace ``text_col`` with ``n_known``, its count of in-vocabulary words, and its ``text_embedding``."""

    def load_batch_fn() -> BatchFunction:
        encode = model.load_counting()

        def embed_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, vectors = encode(batch[text_col].fill_null("").to_pylist())
            return [
                pa.array(counts, pa.int32()),
                to_list_array(vectors[counts > 0].astype(np.float32), counts > 0),
            ]

        return embed_batch

    schema = "n_known int, text_embedding array<float>"
    return derive_columns(
        df, load_batch_fn, schema, consumed=[text_col], batch_size=BATCH_SIZE
    )


def embed_images(
    df: DataFrame,
    encoder: ImageEncoder,
    image_col: str = "image",
    output_col: str = "image_embeddings",
    *,
    batch_size: int = BATCH_SIZE,
    element: str = "float",
) -> DataFrame:
    """Replace the bytes in ``image_col`` with their embedding. If it is null, ``problem`` holds the reason.

    Decoding, preprocessing and inference run in one step, so pixels never leave the task.
    """

    def load_batch_fn() -> BatchFunction:
        decode, encode = load_decoder(), encoder.load()

        def embed_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            vectors, reasons = [], []
            for images in _batch_by_memory(map(decode, batch[image_col].to_pylist())):
                vectors.append(
                    _embed_non_null(
                        encode,
                        [image.pixels for image in images],
                        encoder.dimension,
                        element,
                    )
                )
                null_mask = vectors[-1].is_null().to_pylist()
                reasons += [
                    (image.problem or "no_embedding") if is_null else None
                    for image, is_null in zip(images, null_mask)
                ]
            return [pa.concat_arrays(vectors), pa.array(reasons, pa.string())]

        return embed_batch

    schema = f"{output_col} array<{element}>, problem string"
    return derive_columns(
        df, load_batch_fn, schema, consumed=[image_col], batch_size=batch_size
    )


def score_texts(
    pairs: DataFrame, encoder: TextEncoder, text_col: str, vector_col: str
) -> DataFrame:
    """Replace each row's text and usable vector with their ``dot_product``, ``similarity_score`` and ``cosine``.

    All three are null if either input is missing. Embedding and scoring run in one step, so the
    embeddings never leave the task.
    """

    def load_batch_fn() -> BatchFunction:
        encode = encoder.load()

        def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            embeddings = _embed_non_null(
                encode, batch[text_col].to_pylist(), encoder.dimension, "double"
            )
            is_valid = pc.and_(embeddings.is_valid(), batch[vector_col].is_valid())
            queries = to_matrix(embeddings.filter(is_valid))
            candidates = to_matrix(batch[vector_col].filter(is_valid))
            dots = np.einsum("ij,ij->i", queries, candidates)
            norms = row_norms(queries)
            projections = dots / row_norms(candidates)
            scores = np.full((3, batch.num_rows), np.nan)
            scores[:, np.asarray(is_valid)] = (
                dots,
                projections,
                projections / np.where(norms > 0, norms, np.nan),
            )
            return [pa.array(column, mask=np.isnan(scores[2])) for column in scores]

        return score_batch

    schema = "dot_product double, similarity_score double, cosine double"
    return derive_columns(
        pairs,
        load_batch_fn,
        schema,
        consumed=[text_col, vector_col],
        batch_size=BATCH_SIZE,
    )


def embed_prompt(prompt: str | None, encoder: TextEncoder) -> np.ndarray:
    """Embed a single prompt. Raise ``ValueError`` if it is empty or has no finite embedding."""
    vector = np.asarray(encoder.load()([prompt]), np.float64)[0] if prompt else None
    if vector is None or not np.isfinite(vector).all():
        raise ValueError(f"the prompt {prompt!r} has no embedding")
    return vector


def embed_image_file(image_bytes: bytes, encoder: ImageEncoder) -> np.ndarray:
    """Embed a single image file. Raise ``ValueError`` if it is unreadable."""
    pixels, problem = load_decoder()(image_bytes)
    if problem:
        raise ValueError(f"the query image is unreadable: {problem}")
    return np.asarray(encoder.load()([pixels]), np.float64)[0]


def text_queries(queries: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Embed ``query_text`` as ``query_vector``, dropping queries that have no embedding."""
    embedded = embed_texts(
        queries, encoder, "query_text", "query_vector", element="double"
    )
    return embedded.filter("query_vector IS NOT NULL")


def embed_image_queries(queries: DataFrame, encoder: ImageEncoder) -> DataFrame:
    """Embed ``query_image`` as ``query_vector``. An unreadable image gets a ``problem`` and returns no results."""
    with_image = queries.filter("query_image IS NOT NULL")
    return embed_images(
        with_image, encoder, "query_image", "query_vector", element="double"
    )


def resolve_query_vectors(
    queries: DataFrame, text_encoder: TextEncoder, image_encoder: ImageEncoder
) -> DataFrame:
    """Use each query's ``query_vector`` if usable, falling back to its text embedding, then its image embedding."""
    embedded = embed_texts(
        queries, text_encoder, "query_text", "_of_text", element="double"
    )
    embedded = embed_images(
        embedded, image_encoder, "query_image", "_of_image", element="double"
    )
    provided_vector = F.when(
        is_usable("query_vector", text_encoder.dimension), F.col("query_vector")
    )
    resolved = embedded.withColumn(
        "query_vector", F.coalesce(provided_vector, "_of_text", "_of_image")
    )
    return resolved.drop("_of_text", "_of_image", "problem").filter(
        "query_vector IS NOT NULL"
    )


def tokenize(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with the text encoder inputs ``input_ids`` and ``attention_mask``, without padding.

    ``n_tokens`` is the token count before truncation; ``truncated`` flags texts that exceed the context length.
    """

    def load_batch_fn() -> BatchFunction:
        tokenize_text = tokenizer.load()

        def tokenize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            token_ids = [
                None if text is None else tokenize_text(text)
                for text in batch[text_col].to_pylist()
            ]
            counts = [None if ids is None else len(ids) for ids in token_ids]
            input_ids = [
                None if ids is None else tokenizer.windows(ids)[0] for ids in token_ids
            ]
            return [
                pa.array(counts, pa.int32()),
                pa.array(input_ids, pa.list_(pa.int32())),
            ]

        return tokenize_batch

    tokenized = derive_columns(
        df, load_batch_fn, "n_tokens int, input_ids array<int>", consumed=[text_col]
    )
    mask = F.array_repeat(F.lit(1), F.array_size("input_ids"))
    return tokenized.withColumns(
        {"attention_mask": mask, "truncated": F.col("n_tokens") > tokenizer.capacity}
    )
