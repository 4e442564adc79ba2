"""Lightweight linear text and image encoders with weights loaded from tables. Both use double precision."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lumavec.imaging.preprocessing import (
    Preprocessing,
    centre_square,
    nearest_positions,
)
from lumavec.models.files import short_digest
from lumavec.operators.batches import to_matrix
from lumavec.operators.sizing import collect_model

WORD_PATTERN = "[A-Za-z0-9]+"


def _weight_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    if pc.list_value_length(table["weights"]).unique().to_pylist() not in (
        [],
        [dimension],
    ):
        raise ValueError(f"every row of a model needs {dimension} weights")
    return to_matrix(table["weights"]).reshape(-1, dimension)


class WordAverage:
    """Embeds a text as the mean ``weights`` of its in-vocabulary words (lowercased ASCII alphanumeric tokens)."""

    def __init__(self, word_weights: DataFrame, dimension: int = 512):
        table = collect_model(
            word_weights.select("word", "weights"), dimension
        ).sort_by("word")
        words = table["word"].to_pylist()
        weights = _weight_matrix(table, dimension)
        self.dimension = dimension
        self.model_id = (
            f"word-average:{short_digest(' '.join(words).encode(), weights.tobytes())}"
        )
        self._shared = word_weights.sparkSession.sparkContext.broadcast(
            (words, weights)
        )

    def load(self) -> Callable[[list[str]], np.ndarray]:
        encode = self.load_counting()
        return lambda texts: encode(texts)[1]

    def load_counting(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """Like ``load``, but the function returns (in-vocabulary word counts including repeats, embeddings)."""
        words, weights = self._shared.value
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        tokenize = re.compile(WORD_PATTERN).findall

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            token_ids = [
                [
                    word_to_id[word]
                    for word in map(str.lower, tokenize(text))
                    if word in word_to_id
                ]
                for text in texts
            ]
            lengths = np.array([len(ids) for ids in token_ids])
            unique_ids, column_indices = np.unique(
                np.concatenate(token_ids).astype(int), return_inverse=True
            )
            counts = np.zeros((len(texts), len(unique_ids)))
            np.add.at(
                counts, (np.repeat(np.arange(len(texts)), lengths), column_indices), 1
            )
            return (
                lengths,
                counts
                @ weights[unique_ids]
                / np.where(lengths > 0, lengths, np.nan)[:, None],
            )

        return encode


class PatchProjection:
    """Embeds an image by average-pooling its tensor over a patch grid and applying a linear projection.

    Features are indexed by channel, then row, then column.
    """

    GRID = 7
    PREPROCESSING = Preprocessing()

    def __init__(self, patch_weights: DataFrame, dimension: int = 512):
        table = collect_model(patch_weights.select("feature", "weights"), dimension)
        weights = np.zeros((3 * self.GRID**2, dimension))
        feature_ids = table["feature"].to_numpy()
        if ((feature_ids < 0) | (feature_ids >= len(weights))).any():
            raise ValueError(f"features must be numbered from 0 to {len(weights) - 1}")
        weights[feature_ids] = _weight_matrix(table, dimension)
        self.dimension = dimension
        self.model_id = f"patch-projection:{short_digest(weights.tobytes())}"
        self._shared = patch_weights.sparkSession.sparkContext.broadcast(weights)

    def load(self) -> Callable[[list[np.ndarray]], np.ndarray]:
        weights, pooling_cache = self._shared.value, {}

        def extract_features(pixels: np.ndarray) -> np.ndarray:
            square = centre_square(pixels)
            if len(square) > self.PREPROCESSING.size:
                square = self.PREPROCESSING.resize(square).transpose(1, 2, 0)
            side = len(square)
            if side not in pooling_cache:
                pooling_cache[side] = self._pooling(side)
            pooled_rows = (pooling_cache[side] @ square.reshape(side, -1)).reshape(
                self.GRID, side, 3
            )
            return self.PREPROCESSING.standardize(
                (pooling_cache[side] @ pooled_rows).transpose(2, 0, 1), np.float64
            ).ravel()

        return (
            lambda images: np.stack([extract_features(pixels) for pixels in images])
            @ weights
        )

    def _pooling(self, side: int) -> np.ndarray:
        """Build a (grid, side) matrix that resizes and average-pools one axis, so the full tensor is never built."""
        source_indices = nearest_positions(side, self.PREPROCESSING.size).reshape(
            self.GRID, -1
        )
        return np.stack(
            [
                np.bincount(patch, minlength=side) / len(patch)
                for patch in source_indices
            ]
        )
