"""Encoder protocols for the embedding jobs. Any picklable object that implements them can be used."""

from collections.abc import Callable
from typing import Protocol

import numpy as np


class TextEncoder(Protocol):
    """A model that embeds texts."""

    # Changes whenever the model's output would, so an index can reject vectors from a different model.
    model_id: str
    dimension: int

    def load(self) -> Callable[[list[str]], np.ndarray]:
        """Return a function that encodes each text as one row (all NaN if it has no embedding). Called once per task."""


class ImageEncoder(Protocol):
    """A model that embeds images, including any required preprocessing."""

    model_id: str
    dimension: int

    def load(self) -> Callable[[list[np.ndarray]], np.ndarray]:
        """Return a function that encodes each RGB image, of any size, as one row. Called once per task."""
