"""Decode image bytes to 8-bit RGB, expanding greyscale and palette images and dropping alpha.

Uses Pillow, falling back to the Java runtime's codecs on executors where it is not installed.
"""

import io
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from lumavec.imaging.formats import detect_format, is_complete
from lumavec.imaging.java_codecs import read_with_java


class DecodeResult(NamedTuple):
    """Decoded ``pixels`` of shape (height, width, 3) on success, or an error code in ``problem`` on failure.

    Error codes are ``empty``, ``not_an_image``, ``damaged`` and ``out_of_memory`` (the image alone exceeds memory).
    """

    pixels: np.ndarray | None
    problem: str | None


def load_decoder() -> Callable[[bytes | None], DecodeResult]:
    """Return a decoder for any complete PNG, JPEG or BMP file. The decoder never raises on invalid input."""
    read_image = _load_image_reader()

    def decode(data: bytes | None) -> DecodeResult:
        if not data:
            return DecodeResult(None, "empty")
        if detect_format(data) is None:
            return DecodeResult(None, "not_an_image")
        try:
            return (
                DecodeResult(read_image(data), None)
                if is_complete(data)
                else DecodeResult(None, "damaged")
            )
        except MemoryError:
            return DecodeResult(None, "out_of_memory")
        except (EOFError, OSError, SyntaxError, ValueError):
            return DecodeResult(None, "damaged")

    return decode


def _load_image_reader() -> Callable[[bytes], np.ndarray]:
    try:
        from PIL import Image
    except ImportError:
        return read_with_java
    Image.MAX_IMAGE_PIXELS = None

    def read_with_pillow(data: bytes) -> np.ndarray:
        with Image.open(io.BytesIO(data)) as image:
            return np.asarray(image.convert("RGB"))

    return read_with_pillow
