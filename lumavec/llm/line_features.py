"""Vectorized per-line features for a batch of texts. The features are structural, so they are language-independent."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lumavec.llm.arrays import offsets_to_run_ids, run_offsets, run_sums
from lumavec.llm.words import (
    GOLDEN_GAMMA,
    NEWLINE,
    hash_spans,
    lower_ascii,
    mix64,
    to_newline_terminated_bytes,
    word_spans,
)

# Each class's fraction of a line is a feature. Control and non-ASCII characters form two additional classes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|/\\<>[]{}=_~^`",
    "#$%&*+@",
)
# Metrics are encoded as piecewise-linear ramps between these knots, so a linear model can weight each range separately.
RATIO_KNOTS = (0, 0.03, 0.1, 0.3, 1)
LOG_COUNT_KNOTS = (0, 1, 2, 3, 4.5, 7)

_UPPER = 1
_SYMBOLS = slice(4, len(CHARACTER_CLASSES))
_CONTROL, _WIDE, _IGNORED = range(len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 3)


class LineFeatures(NamedTuple):
    """Features and visible character counts of lines with at least one word, plus each text's offset into those lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    data, text_starts = to_newline_terminated_bytes(texts)
    word_starts, word_ends = word_spans(data)
    line_offsets = run_offsets(
        np.searchsorted(np.flatnonzero(data == NEWLINE), word_starts)
    )
    line_starts = word_starts[line_offsets[:-1]]
    line_ids = offsets_to_run_ids(line_offsets)
    word_counts = np.diff(line_offsets)
    text_offsets = np.searchsorted(line_starts, text_starts)
    text_ids = offsets_to_run_ids(text_offsets)

    char_classes = np.frombuffer(
        data.tobytes().translate(_build_char_class_table()), np.uint8
    )
    byte_offsets = np.append(line_starts, len(data))
    char_counts = np.stack(
        [
            run_sums(char_classes == class_id, byte_offsets, np.int32)
            for class_id in range(_IGNORED)
        ]
    )
    lengths = np.maximum(char_counts.sum(axis=0), 1)

    word_hashes = hash_spans(lower_ascii(data), word_starts, word_ends)
    word_keys = word_hashes + line_ids.view(np.uint64) * GOLDEN_GAMMA
    line_hashes = run_sums(
        mix64(
            word_hashes
            + (np.arange(len(word_hashes)) - line_offsets[line_ids]).view(np.uint64)
        ),
        line_offsets,
    )
    line_keys = line_hashes + text_ids.view(np.uint64) * GOLDEN_GAMMA

    duplicate_masks = [pd.Index(word_keys).duplicated(), _equals_previous(word_keys)]
    symbol_counts = char_counts[_SYMBOLS].sum(axis=0)
    line_totals = [
        symbol_counts,
        *(run_sums(mask, line_offsets, np.int64) for mask in duplicate_masks),
    ]
    ratios = [
        *(char_counts / lengths),
        symbol_counts / lengths,
        *(total / word_counts for total in line_totals),
    ]
    log_counts = [np.log(word_counts), np.log(lengths / word_counts)]
    flags = [
        char_classes[line_starts] == _UPPER,
        np.isin(data[word_ends[line_offsets[1:] - 1] - 1], list(b".!?\"'")),
        pd.Index(line_keys).duplicated(),
        _equals_previous(line_keys),
        ~_equals_previous(text_ids),
        ~_equals_previous(text_ids[::-1])[::-1],
    ]
    features = np.vstack(
        [
            *_ramp_features(ratios, RATIO_KNOTS),
            *_ramp_features(log_counts, LOG_COUNT_KNOTS),
            *flags,
        ]
    )
    return LineFeatures(features.T, lengths, text_offsets)


def _build_char_class_table() -> bytes:
    """Build a lookup table from byte value to character class. Whitespace and UTF-8 continuation bytes are ignored."""
    table = np.repeat(np.uint8([_CONTROL, _IGNORED, _WIDE]), [0x80, 0x40, 0x40])
    table[list(string.whitespace.encode())] = _IGNORED
    for class_id, chars in enumerate(CHARACTER_CLASSES):
        table[list(chars.encode())] = class_id
    return table.tobytes()


def _equals_previous(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    return mask


def _ramp_features(
    metrics: list[np.ndarray], knots: tuple[float, ...]
) -> list[np.ndarray]:
    lower_bounds = np.array(knots[:-1])[:, None]
    widths = np.diff(knots)[:, None]
    return [((metric - lower_bounds) / widths).clip(0, 1) for metric in metrics]
