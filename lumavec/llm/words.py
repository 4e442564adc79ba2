"""Vectorized tokenization of texts into UTF-8 byte spans and 64-bit word hashes, for use on executors.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

import numpy as np
import pyarrow as pa

from lumavec.llm.arrays import lengths_to_offsets, concat_ranges, run_sums, to_bytes

NEWLINE = ord("\n")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def to_newline_terminated_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the newline-terminated texts and their offsets. Nulls are treated as empty."""
    data, offsets = to_bytes(texts.fill_null(""))
    return np.insert(data, offsets[1:], NEWLINE), offsets + np.arange(len(offsets))


def within(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + within(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    is_whitespace = (data == ord(" ")) | within(data, "\t", "\r")
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    return boundaries[0::2], boundaries[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    hashes[long_spans] += run_sums(
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
        lengths_to_offsets(extra_block_counts),
    )
    return hashes


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, with A-Z lowercased, and each text's offset into the hash array."""
    data, offsets = to_newline_terminated_bytes(texts)
    starts, ends = word_spans(data)
    return hash_spans(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)
