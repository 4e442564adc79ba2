"""The lattice of all segmentations of byte strings into SentencePiece pieces. For use on executors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd

from lumavec.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Scores are fixed-point integers in units of this many nats, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20
UNREACHABLE_SCORE = -(1 << 60)


@dataclass(frozen=True)
class Vocabulary:
    """The UTF-8 bytes (``spellings``) and ``scores`` of all pieces, and a trie of the normal pieces.

    ``edges`` holds ``256 * node + byte`` for the edge into each non-root node, and ``ends`` holds the ID
    of the piece ending at that node, or -1. ``joined[a, b]`` is true if byte ``b`` can follow ``a`` within
    a piece or a character. ``prefix`` is the dummy prefix the model prepends to every text.
    """

    spellings: list[bytes]
    scores: np.ndarray
    byte_pieces: np.ndarray
    edges: pd.Index
    ends: np.ndarray
    joined: np.ndarray
    prefix: bytes

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load the vocabulary from a serialised model, which must have byte fallback enabled.

        A unigram model's scores are log-probabilities. A BPE model has only ranks, which are converted
        to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(processor.get_piece_size()))
        byte_pieces = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_pieces)):
            raise ValueError(
                "the model needs byte fallback, so that every text can be encoded without loss"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = np.flatnonzero(
            ~np.any([is_special(piece_ids) for is_special in special_checks], axis=0)
        ).tolist()

        scores = np.array(processor.get_score(piece_ids))
        if not np.any(scores % 1):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_pieces] = scores[normal_ids].min()

        encoded_pieces = [b""] * len(piece_ids)
        trie = {}
        terminals = {}
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        for byte, piece_id in enumerate(byte_pieces):
            encoded_pieces[piece_id] = bytes([byte])
        for piece_id in normal_ids:
            encoded = encoded_pieces[piece_id] = (
                processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
            can_follow[list(encoded[:-1]), list(encoded[1:])] = True
            node = 0
            for byte in encoded:
                node = trie.setdefault(256 * node + byte, len(trie) + 1)
            terminals[node] = piece_id
        return cls(
            encoded_pieces,
            np.append(
                np.round(scores / SCORE_UNIT).astype(np.int64), UNREACHABLE_SCORE
            ),
            np.int32(byte_pieces),
            pd.Index(list(trie)),
            np.int32([terminals.get(node, -1) for node in trie.values()]),
            can_follow,
            (
                b" "
                if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK)
                else b""
            ),
        )


class Lattice:
    """Lattices for a batch of non-empty byte spans. The constructor runs the forward Viterbi pass.

    A position is the index of a piece's last byte. ``arcs[position]`` lists the pieces that end
    there, longest first, with -1 for lengths that have no piece. ``forward[position]`` is the best
    score from the start of the span up to and including that byte.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._scores = vocabulary.scores
        self._offsets = offsets
        self.arcs = _build_arcs(vocabulary, data, offsets)
        self.forward = np.zeros(len(data), np.int64)
        self._choice, self._regret = np.zeros((2, len(data)), np.int64)

        max_piece_length = self.arcs.shape[1]
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        score_window = np.zeros((1, len(starts)), np.int64)
        for step, num_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            positions = starts[:num_active] + step
            score_window = score_window[-max_piece_length:, :num_active]
            path_scores = (
                score_window
                + self._scores[self.arcs[positions, -len(score_window) :].T]
            )
            best_idx = path_scores.argmax(axis=0), np.arange(num_active)
            best_scores = self.forward[positions] = path_scores[best_idx]
            path_scores[best_idx] = UNREACHABLE_SCORE
            self._choice[positions], self._regret[positions] = len(
                score_window
            ) - best_idx[0], best_scores - path_scores.max(axis=0)
            score_window = np.vstack([score_window, best_scores])

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best paths' piece IDs, each span's offset into them, and its margin over the second-best path."""
        on_path = np.zeros(len(self.forward), bool)
        starts = self._offsets[:-1]
        positions = self._offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._choice[positions]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        piece_ends = np.flatnonzero(on_path)
        offsets = np.searchsorted(piece_ends, self._offsets)
        return (
            self.arcs[piece_ends, -self._choice[piece_ends]],
            offsets,
            np.minimum.reduceat(self._regret[piece_ends], offsets[:-1]),
        )

    def n_best(self, span: int, n: int) -> list[tuple[int, list[int]]]:
        """Return the scores and piece IDs of a span's ``n`` best paths, using backward A* search.

        The forward score is an exact heuristic for completing a partial path, so paths complete in
        score order and the queue can safely be pruned to the ``n`` best partial paths.
        """
        start, end = self._offsets[span : span + 2].tolist()
        forward = [0, *self.forward[start:end].tolist()]
        tiebreaker = count()
        paths = []
        queue = [(-forward[-1], end - start, next(tiebreaker), None)]
        while queue and len(paths) < n:
            cost, remaining, _, suffix = heapq.heappop(queue)
            if not remaining:
                paths.append((-cost, _linked_list_to_pieces(suffix)))
                continue
            for length, piece_id in enumerate(
                self.arcs[start + remaining - 1, ::-1].tolist(), start=1
            ):
                if piece_id >= 0:
                    extra_cost = (
                        forward[remaining]
                        - forward[remaining - length]
                        - int(self._scores[piece_id])
                    )
                    heapq.heappush(
                        queue,
                        (
                            cost + extra_cost,
                            remaining - length,
                            next(tiebreaker),
                            (piece_id, suffix),
                        ),
                    )
            queue = heapq.nsmallest(n - len(paths), queue)
        return paths


def _build_arcs(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Traverse the trie from all positions at once. Out-of-vocabulary characters fall back to one arc per byte."""
    span_ends = offsets[1:][offsets_to_run_ids(offsets)]
    arcs_by_length = []
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(positions) or not arcs_by_length:
        edges = vocabulary.edges.get_indexer(256 * nodes + data[positions])
        positions = positions[edges >= 0]
        edges = edges[edges >= 0]
        arcs_by_length.append(np.full(len(data), -1, np.int32))
        arcs_by_length[-1][positions] = vocabulary.ends[edges]
        has_next = positions + 1 < span_ends[positions]
        positions = positions[has_next] + 1
        nodes = edges[has_next] + 1
    arcs = np.stack(arcs_by_length[::-1]).T

    is_char_start = data & 0xC0 != 0x80
    is_char_start[offsets[:-1]] = True
    char_lengths = np.diff(np.flatnonzero(is_char_start), append=len(data))
    char_ends = lengths_to_offsets(char_lengths)[1:]
    is_unknown = (char_lengths > len(arcs_by_length)) | (
        arcs[char_ends - 1, -np.minimum(char_lengths, len(arcs_by_length))] < 0
    )
    fallback_positions = concat_ranges(
        (char_ends - char_lengths)[is_unknown], char_lengths[is_unknown]
    )
    arcs[fallback_positions, -1] = vocabulary.byte_pieces[data[fallback_positions]]
    return arcs


def _linked_list_to_pieces(node: tuple | None) -> list[int]:
    piece_ids = []
    while node:
        piece_id, node = node
        piece_ids.append(piece_id)
    return piece_ids
