"""Tests that screening skips exact scoring for pairs that cannot reach the top k, without losing any hits."""

import numpy as np
import pyarrow as pa
import pytest

from lumavec.operators import search
from lumavec.operators.batches import to_list_array
from lumavec.operators.scoring import Block, round_scores, score_block


@pytest.fixture
def scored(monkeypatch):
    """Record the number of pairs scored exactly by each `score_block` call."""
    pair_counts = []

    def score_block_spy(queries, candidates, metric):
        pair_counts.append(len(queries) * len(candidates))
        return score_block(queries, candidates, metric)

    monkeypatch.setattr(search, "score_block", score_block_spy)
    return pair_counts


def make_blocks(queries, candidates, metric="projection", **extra_options):
    slots = np.arange(len(queries))
    options = {
        "num_results": [3] * len(slots),
        "metric": [metric] * len(slots),
        **extra_options,
    }
    query_table = pa.table(
        {"query_id": slots, "_slot": slots, "v": to_list_array(queries), **options}
    )
    return Block.of(query_table, "v"), Block.of(
        pa.table({"id": np.arange(len(candidates)), "v": to_list_array(candidates)}),
        "v",
    )


def screened_top_ids(queries, candidates):
    """Return the top-k ids found with screening, ordered by query and rank.

    Candidate blocks are processed with the lowest ids last, so later ties must displace earlier hits.
    """
    block_pairs = (
        (queries, block) for block in reversed(list(candidates.slices(1000)))
    )
    hits = pa.concat_tables(search._partition_top_k(block_pairs, ["id"], ["id"], None))
    ids = hits["id"].to_numpy()
    scores = round_scores(hits[search.SCORE_COLUMN].to_numpy())
    return ids[np.lexsort((ids, -scores, hits["query_id"].to_numpy()))].tolist()


def brute_force_top_ids(scores):
    return (
        np.argsort(-round_scores(scores), axis=1, kind="stable")[:, :3].ravel().tolist()
    )


@pytest.mark.parametrize("metric", ["projection", "cosine"])
def test_screening_skips_exact_scoring_for_most_pairs(scored, metric):
    rng = np.random.default_rng(0)
    queries, candidates = make_blocks(
        rng.normal(size=(100, 32)), rng.normal(size=(40_000, 32)), metric
    )
    assert screened_top_ids(queries, candidates) == brute_force_top_ids(
        score_block(queries, candidates, metric)
    )
    assert sum(scored) < 0.1 * len(queries) * len(candidates)


@pytest.mark.parametrize("length", [0, 1e-170, 1e-4, 1, 1e4, 1e120])
def test_preserves_order_of_scores_indistinguishable_in_float32(length):
    rng = np.random.default_rng(1)
    queries, candidates = make_blocks(
        length * rng.normal(size=(100, 32)), 1 + rng.normal(0, 1e-7, (5000, 32))
    )
    assert screened_top_ids(queries, candidates) == brute_force_top_ids(
        score_block(queries, candidates, "projection")
    )


def test_selective_filter_scores_only_matching_rows(scored):
    rng = np.random.default_rng(2)
    id_filter = [{"column": "id", "low": 1500, "high": 1509}]
    queries, candidates = make_blocks(
        rng.normal(size=(100, 8)),
        rng.normal(size=(3000, 8)),
        conditions=[id_filter] * 100,
    )
    expected_offsets = brute_force_top_ids(
        score_block(queries, candidates, "projection")[:, 1500:1510]
    )
    assert screened_top_ids(queries, candidates) == [
        1500 + offset for offset in expected_offsets
    ]
    assert sum(scored) == 100 * 10
