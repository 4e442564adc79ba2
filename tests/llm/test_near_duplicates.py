import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumavec.llm.components import MAX_EDGES_PER_TASK, connected_components
from lumavec.llm.hamming import MultiIndex
from lumavec.llm.minhash import MinHash
from lumavec.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import generate_words, split_words
from tests.support.compare import collect_sorted_tuples
from tests.support.settings import applied


def shingles_of(text):
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def replace_words(words, positions, prefix):
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_edge_case_texts():
    base_words = generate_words(1, 140)
    chain_words = generate_words(2, 100)
    long_doc_words = generate_words(3, 60_000)
    numbered_words = [f"w{i}" for i in range(24)]
    rng = random.Random(0)
    return [
        *(
            None,
            "",
            " \n\t",
            "one",
            "ONE",
            "two words",
            "two\twords ",
            "a b c d",
            "a b c d e",
            "É b",
            "é b",
        ),
        # 17 and 16 of 20 shingles: exactly at the threshold, and just below it.
        *(
            " ".join(part)
            for part in (numbered_words, numbered_words[:21], numbered_words[4:])
        ),
        *[" ".join(generate_words(4, 50))] * 30,
        # Near-duplicates that all match, then texts with similar signatures that mostly fall below the threshold.
        *(replace_words(base_words, [rng.randrange(140)], f"a{i}") for i in range(30)),
        *(
            replace_words(base_words, rng.sample(range(140), 3), f"b{i}")
            for i in range(30)
        ),
        # A transitive chain of near-duplicates whose endpoints have low similarity.
        *(
            replace_words(chain_words, range(2, 6 * num_edits, 6), "c")
            for num_edits in range(15)
        ),
        *(
            replace_words(long_doc_words, range(0, 60_000, step), "d")
            for step in (1000, 700, 20)
        ),
        *(
            " ".join(generate_words(5, 60) + generate_words(seed, 30))
            for seed in range(10, 30)
        ),
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, either_size):
    texts = make_edge_case_texts()
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    shingles = dict(zip(ids, map(shingles_of, texts)))
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in combinations(ids, 2)}
    pairs = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 85 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    components = reference_connected_components(ids, pairs)
    assert components[ids[11]] == components[ids[12]] != components[ids[13]]

    documents_df = spark.createDataFrame(
        list(zip(ids, texts)), "doc_id long, text string"
    )
    groups_df = near_duplicate_groups(
        documents_df.withColumn("digest", F.lit(1)), MinHash(threshold=0.85)
    )
    assert collect_sorted_tuples(groups_df) == [
        (key, len(shingles[key]), components[key], key == components[key])
        for key in sorted(ids)
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (generate_words(seed, 80) for seed in range(3))
    expected = [
        (1, " ".join(first), "x"),
        (1, " ".join(second), "x"),
        (None, " ".join(third), "x"),
    ]
    expected += [(5, None, None), (6, "", "x")]
    duplicates = [
        expected[0],
        expected[2],
        expected[3],
        (2, replace_words(first, [40], "z"), "y"),
        (None, " ".join(second), "y"),
    ]
    documents_df = spark.createDataFrame(
        expected + duplicates, "doc_id long, text string, row_key string"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_sorted_tuples(deduplicated_df), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicate_groups(
            spark.createDataFrame([], "doc_id long, text string")
        ).count()
        == 0
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 500),
    ]
    with applied(spark, {MAX_EDGES_PER_TASK.setting: 40}):
        components_df = connected_components(
            spark.createDataFrame([*edges, (7, 7)], "a long, b long")
        )
    assert dict(collect_sorted_tuples(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2), st.sets(st.integers(0, 127), min_size=41, max_size=41))
def test_signatures_within_hamming_radius_always_share_a_key(
    chunk_errors, error_positions
):
    signatures = np.zeros((3, 128), "<u2")
    signatures[1, list(error_positions)], signatures[2] = 1, 2
    base_keys, near_keys, far_keys = map(
        set, MultiIndex(128, 41, chunk_errors).keys(pa.array(map(bytes, signatures)))
    )
    assert base_keys & near_keys and not base_keys & far_keys


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \n\x0b\x1c", max_size=60), max_size=5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    hashes, offsets = MinHash().shingle_sets(pa.array(texts, pa.string()))
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = list(map(shingles_of, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_signature_distances_follow_binomial_distribution_used_for_radius():
    minhash = MinHash(threshold=0.85)
    word_lists = [[f"{pair}x{n}" for n in range(104)] for pair in range(2000)]
    sketches = (
        minhash.sketch(pa.array(" ".join(words[:end]) for words in word_lists))[2]
        for end in (104, 89)
    )
    full_signatures, prefix_signatures = (
        np.frombuffer(b"".join(sketch.to_pylist()), "<u2").reshape(-1, 128)
        for sketch in sketches
    )
    distances = (full_signatures != prefix_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.15, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.15 * 0.85, rel=0.1)
    assert distances.max() <= minhash.index().radius == 41
