from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumavec.llm.crf import LinearChainCRF, fit_crf
from lumavec.llm.line_features import extract_line_features
from lumavec.llm.quality import train_quality_model
from tests.llm.support import prose
from tests.support.compare import collect_dicts, collect_sorted_tuples

DOCUMENTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    text = prose(seed, 1 + seed % 5)
    variants = [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy " * 90,
    ]
    return variants[seed % len(variants)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        prose(i, 1 + i % 7) if i % 3 else make_corrupted_text(i) for i in range(300)
    ]
    documents_df = spark.createDataFrame(
        [*enumerate(texts), (1, texts[1]), (300, None), (None, "x")], DOCUMENTS
    )
    labels = [(i, int(i % 3 > 0)) for i in range(301)] + [
        (2, 0),
        (4, None),
        (None, 1),
        (999, 0),
    ]
    return train_quality_model(
        documents_df,
        spark.createDataFrame(labels, LABELS),
        sample_documents=250,
        sample_lines=800,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=(3, 3)), rng.normal(size=(2, 2)), 0.3)
    offsets = np.array([0, 4, 5, 11])
    features = rng.normal(size=(11, 3))
    marginals, log_partition = [], 0
    for start, end in pairwise(offsets):
        prev_scores, curr_scores, next_scores = (
            np.pad(features[start:end], ((1, 1), (0, 0))) @ crf.weights
        ).T
        label_seqs = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = crf.transitions[label_seqs[:, :-1], label_seqs[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(
            label_seqs
            @ (prev_scores[:-2] + curr_scores[1:-1] + next_scores[2:] + crf.bias)
            + transition_scores
        )
        marginals.extend(weights @ label_seqs / weights.sum())
        log_partition += np.log(weights.sum())
    posterior = crf.posterior(features, offsets)
    assert posterior.marginals == pytest.approx(
        marginals
    ) and posterior.log_partition == pytest.approx(log_partition)


def test_crf_learns_labels_from_next_position_features():
    features = np.random.default_rng(0).choice([-1.0, 1.0], (400, 1))
    offsets = np.arange(0, 401, 10)
    labels = (np.roll(features[:, 0], -1) > 0).astype(int)
    crf = fit_crf(features, offsets, labels, l2=0.1, prior_bias=0, iterations=50)
    is_correct = (crf.posterior(features, offsets).marginals > 0.5) == labels
    assert np.delete(is_correct, offsets[1:] - 1).all()


def test_line_features_are_independent_of_batching():
    texts = [
        "Same line.\nSame line.",
        None,
        "Same line.",
        " \n",
        "é 語\x00\r\n\nlast",
        make_corrupted_text(3),
    ]
    unbatched = np.vstack(
        [
            extract_line_features(pa.array([text], pa.string())).features
            for text in texts
        ]
    )
    batched = extract_line_features(pa.array(texts))
    assert np.array_equal(batched.features, unbatched) and batched.offsets.tolist() == [
        0,
        2,
        2,
        3,
        3,
        5,
        6,
    ]


def test_classifies_held_out_documents_accurately(spark, model):
    texts = [
        prose(i, 1 + i % 9) if i % 5 else make_corrupted_text(i)
        for i in range(1000, 1200)
    ]
    scored = collect_dicts(
        model.score(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS))
    )
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 5 > 0) for row in scored]) >= 0.98
    )


def test_scores_empty_long_and_mixed_quality_documents(spark, model):
    mixed_text = "\n".join(
        [prose(1, 6), make_corrupted_text(4), make_corrupted_text(9), prose(2, 6)]
    )
    texts = [None, "", " \n ", prose(3, 20_000), mixed_text, mixed_text]
    documents_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS).withColumn(
        "score", F.lit("clash")
    )
    scored = sorted(
        collect_dicts(model.score(documents_df)), key=lambda row: row["doc_id"]
    )
    assert [(row["score"], row["line_scores"]) for row in scored[:3]] == [(0, [])] * 3
    assert scored[3]["predicted"] == 1 and len(scored[3]["line_scores"]) == 20_000

    line_scores = scored[4]["line_scores"]
    lengths = [len("".join(line.split())) for line in mixed_text.split("\n")]
    assert min(line_scores[:3] + line_scores[-3:]) > 0.5 > max(line_scores[8:-8])
    assert (
        scored[4]["score"]
        == pytest.approx(np.average(line_scores, weights=lengths))
        == scored[5]["score"]
    )


def test_quality_filter_preserves_schema_and_passing_rows(spark, model):
    good_rows = [
        (1, prose(1), "a", None),
        (1, prose(1), "a", None),
        (None, prose(2), None, False),
    ]
    schema = f"{DOCUMENTS}, row string, passes boolean"
    documents_df = spark.createDataFrame(
        [*good_rows, (2, make_corrupted_text(2), "b", True), (3, None, "c", True)],
        schema,
    )
    filtered_df = model.keep_good(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes and sorted(
        collect_sorted_tuples(filtered_df), key=repr
    ) == sorted(good_rows, key=repr)


def test_model_trained_without_labels_rejects_only_empty_texts(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS)
    model = train_quality_model(empty_df, spark.createDataFrame([], LABELS))
    assert model.score(empty_df).count() == 0
    assert collect_sorted_tuples(
        model.keep_good(spark.createDataFrame([(1, "any text"), (2, "")], DOCUMENTS))
    ) == [(1, "any text")]
