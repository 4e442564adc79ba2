"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumavec.llm.arrays import (
    map_column,
    lengths_to_offsets,
    run_sums,
    to_binary_array,
    to_bytes,
)
from lumavec.llm.crf import LinearChainCRF, fit_crf
from lumavec.llm.line_features import extract_line_features
from lumavec.operators.batches import to_ragged_list_array
from lumavec.operators.sizing import ensure_parallelism
from lumavec.workspace import stored

# Prior log-odds that a line is good. With this prior, a model trained without labels rejects only empty texts.
PRIOR_LOG_ODDS = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier. CRF label 1 marks a good line; a document passes if it scores at least ``threshold``."""

    chain: LinearChainCRF
    threshold: float = 0.7

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``line_scores``, ``score`` and ``predicted``, without a shuffle.

        ``line_scores`` holds the marginal probability that each line is good given the whole text,
        skipping lines with no words. ``score`` is their mean, weighted by visible character count, or 0
        if the text is null or has no words. ``predicted`` is 1 if the document passes, else 0.
        Scores depend only on the text, so duplicate rows score identically. Other columns pass through
        unless they share a name with an output column. Empty input yields empty output.
        """
        scored = map_column(
            ensure_parallelism(documents, "text"),
            "text",
            self._scores,
            "line_scores array<float>, score double",
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Return the rows that meet the quality threshold, unchanged."""

        def classify_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            return [texts, self._scores(texts)[1] >= self.threshold]

        packed = documents.select(
            F.struct("*").withField("text", F.lit("")).alias("row"), "text"
        )
        classified = map_column(
            ensure_parallelism(packed, "text"),
            "text",
            classify_batch,
            "text string, passes boolean",
        )
        return (
            classified.filter("passes")
            .select(F.col("row").withField("text", F.col("text")).alias("row"))
            .select("row.*")
        )

    def _scores(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        features, lengths, offsets = extract_line_features(texts)
        line_scores = self.chain.posterior(features, np.unique(offsets)).marginals
        scores = run_sums(line_scores * lengths, offsets) / np.maximum(
            run_sums(lengths, offsets), 1
        )
        return [
            to_ragged_list_array(line_scores.astype(np.float32), np.diff(offsets)),
            scores.clip(0, 1),
        ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 10_000,
    sample_lines: int = 100_000,
    l2: float = 0.3,
    iterations: int = 100,
    threshold: float = 0.7,
) -> QualityModel:
    """Train a quality model on ``documents`` ``(doc_id, text)`` and binary ``labels`` ``(doc_id, quality)``.

    Each line inherits its document's label. Training uses a bounded sample of whole labelled
    documents, ordered by a hash of ``doc_id`` and capped at ``sample_documents`` documents and
    ``sample_lines`` total lines. Null, conflicting and unmatched labels are ignored. Documents are
    deduplicated by ``doc_id``, keeping the lexicographically smallest text.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_labels = doc_labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = F.broadcast(
        doc_labels.orderBy(*sample_order).limit(sample_documents)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    sequences = stored(
        map_column(
            texts, "text", _extract_feature_sequences, "lines long, features binary"
        )
    )
    doc_sizes = sequences.filter(F.col("lines").between(1, sample_lines)).select(
        "doc_id", "lines"
    )
    within_limit = doc_sizes.withColumn(
        "fits", F.sum("lines").over(Window.orderBy(*sample_order)) <= sample_lines
    ).filter("fits")
    sample = (
        sequences.join(F.broadcast(within_limit), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    line_counts = sample["lines"].to_numpy()
    n_features = extract_line_features(pa.array([""])).features.shape[1]
    features = (
        to_bytes(sample["features"])[0]
        .view(np.float16)
        .reshape(-1, n_features)
        .astype(np.float64)
    )
    line_labels = np.repeat(sample["label"].to_numpy().astype(np.int64), line_counts)
    crf = fit_crf(
        features,
        lengths_to_offsets(line_counts),
        line_labels,
        l2=l2,
        prior_bias=PRIOR_LOG_ODDS,
        iterations=iterations,
    )
    return QualityModel(crf, threshold)


def _extract_feature_sequences(texts: pa.Array) -> list[pa.Array | np.ndarray]:
    features, _, offsets = extract_line_features(texts)
    return [np.diff(offsets), to_binary_array(features.astype(np.float16), offsets)]
