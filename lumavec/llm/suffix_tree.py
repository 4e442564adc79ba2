"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), trained and applied as Spark jobs.

A text is tokenized into its words, with A-Z lowercased, plus an end token. Each tree node is a
context (the last few tokens), and its parent drops the oldest token. An n-gram is a context plus
the next token, so it is also a context at the next level. The tree is built level by level: each
level scans the texts once and stores a table of the n-grams of its length that reach a minimum count.

A context is retained if its next-token distribution diverges from its parent's. Scoring uses each
token's longest retained context. N-grams and contexts are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumavec.limits import BROADCAST_BYTES, MIB
from lumavec.llm.arrays import chunks, map_column, run_sums
from lumavec.llm.bloom import BloomFilter
from lumavec.llm.packets import Batches, Shard, map_reduce_records
from lumavec.llm.words import GOLDEN_GAMMA, hash_words, mix64
from lumavec.operators.batches import to_ragged_list_array
from lumavec.operators.sizing import ensure_parallelism
from lumavec.workspace import stored, store_and_clean_shuffle

# Hash of the token that marks both the end of a text and the position before its first word.
BOUNDARY_TOKEN = 1
# N-grams with this fraction of all tokens may be hot keys. A ratio splits the work the same way at any corpus size.
FREQUENT_NGRAM_RATIO = 1e-6

_COUNT_CHUNK_BYTES = 4 * MIB
# An n-gram is identified by its ``context`` (all but the last token) and its ``suffix`` (all but the first).
_PARTIAL_COUNT_DTYPE = np.dtype(
    [("context", "<u8"), ("suffix", "<u8"), ("count", "<u4")]
)
_ENTRY_BYTES = 24
# Rare n-grams take more space than their texts, so split the texts into this many parts and shuffle one at a time.
_SCORING_PARTS = 3
# Use a shuffle hash join, which avoids a sort, if the n-gram table has at most this many rows per partition.
_MAX_HASHED_NGRAMS = 1 << 20


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Settings for testing, pruning and smoothing contexts.

    A context has at most ``depth`` tokens. It is tested if it occurs at least ``min_count`` times,
    regardless of corpus size; set ``min_share`` to also require a fraction of all tokens and get a
    smaller model. A token that follows the context at least ``min_count`` times gets a probability
    based on its count minus ``discount``; all other tokens split the remaining mass as in the parent.
    The context is retained if its Kullback-Leibler divergence from the parent is at least
    ``min_divergence`` nats and covers the Bayesian information criterion (BIC) penalty, or if it
    is a suffix of a longer retained context. The root uses add-one smoothing.
    """

    depth: int = 4
    min_share: float = 0.0
    min_count: int = 5
    discount: float = 0.75
    min_divergence: float = 0.02

    def __post_init__(self):
        if (
            self.depth < 1
            or self.min_count < 1
            or not 0 <= self.min_share <= 1
            or not 0 < self.discount < 1
        ):
            raise ValueError(
                f"{self} needs a depth and a count of at least 1, a share in [0, 1], a discount in (0, 1)"
            )

    def least_occurrences(self, total_tokens: int) -> float:
        return max(self.min_count, self.min_share * total_tokens)


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree, stored as two tables.

    ``states`` holds each retained ``context``, its ``suffixes`` from longest (itself) to shortest, and
    ``backoff``, the log of its backoff weight. ``grams`` holds each ``gram`` that affects a score, its
    ``count``, an ``is_word`` flag, and the ``gain`` over the root model that each occurrence adds to
    a text's score. Summed over the n-grams that end at or just before a token, the parent-to-child
    increments give the token's log-probability in its longest retained context.
    """

    states: DataFrame
    grams: DataFrame
    depth: int
    tokens: int
    distinct_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        The scores are base-10 log-probabilities of the whole text, under the root alone and under
        the full tree. ``n_known`` counts the tokens seen in training. A null or empty text consists
        of just the end token. Duplicate rows get the same scores, other columns pass through unless
        they share a name with an output column, and empty input gives empty output.

        The most frequent n-grams would be hot keys in a join, so they are broadcast, up to the size
        limit, and scored map-side. The rest are joined to the n-gram table.
        """
        output_columns = ["n_tokens", "n_known", "base_score", "score"]
        other_columns = documents.drop("text", *output_columns).columns
        passthrough = (
            [F.struct(*(f"`{name}`" for name in other_columns)).alias("row")]
            if other_columns
            else []
        )
        texts = ensure_parallelism(documents.select(*passthrough, "text"), "text")
        # Texts are much smaller than their n-gram hashes, so store the texts and hash them twice.
        texts = stored(texts.withColumn("serial", F.monotonically_increasing_id()))
        is_frequent = F.col("count") >= self._least_broadcast_count()
        model = _broadcast_ngrams(self.grams.where(is_frequent))

        rare_scores = self._score_rare_grams(
            texts.select("serial", "text"), self.grams.where(~is_frequent), model
        )
        scored = self._score_frequent_grams(texts, model).join(
            rare_scores, "serial", "left"
        )
        normalizer = math.log10(self.tokens + self.distinct_tokens + 1)
        base_score = (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            - F.col("n_tokens") * normalizer
        )
        return scored.select(
            *(["row.*"] if other_columns else []),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
        )

    def _least_broadcast_count(self) -> int:
        """Return the count threshold for frequent n-grams, raised until they fit within the broadcast limit."""
        candidates = self.grams.where(
            F.col("count") >= FREQUENT_NGRAM_RATIO * self.tokens
        )
        # The unpartitioned window stays small: N occurrences have fewer than sqrt(2N) distinct counts.
        sizes = candidates.groupBy("count").agg(
            (F.count("*") * _ENTRY_BYTES).alias("bytes")
        )
        sizes = sizes.withColumn(
            "bytes", F.sum("bytes").over(Window.orderBy(F.desc("count")))
        )
        within_limit = sizes.where(
            F.col("bytes") <= BROADCAST_BYTES.of(sizes.sparkSession)
        )
        return within_limit.agg(F.min("count")).first()[0] or self.tokens + 1

    def _score_frequent_grams(self, texts: DataFrame, model: Broadcast) -> DataFrame:
        max_length = self.depth + 1

        def score_chunk(chunk: pa.Array) -> list[np.ndarray]:
            ngram_index, log_counts, gains = model.value
            tokens, offsets = _tokenize(chunk)
            matches = [
                np.where(is_valid, ngram_index.get_indexer(ngrams), -1)
                for ngrams, is_valid in _iter_ngrams(tokens, max_length)
            ]
            return [
                np.diff(offsets),
                run_sums(matches[0] >= 0, offsets, np.int64),
                run_sums(log_counts[matches[0]], offsets),
                run_sums(sum(gains[indices] for indices in matches), offsets),
            ]

        return map_column(
            texts,
            "text",
            score_chunk,
            "n_tokens long, n_known long, log_counts double, gain double",
        )

    def _score_rare_grams(
        self, texts: DataFrame, rare_ngrams: DataFrame, model: Broadcast
    ) -> DataFrame:
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            BloomFilter.of(rare_ngrams, "gram")
        )
        max_length = self.depth + 1

        def extract_rare_ngrams(chunk: pa.Array) -> list[pa.Array]:
            frequent_index, _, _ = model.value
            tokens, offsets = _tokenize(chunk)
            ngrams, is_valid = map(
                np.column_stack, zip(*_iter_ngrams(tokens, max_length))
            )
            is_rare = is_valid & bloom_filter.value.passes(ngrams)
            is_rare[np.nonzero(is_rare)] = (
                frequent_index.get_indexer(ngrams[is_rare]) < 0
            )
            return [
                to_ragged_list_array(
                    pa.array(ngrams[is_rare].view(np.int64)),
                    run_sums(is_rare.sum(axis=1), offsets),
                )
            ]

        if rare_ngrams.count() <= _MAX_HASHED_NGRAMS * int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            rare_ngrams = rare_ngrams.hint("shuffle_hash")

        def score_part(part: int) -> DataFrame:
            part_texts = texts.where(
                F.pmod(F.xxhash64("serial"), F.lit(_SCORING_PARTS)) == part
            )
            ngrams = map_column(
                part_texts, "text", extract_rare_ngrams, "rare array<long>"
            )
            ngrams = ngrams.select("serial", F.explode("rare").alias("gram")).join(
                rare_ngrams, "gram"
            )
            return ngrams.groupBy("serial").agg(
                F.count_if("is_word").alias("rare_known"),
                F.sum(F.when(F.col("is_word"), F.log10(F.col("count") + 1))).alias(
                    "rare_log_counts"
                ),
                F.sum("gain").alias("rare_gain"),
            )

        return reduce(
            DataFrame.union,
            (
                store_and_clean_shuffle(score_part(part))
                for part in range(_SCORING_PARTS)
            ),
        )


def train_suffix_tree(
    documents: DataFrame, settings: SuffixTreeSettings = SuffixTreeSettings()
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row, using exact counts.

    Null texts are treated as empty, and duplicate rows are counted each time. With empty input,
    the vocabulary is empty and every token gets probability 1.
    """
    texts = ensure_parallelism(documents.select("text"), "text")
    unigrams = store_and_clean_shuffle(_count_unigrams(texts))
    total_tokens, distinct_tokens = unigrams.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    root_prob = (F.col("count") + 1) / (total_tokens + distinct_tokens + 1)
    levels = [unigrams.withColumns({"share": root_prob, "suffixes": F.array("gram")})]
    for context_length in range(1, settings.depth + 1):
        counts = store_and_clean_shuffle(
            _count_extended_ngrams(
                texts, levels[-1], context_length, total_tokens, settings
            )
        )
        levels.append(
            store_and_clean_shuffle(_with_probabilities(counts, levels[-1], settings))
        )

    ngrams = reduce(DataFrame.union, levels[1:]).where(
        F.col("total") >= settings.least_occurrences(total_tokens)
    )
    contexts = reduce(
        DataFrame.union,
        (level.selectExpr("gram AS context", "suffixes") for level in levels[:-1]),
    )
    test_results = store_and_clean_shuffle(
        _run_divergence_tests(ngrams, settings).join(contexts, "context")
    )
    retained = (
        test_results.where("diverges")
        .select(F.explode("suffixes").alias("context"))
        .distinct()
    )
    states = store_and_clean_shuffle(
        test_results.join(retained, "context", "left_semi").drop("diverges")
    )
    return SuffixTree(
        states,
        store_and_clean_shuffle(_compute_ngram_gains(unigrams, ngrams, states)),
        settings.depth,
        total_tokens,
        distinct_tokens,
    )


def _broadcast_ngrams(ngrams: DataFrame) -> Broadcast:
    """Broadcast an index of the n-grams, along with their log-counts and gains."""
    table = ngrams.toArrow()
    # A lookup miss returns -1, which selects the zero appended here.
    values = [
        np.append(column, 0.0)
        for column in (np.log10(table["count"].to_numpy() + 1), table["gain"])
    ]
    return ngrams.sparkSession.sparkContext.broadcast(
        (pd.Index(table["gram"].to_numpy().view(np.uint64)), *values)
    )


def _hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(contexts * GOLDEN_GAMMA + suffixes)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the text offsets. The array is treated as circular, so every text follows a boundary."""
    word_hashes, offsets = hash_words(texts)
    return np.insert(word_hashes, offsets[1:], BOUNDARY_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _iter_ngrams(
    tokens: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``max_length``, yield the n-gram ending at each token and a mask of those within one text."""
    ngrams = tokens
    is_valid = np.ones(len(tokens), bool)
    yield ngrams, is_valid
    for length in range(2, max_length + 1):
        ngrams = _hash_ngrams(np.roll(ngrams, 1), ngrams)
        if length > 2:
            is_valid = is_valid & np.roll(tokens != BOUNDARY_TOKEN, length - 2)
        yield ngrams, is_valid


def _count_unigrams(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text", _COUNT_CHUNK_BYTES):
            codes, unigrams = pd.factorize(_tokenize(chunk["text"])[0])
            yield pa.record_batch(
                {"gram": unigrams.view(np.int64), "count": np.bincount(codes)}
            )

    return (
        texts.mapInArrow(count_partition, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _count_extended_ngrams(
    texts: DataFrame,
    prev_level: DataFrame,
    context_length: int,
    total_tokens: int,
    settings: SuffixTreeSettings,
) -> DataFrame:
    """Count the n-grams of length ``context_length + 1`` that occur at least ``min_count`` times.

    An n-gram cannot occur more often than its context or its suffix, so both must be in ``prev_level``.
    """
    bloom_filter = BloomFilter.of(
        prev_level.where(F.col("count") >= settings.min_count), "gram"
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunks(batches, "text", _COUNT_CHUNK_BYTES):
            (prev_ngrams, _), (ngrams, is_valid) = list(
                _iter_ngrams(_tokenize(chunk["text"])[0], context_length + 1)
            )[-2:]
            maybe_frequent = bloom_filter.value.passes(prev_ngrams)
            positions = np.flatnonzero(
                is_valid & maybe_frequent & np.roll(maybe_frequent, 1)
            )
            codes, unique_ngrams = pd.factorize(ngrams[positions])
            end_positions = np.empty(len(unique_ngrams), np.int64)
            end_positions[codes] = positions
            yield np.rec.fromarrays(
                [
                    prev_ngrams[end_positions - 1],
                    prev_ngrams[end_positions],
                    np.bincount(codes),
                ],
                _PARTIAL_COUNT_DTYPE,
            )

    def hash_records(records: np.ndarray) -> np.ndarray:
        return _hash_ngrams(records["context"], records["suffix"])

    def merge_counts(shards: Iterator[Shard]) -> Batches:
        for records, group_offsets in shards:
            counts = run_sums(records["count"], group_offsets, np.int64)
            meets_min_count = counts >= settings.min_count
            ngrams = records.take(group_offsets[:-1][meets_min_count])
            keys = [
                column.astype(np.int64)
                for column in (
                    hash_records(ngrams),
                    ngrams["context"],
                    ngrams["suffix"],
                )
            ]
            yield pa.record_batch(
                [*keys, counts[meets_min_count]],
                names=["gram", "context", "suffix", "count"],
            )

    schema = "gram long, context long, suffix long, count long"
    return map_reduce_records(
        texts,
        count_partition,
        merge_counts,
        schema,
        dtype=_PARTIAL_COUNT_DTYPE,
        key=hash_records,
        expected=total_tokens,
    )


def _with_probabilities(
    counts: DataFrame, prev_level: DataFrame, settings: SuffixTreeSettings
) -> DataFrame:
    """Add each n-gram's context count (``total``) and its last token's probability in the context and in the parent."""
    ngrams = counts.join(
        prev_level.selectExpr("gram AS context", "count AS total"), "context"
    )
    ngrams = ngrams.join(
        prev_level.selectExpr("gram AS suffix", "share AS parent_share", "suffixes"),
        "suffix",
    )
    prob = (F.col("count") - settings.discount) / F.col("total")
    return ngrams.withColumns(
        {"share": prob, "suffixes": F.array_prepend("suffixes", F.col("gram"))}
    ).drop("suffix")


def _run_divergence_tests(ngrams: DataFrame, settings: SuffixTreeSettings) -> DataFrame:
    """Compute each context's log backoff weight and whether it ``diverges`` from its parent.

    A context with no n-grams inherits its parent's distribution, as do all longer contexts ending in it.
    """
    prob = F.col("share")
    parent_prob = F.col("parent_share")
    remaining_mass = (
        F.col("total") - F.sum("count") + F.count("*") * settings.discount
    ) / F.col("total")
    backoff_weight = remaining_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * F.log(prob / parent_prob)) + remaining_mass * F.log(
        backoff_weight
    )
    bic_penalty = F.count("*") * F.log("total") / (2 * F.col("total"))
    diverges = divergence >= F.greatest(bic_penalty, F.lit(settings.min_divergence))
    return ngrams.groupBy("context", "total").agg(
        F.log10(backoff_weight).alias("backoff"), diverges.alias("diverges")
    )


def _compute_ngram_gains(
    unigrams: DataFrame, ngrams: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each n-gram's gain: its backoff if it is a state, plus its lift over backing off if its context is one."""
    lift = F.log10(F.col("share") / F.col("parent_share")) - F.col("backoff")
    contributions = [
        unigrams.select(
            "gram", "count", F.lit(True).alias("is_word"), F.lit(0.0).alias("gain")
        ),
        states.select("context", "total", F.lit(False), "backoff"),
        ngrams.join(states.select("context", "backoff"), "context").select(
            "gram", "count", F.lit(False), lift
        ),
    ]
    grouped = reduce(DataFrame.union, contributions).groupBy("gram", "count")
    return grouped.agg(
        F.bool_or("is_word").alias("is_word"), F.sum("gain").alias("gain")
    )
