"""Exact vector search over a corpus for a DataFrame of queries.

A query DataFrame has a unique ``query_id`` of any sortable type and a ``query_vector``. Queries may
also specify their own ``num_results``, ``metric`` and filter ``conditions`` (see
``functions.filters``). A query returns no hits if its vector has the wrong dimension or is not finite,
its ``num_results`` is below 1, or its conditions are null, which indicates an invalid filter.

Hits are ranked by their score rounded to six decimals, then by the corpus key.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lumavec.functions.filters import filter_predicate
from lumavec.functions.vectors import (
    validate_metric,
    fingerprint,
    is_well_formed,
    rounded_score,
)
from lumavec.limits import BROADCAST_BYTES, LIST_ROWS, REPEATED_QUERY_ROWS
from lumavec.operators.corpus import Corpus
from lumavec.operators.joins import LISTED_KEYS, attach_records, lookup_join
from lumavec.operators.numbering import positions
from lumavec.operators.pairing import BlockPairJob, BlockPairs
from lumavec.operators.scoring import (
    EXCLUDED_SCORE,
    TopKAccumulator,
    Block,
    prefilter_pairs,
    exclude_unmatched,
    group_indices_by_value,
    round_scores,
    score_block,
)
from lumavec.operators.sizing import broadcast_if_small
from lumavec.workspace import materialize

SCORE_COLUMN = "similarity_score"
# Number of hits returned for a query that does not specify num_results.
DEFAULT_NUM_RESULTS = 10
QUERY_OPTIONS = ("num_results", "metric", "conditions", "groups")
# Merging doesn't shrink very long result lists. Above this size a task flushes them to Spark, which can spill.
BUFFERED_BYTES = 1 << 27


def top_k(
    queries: DataFrame,
    corpus: Corpus,
    k: int = DEFAULT_NUM_RESULTS,
    *,
    metric: str = "projection",
    columns: Sequence[str] = (),
    within: str | None = None,
    per: str | None = None,
    many_queries: bool = False,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, the key, ``columns`` and the score.

    ``within`` names a corpus column; each query then searches only rows whose value is in its ``groups`` array.
    ``per`` names a corpus column; hits are then ranked separately for each of its values.
    ``many_queries`` skips the attempt to broadcast the queries, which are then read several times.
    """
    has_num_results = "num_results" in queries.columns
    queries = prepare_queries(queries, k, metric).filter(
        is_well_formed("query_vector", corpus.dimension)
    )
    output_columns = _distinct_names(*corpus.key, *columns, per)
    # Every task emits its local top-k, so defer fetching the vectors until after the global ranking.
    deferred_columns = (
        [corpus.vector]
        if corpus.vector in output_columns and len(corpus.key) == 1
        else []
    )
    hit_columns = [name for name in output_columns if name not in deferred_columns]
    schema = _build_hit_schema(
        queries.select("query_id", "num_results"), corpus, hit_columns, [SCORE_COLUMN]
    )
    partition_fn = partial(_partition_top_k, key=corpus.key, shown=hit_columns, per=per)
    job = BlockPairJob(
        corpus,
        hit_columns + get_filter_columns(queries, corpus),
        partition_fn,
        schema,
        within,
        per,
    )
    rank_hits = partial(
        best_of_lists, key=corpus.key, lists=_distinct_names("query_id", per)
    )

    collected_queries = None if many_queries else job.fetch_queries(queries)
    if collected_queries is not None:
        hits = rank_hits(
            job.by_broadcast(collected_queries),
            pc.max(collected_queries["num_results"]).as_py() or k,
        )
    else:
        queries = queries if many_queries else materialize(queries)
        max_results = get_max_num_results(queries) if has_num_results else k
        hits = _search_deduplicated(
            queries,
            lambda deduplicated: rank_hits(job.by_shuffle(deduplicated), max_results),
        )
    if deferred_columns:
        hits = attach_records(
            hits, corpus.rows.select(*corpus.key, *deferred_columns), *corpus.key
        )
    return hits.select("query_id", "rank", *output_columns, SCORE_COLUMN)


def get_max_num_results(queries: DataFrame) -> int:
    return queries.agg(F.max("num_results")).first()[0] or 1


def best_of_lists(
    hits: DataFrame,
    longest: int,
    key: Sequence[str],
    lists: Sequence[str] = ("query_id",),
) -> DataFrame:
    """Return the top ``num_results`` hits of each result list, with their ``rank``.

    ``longest`` is an upper bound on ``num_results``. Very long lists are range-partitioned and
    sorted across many tasks instead of in a single window partition.
    """
    limit = LIST_ROWS.of(hits.sparkSession)
    is_long = F.col("num_results") > limit
    if longest <= limit:
        # A literal bound lets Spark apply the limit before the shuffle as well.
        return (
            with_rank(hits, key, lists)
            .filter(F.col("rank") <= longest)
            .filter("rank <= num_results")
        )

    hits = materialize(hits)
    sort_key = F.struct(
        F.struct(*lists).alias("_list"),
        -rounded_score(SCORE_COLUMN),
        F.struct(*key),
        F.struct("*").alias("hit"),
    )
    long_hits = positions(
        hits.filter(is_long).select(sort_key.alias("order")), "order", "_place"
    ).select("order.*", "_place")
    list_offsets = materialize(
        long_hits.groupBy("_list").agg(F.min("_place").alias("_start"))
    )
    rank = F.col("_place") - F.col("_start") + 1
    long_hits = long_hits.join(broadcast_if_small(list_offsets), "_list").filter(
        rank <= F.col("hit.num_results")
    )
    short_hits = best_of_lists(hits.filter(~is_long), limit, key, lists)
    return short_hits.unionByName(
        long_hits.select("hit.*", rank.cast("int").alias("rank"))
    )


def get_query_broadcast_limit(corpus: Corpus) -> int:
    """Return the maximum number of queries to broadcast.

    For stored queries, comparing their count with this limit is cheaper than trying to collect them.
    """
    return BROADCAST_BYTES.of(corpus.source.sparkSession) // (8 * corpus.dimension)


def prepare_queries(
    queries: DataFrame, k: int, metric: str = "projection"
) -> DataFrame:
    """Select the search columns, fill in defaults, and drop queries with an invalid result count or filter."""
    if k < 1:
        raise ValueError(f"the result count must be at least 1, not {k}")
    defaults = {"num_results": F.lit(k), "metric": F.lit(validate_metric(metric))}
    option_columns = [name for name in QUERY_OPTIONS if name in queries.columns]
    resolved_options = {
        name: F.coalesce(name, value) if name in option_columns else value
        for name, value in defaults.items()
    }
    queries = (
        queries.select("query_id", "query_vector", *option_columns)
        .withColumns(resolved_options)
        .filter("num_results >= 1")
    )
    return (
        queries.filter("conditions IS NOT NULL")
        if "conditions" in option_columns
        else queries
    )


def with_rank(
    hits: DataFrame, key: Sequence[str], lists: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Add a 1-based ``rank`` within each result list."""
    window = Window.partitionBy(*lists).orderBy(
        rounded_score(SCORE_COLUMN).desc(), *key
    )
    return hits.withColumn("rank", F.row_number().over(window))


def search_vector(
    corpus: Corpus,
    vector: Sequence[float],
    k: int = DEFAULT_NUM_RESULTS,
    *,
    metric: str = "projection",
    columns: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the top ``k`` rows for a single vector. ``filters`` are pushed down to the scan."""
    query = build_single_query(corpus.source.sparkSession, vector, corpus.dimension)
    return top_k(
        query, filter_corpus(corpus, filters), k, metric=metric, columns=columns
    ).drop("query_id")


def build_single_query(
    spark: SparkSession, vector: Sequence[float], dimension: int
) -> DataFrame:
    """Build a single-row query DataFrame. Raises ``ValueError`` if the vector is invalid."""
    if len(vector) != dimension:
        raise ValueError(
            f"the query vector has {len(vector)} values, but {dimension} are needed"
        )
    if not all(map(math.isfinite, vector)) or not any(vector):
        raise ValueError("the query vector must be finite and not all zero")
    return spark.createDataFrame(
        pa.table({"query_id": [0], "query_vector": [np.asarray(vector, np.float64)]})
    )


def filter_corpus(corpus: Corpus, filters: Mapping[str, Any] | None) -> Corpus:
    """Restrict a corpus to the rows that match ``filters``."""
    return (
        corpus.with_rows(
            corpus.rows.filter(filter_predicate(filters, corpus.source.columns))
        )
        if filters
        else corpus
    )


def score_pairs(
    queries: DataFrame,
    corpus: Corpus,
    scores: Mapping[str, str],
    *,
    columns: Sequence[str] = (),
    at_least: float | None = None,
) -> DataFrame:
    """Return one row per query-candidate pair, with a column for each entry of ``scores`` (name to metric).

    With ``at_least``, pairs whose first score is below that threshold are dropped inside the scoring task.
    """
    metrics = {name: validate_metric(metric) for name, metric in scores.items()}
    queries = queries.filter(is_well_formed("query_vector", corpus.dimension))
    output_columns = _distinct_names(*corpus.key, *columns)
    schema = _build_hit_schema(
        queries.select("query_id"), corpus, output_columns, list(metrics)
    )

    def score_partition(pairs: BlockPairs) -> Iterator[pa.Table]:
        for query_block, candidate_block in pairs:
            matrices = [
                compute_masked_scores(query_block, candidate_block, metric)
                for metric in metrics.values()
            ]
            mask = (
                matrices[0] > EXCLUDED_SCORE
                if at_least is None
                else round_scores(matrices[0]) >= at_least
            )
            query_indices, candidate_indices = np.nonzero(mask)
            candidate_arrays = (
                candidate_block.rows.select(output_columns)
                .take(candidate_indices)
                .columns
            )
            arrays = [
                query_block.rows["query_id"].take(query_indices),
                *candidate_arrays,
                *(matrix[mask] for matrix in matrices),
            ]
            yield pa.table(arrays, names=schema.names)

    return BlockPairJob(
        corpus,
        output_columns + get_filter_columns(queries, corpus),
        score_partition,
        schema,
    ).run(queries)


def _distinct_names(*names: str | None) -> list[str]:
    return [name for name in dict.fromkeys(names) if name]


def _build_hit_schema(
    query_df: DataFrame, corpus: Corpus, shown: list[str], scores: list[str]
) -> StructType:
    source_schema = corpus.source.schema
    missing_columns = set(shown) - set(source_schema.names)
    if missing_columns:
        raise ValueError(
            f"the vector table has no column {', '.join(sorted(missing_columns))}"
        )
    types = {
        field.name: field.dataType
        for field in (*query_df.schema, *(source_schema[name] for name in shown))
    }
    return StructType(
        [
            StructField(*column)
            for column in (types | dict.fromkeys(scores, DoubleType())).items()
        ]
    )


def get_filter_columns(queries: DataFrame, corpus: Corpus) -> list[str]:
    """Return the corpus columns that the query filters may reference."""
    return list(corpus.filterable) if "conditions" in queries.columns else []


def compute_masked_scores(queries: Block, candidates: Block, metric: str) -> np.ndarray:
    """Compute a block pair's score matrix, with ``EXCLUDED_SCORE`` for pairs that fail the query's filter.

    Scoring is skipped for queries whose filter excludes the entire candidate block.
    """
    if "conditions" not in queries.rows.column_names:
        return score_block(queries, candidates, metric)
    scores = np.full((len(queries), len(candidates)), np.inf)
    exclude_unmatched(scores, queries.rows["conditions"], candidates.rows)
    matched_indices = np.flatnonzero((scores > EXCLUDED_SCORE).any(axis=1))
    scores[matched_indices] = np.minimum(
        scores[matched_indices],
        score_block(queries.take(matched_indices), candidates, metric),
    )
    return scores


def _partition_top_k(
    pairs: BlockPairs, key: Sequence[str], shown: list[str], per: str | None
) -> Iterator[pa.Table]:
    """Yield the local top-k hits across all block pairs in one partition."""
    accumulators = defaultdict(lambda: TopKAccumulator(key, shown, SCORE_COLUMN))
    buffer_size = 0
    for queries, candidates in pairs:
        accumulator = accumulators[candidates.rows[per][0].as_py() if per else None]
        buffer_size -= accumulator.bytes
        for metric, indices in group_indices_by_value(queries.rows["metric"]).items():
            query_block = (
                queries if len(indices) == len(queries) else queries.take(indices)
            )
            query_block, candidate_block = prefilter_pairs(
                query_block, candidates, metric, accumulator.floors(query_block)
            )
            if len(query_block):
                accumulator.add(
                    query_block,
                    candidate_block,
                    compute_masked_scores(query_block, candidate_block, metric),
                )
        buffer_size += accumulator.bytes
        if buffer_size > BUFFERED_BYTES:
            yield from (hits for acc in accumulators.values() for hits in acc.drain())
            accumulators.clear()
            buffer_size = 0
    yield from (hits for acc in accumulators.values() for hits in acc.drain())


def _search_deduplicated(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search one representative of each frequently repeated query, and copy its hits to the duplicates."""
    spark = queries.sparkSession
    hash_columns = ["first", "second"]
    query_hash = fingerprint(*(name for name in queries.columns if name != "query_id"))
    hashed = queries.select(
        "*", *(query_hash[name].alias(name) for name in hash_columns)
    )
    duplicate_counts = (
        hashed.groupBy(*hash_columns)
        .count()
        .filter(F.col("count") > REPEATED_QUERY_ROWS.of(spark))
    )
    hot_keys = duplicate_counts.orderBy(F.desc("count")).limit(LISTED_KEYS).toArrow()
    if not hot_keys:
        return search_fn(queries)

    hot_queries = materialize(
        hashed.join(F.broadcast(spark.createDataFrame(hot_keys)), hash_columns).select(
            "query_id", *hash_columns
        )
    )
    representatives = F.broadcast(
        materialize(
            hot_queries.groupBy(*hash_columns).agg(F.min("query_id").alias("_leader"))
        )
    )
    deduplicated = hashed.join(representatives, hash_columns, "left").filter(
        "_leader IS NULL OR _leader = query_id"
    )
    hits = materialize(search_fn(deduplicated.select(*queries.columns)))
    duplicates = (
        hot_queries.join(representatives, hash_columns)
        .filter("_leader != query_id")
        .select("query_id", "_leader")
    )
    return hits.unionByName(
        lookup_join(
            duplicates, hits.withColumnRenamed("query_id", "_leader"), "_leader"
        ).drop("_leader")
    )
