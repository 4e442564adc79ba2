"""Approximate per-query score quantiles over a whole corpus, without materializing a row per pair.

Quantiles come from mergeable summaries, each a score count and evenly spaced ``points`` from the sorted
scores. Building a summary, from scores or other summaries, adds a rank error of at most half the spacing.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumavec.functions.vectors import is_well_formed
from lumavec.operators.batches import to_contiguous_array, to_ragged_list_array
from lumavec.operators.corpus import Corpus
from lumavec.operators.pairing import BlockPairJob, BlockPairs
from lumavec.operators.scoring import EXCLUDED_SCORE
from lumavec.operators.search import (
    BUFFERED_BYTES,
    compute_masked_scores,
    get_filter_columns,
)

# Maximum summaries per query after each merge stage. Merging in stages keeps any one task from loading them all.
_MERGE_FANOUTS = (1024, 1)


def compute_score_quantiles(
    queries: DataFrame, corpus: Corpus, percents: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Return each query's ``score`` at each ``percent`` of its ``n_scores`` scores.

    The relative rank error is at most 1/``accuracy``. The corpus is scanned once. Queries with no scores are omitted.
    """
    size = math.ceil(accuracy * (1 + len(_MERGE_FANOUTS)) / 2)
    queries = queries.filter(is_well_formed("query_vector", corpus.dimension))
    schema = StructType().add("query_id", queries.schema["query_id"].dataType)
    schema.add("last_key", corpus.source.schema[corpus.key[-1]].dataType)
    schema = StructType(
        [*schema, *StructType.fromDDL("n_scores bigint, points array<double>")]
    )

    summarize = partial(
        _summarize_scores, key=corpus.key[-1], size=size, most_bytes=BUFFERED_BYTES
    )
    summaries = BlockPairJob(
        corpus, get_filter_columns(queries, corpus), summarize, schema
    ).run(queries)

    def merge_group(group: pa.Table) -> pa.Table:
        return _merged(group, size)

    for num_buckets in _MERGE_FANOUTS:
        bucketed = summaries.withColumn(
            "share", F.pmod(F.xxhash64("last_key"), F.lit(num_buckets))
        )
        summaries = bucketed.groupBy("query_id", "share").applyInArrow(
            merge_group, schema
        )

    def build_quantile_struct(percent: int) -> Column:
        index = F.greatest(F.ceil(F.size("points") * percent / 100), F.lit(1)).cast(
            "int"
        )
        return F.struct(
            F.lit(percent).alias("percent"),
            "n_scores",
            F.element_at("points", index).alias("score"),
        )

    return summaries.select(
        "query_id", F.inline(F.array(*map(build_quantile_struct, percents)))
    )


def _summarize_scores(
    pairs: BlockPairs, key: str, size: int, most_bytes: int
) -> Iterator[pa.Table]:
    """Buffer scores and flush them as summaries whenever they exceed ``most_bytes``, and at the end of the input."""
    query_ids = {}
    buffered_scores = defaultdict(list)
    buffered_bytes = 0

    def flush() -> Iterator[pa.Table]:
        while buffered_scores:
            slot, blocks = buffered_scores.popitem()
            scores = [np.sort(row[row > EXCLUDED_SCORE]) for row in np.hstack(blocks)]
            points = [
                row[_evenly_spaced_ranks(len(row), size).astype(np.int64)]
                for row in scores
            ]
            yield _build_summary_table(
                query_ids[slot], last_key, [len(row) for row in scores], points
            )

    for query_block, candidate_block in pairs:
        slot, last_key = (
            query_block.rows["_slot"][0].as_py(),
            candidate_block.rows[key][-1],
        )
        query_ids[slot] = query_block.rows["query_id"]
        buffered_scores[slot].append(
            compute_masked_scores(query_block, candidate_block, "projection")
        )
        buffered_bytes += buffered_scores[slot][-1].nbytes
        if buffered_bytes > most_bytes:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _merged(summaries: pa.Table, size: int) -> pa.Table:
    point_lists = to_contiguous_array(summaries["points"])
    counts = summaries["n_scores"].to_numpy()
    values = point_lists.flatten().to_numpy()
    lengths = point_lists.value_lengths().to_numpy()
    order = np.argsort(values, kind="stable")
    ranks = np.repeat(counts / lengths, lengths)[order].cumsum()
    points = values[
        order[np.searchsorted(ranks, _evenly_spaced_ranks(counts.sum(), size))]
    ]
    return _build_summary_table(
        summaries["query_id"][:1],
        summaries["last_key"].sort()[0],
        [counts.sum()],
        [points],
    )


def _evenly_spaced_ranks(count: int, size: int) -> np.ndarray:
    """Return the midpoints of ``min(count, size)`` equal-width bins over ``count`` ranks."""
    edges = np.linspace(0, count, min(count, size) + 1)
    return (edges[:-1] + edges[1:]) / 2


def _build_summary_table(
    names: pa.ChunkedArray,
    last_key: pa.Scalar,
    counts: list[int],
    points: list[np.ndarray],
) -> pa.Table:
    point_lists = to_ragged_list_array(
        np.concatenate(points), np.array([len(row) for row in points])
    )
    columns = {
        "query_id": names,
        "last_key": pa.repeat(last_key, len(names)),
        "n_scores": counts,
        "points": point_lists,
    }
    return pa.table(columns).filter(np.greater(counts, 0))
