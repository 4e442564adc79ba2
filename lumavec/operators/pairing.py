"""Pair queries with candidates block by block, without materializing a row per pair.

Small query sets are broadcast and the candidates are scanned in place. Otherwise both sides are
shuffled into ``tiles``, or processed with ``sweeps`` when tiling would replicate too many rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumavec.limits import TILE_BYTES, TILE_SHUFFLE_BYTES
from lumavec.operators.batches import (
    to_contiguous_array,
    empty_dataframe,
    release_memory,
)
from lumavec.operators.corpus import Corpus
from lumavec.operators.joins import filter_by_keys
from lumavec.operators.scoring import Block, group_indices_by_value
from lumavec.operators.sizing import collect_if_small, coalesce_for_aggregation
from lumavec.operators.sweeps import (
    BUCKET_COLUMN,
    StoredCandidates,
    can_sweep,
    partition_queries,
    rebatch,
)
from lumavec.operators.tiles import (
    GROUP,
    cogroup_in_tiles,
    compute_group_sizes,
    min_shuffled_rows,
)
from lumavec.session import limit_arrow_batch_size
from lumavec.workspace import materialize

# Maximum queries and candidates per matrix multiplication, sized to fit in the CPU cache.
QUERY_SLICE, CANDIDATE_SLICE = 384, 1000
# Rows that a scan buffers before splitting them by group, to avoid tiny blocks.
_GROUPED_BATCH_ROWS = 8192
# Large searches use tiles only if each row is shuffled at most this many times on average.
MAX_REPLICATION_FACTOR = 2

BlockPairs = Iterator[tuple[Block, Block]]
BlockPairsFunc = Callable[[BlockPairs], Iterable[pa.Table]]


class BlockPairJob:
    """Apply ``func`` to pairs of query and candidate blocks, covering each query-candidate pair exactly once.

    Queries have ``query_id`` and ``query_vector``; inside ``func`` they also have ``_slot``, their
    index within that call. Candidates have their key and ``columns``, and are sorted by key within
    a block. If ``within`` is set, a query is paired only with candidates whose value in that column is
    in the query's ``groups`` array. If ``per`` is set, each candidate block has a single value in that column.
    """

    def __init__(
        self,
        corpus: Corpus,
        columns: Sequence[str],
        func: BlockPairsFunc,
        schema: StructType,
        within: str | None = None,
        per: str | None = None,
    ):
        self._corpus = corpus
        self._work = func
        self._schema = schema
        self._within = within
        grouping = [name for name in (within, per) if name]
        self._grouped = bool(grouping)
        required_cols = dict.fromkeys([*corpus.key, *columns, *grouping])
        self._candidates = corpus.rows.select(
            *required_cols, F.col(corpus.vector).alias("_vector")
        )
        self._cut = partial(
            _candidate_blocks, key=corpus.key, grouping=grouping, decode=corpus.decode
        )
        limit_arrow_batch_size(corpus.source.sparkSession)

    def run(self, queries: DataFrame) -> DataFrame:
        """Run the job, broadcasting the queries if they are small enough and shuffling them otherwise."""
        local_queries = self.fetch_queries(queries)
        return (
            self.by_shuffle(queries)
            if local_queries is None
            else self.by_broadcast(local_queries)
        )

    def fetch_queries(self, queries: DataFrame) -> pa.Table | None:
        """Collect the queries to the driver, or return None if they exceed the broadcast limit."""
        return collect_if_small(queries, 8 * self._corpus.dimension)

    def by_broadcast(self, queries: pa.Table) -> DataFrame:
        """Scan the candidates once, without a shuffle, reading only the groups that the queries reference."""
        candidates = self._candidates
        func = self._work
        within = self._within
        to_blocks = self._cut
        spark = candidates.sparkSession
        if not queries:
            return empty_dataframe(spark, self._schema)
        if within:
            candidates = filter_by_keys(
                candidates, within, pc.unique(pc.list_flatten(queries["groups"]))
            )
        broadcast_queries = spark.sparkContext.broadcast(queries)
        is_grouped = self._grouped

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = (
                rebatch(batches, _GROUPED_BATCH_ROWS)
                if is_grouped
                else map(pa.table, batches)
            )
            blocks = (block for table in tables for block in to_blocks(table))
            for table in func(
                _iter_block_pairs(broadcast_queries.value, blocks, within)
            ):
                yield from table.to_batches()

        return coalesce_for_aggregation(candidates).mapInArrow(
            scan_partition, self._schema
        )

    def by_shuffle(self, queries: DataFrame) -> DataFrame:
        """Run the job with tiles or a sweep, keeping the bytes written proportional to the row count.

        Both inputs are read more than once: for counting and for scoring.
        """
        spark = queries.sparkSession
        row_bytes = 8 * self._corpus.dimension
        block_rows = max(1, TILE_BYTES.of(spark) // row_bytes)
        query_group, candidate_group = (
            (F.explode("groups"), F.col(self._within))
            if self._within
            else (F.lit(0), F.lit(0))
        )
        exploded_queries = queries.withColumn(GROUP, query_group).drop("groups")
        # Including invalid rows in the counts is harmless and avoids reading the vectors.
        group_sizes = materialize(
            compute_group_sizes(
                exploded_queries, self._corpus.source.withColumn(GROUP, candidate_group)
            )
        )
        shuffled_rows, num_candidates = group_sizes.agg(
            F.sum(min_shuffled_rows(block_rows)), F.sum("candidates")
        ).first()
        if (shuffled_rows or 0) * row_bytes > TILE_SHUFFLE_BYTES.of(spark):
            num_queries = queries.count()
            if shuffled_rows > MAX_REPLICATION_FACTOR * (
                num_queries + num_candidates
            ) and can_sweep(spark):
                return self._in_sweep(
                    partition_queries(
                        queries, num_queries, block_rows, bool(self._within)
                    ),
                    block_rows,
                )
        return self._in_tiles(
            exploded_queries,
            self._candidates.withColumn(GROUP, candidate_group),
            group_sizes,
            block_rows,
        )

    def _in_tiles(
        self,
        exploded_queries: DataFrame,
        candidates: DataFrame,
        group_sizes: DataFrame,
        block_rows: int,
    ) -> DataFrame:
        func = self._work
        to_blocks = self._cut
        empty_table = to_arrow_schema(self._schema).empty_table()

        def process_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            results = (
                list(func(_iter_block_pairs(query_rows, to_blocks(candidate_rows))))
                if query_rows and candidate_rows
                else []
            )
            release_memory()
            return pa.concat_tables(results or [empty_table])

        tiles = cogroup_in_tiles(
            exploded_queries, candidates, self._corpus.key, group_sizes, block_rows
        )
        return tiles.applyInArrow(process_tile, self._schema)

    def _in_sweep(self, queries: DataFrame, block_rows: int) -> DataFrame:
        func = self._work
        to_blocks = self._cut
        within = self._within
        cache = self._corpus.copies if self._corpus.fixed else {}
        cache_key = (within, *self._candidates.columns)
        if cache_key not in cache:
            cache[cache_key] = StoredCandidates.of(self._candidates, within)
        candidates = cache[cache_key]

        def sweep_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_rows in rebatch(batches, block_rows):
                blocks = (
                    block
                    for chunk in candidates.wanted_by(query_rows, CANDIDATE_SLICE)
                    for block in to_blocks(chunk)
                )
                for table in func(
                    _iter_block_pairs(
                        (
                            query_rows.drop_columns(BUCKET_COLUMN)
                            if within
                            else query_rows
                        ),
                        blocks,
                        within,
                    )
                ):
                    yield from table.to_batches()
                del query_rows, blocks
            release_memory()

        limit_arrow_batch_size(queries.sparkSession)
        return queries.mapInArrow(sweep_partition, self._schema)


def _candidate_blocks(
    table: pa.Table, key: Sequence[str], grouping: list[str], decode: Callable
) -> Iterator[Block]:
    """Split a table into blocks sorted by key, each with a single value in every ``grouping`` column."""
    table = table.combine_chunks()
    groups = [pc.sort_indices(table, [(name, "ascending") for name in key]).to_numpy()]
    for name in grouping:
        groups = [
            group[indices]
            for group in groups
            for indices in group_indices_by_value(table[name].take(group)).values()
        ]
    for group in groups:
        for indices in np.array_split(group, math.ceil(len(group) / CANDIDATE_SLICE)):
            yield Block.of(table.take(indices), "_vector", decode)


def _iter_block_pairs(
    queries: pa.Table, candidate_blocks: Iterable[Block], within: str | None = None
) -> BlockPairs:
    if within:
        groups = to_contiguous_array(queries["groups"])
        queries = queries.drop_columns("groups")
        parent_idx = pc.list_parent_indices(groups).to_numpy()
        query_idx_by_group = {
            group: np.unique(parent_idx[idx])
            for group, idx in group_indices_by_value(groups.flatten()).items()
        }
    query_block = Block.of(
        queries.append_column("_slot", pa.arange(0, queries.num_rows)), "query_vector"
    )
    for group, group_blocks in groupby(
        candidate_blocks,
        lambda block: block.rows[within][0].as_py() if within else None,
    ):
        query_slices = list(
            (
                query_block.take(query_idx_by_group[group]) if within else query_block
            ).slices(QUERY_SLICE)
        )
        yield from (
            (query_slice, candidate_block)
            for candidate_block in group_blocks
            for query_slice in query_slices
        )
