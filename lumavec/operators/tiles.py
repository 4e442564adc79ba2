"""Tiled join of large query and candidate sets with bounded memory per task.

Within each group, both sides are split into blocks. A *tile* is one query block and one candidate
block, and is the most that a task holds in memory at a time. A skewed group, even one with a third
of all rows, just produces more tiles, which are distributed across the cluster.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from lumavec.limits import BROADCAST_BYTES
from lumavec.operators.joins import LISTED_KEYS, lookup_join, filter_by_keys
from lumavec.operators.sizing import collect_within_limit
from lumavec.workspace import materialize

GROUP = "_group"
_TILE_KEY = (GROUP, "_query_block", "_candidate_block")
_LAYOUT_ROW_BYTES = 64
# Tiles shrink to keep all cores busy, but not below _SMALLEST_BLOCK rows per side.
_TILES_PER_CORE, _SMALLEST_BLOCK = 3, 1024
# Shuffling one row takes about as long as scoring this many pairs.
_PAIRS_PER_ROW = 2000
_MAX_TASKS = 1 << 18


def compute_group_sizes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the ``queries`` and ``candidates`` in each group that has both."""
    combined = queries.select(GROUP, F.lit(True).alias("asks")).union(
        candidates.select(GROUP, F.lit(False))
    )
    counts = F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias(
        "candidates"
    )
    return (
        combined.dropna()
        .groupBy(GROUP)
        .agg(*counts)
        .where("queries > 0 AND candidates > 0")
    )


def min_shuffled_rows(block_rows: int) -> Column:
    """Return the minimum number of rows shuffled, including replicas, to tile a group from ``compute_group_sizes``."""
    num_queries = F.col("queries")
    num_candidates = F.col("candidates")
    return num_queries * F.ceil(num_candidates / block_rows) + num_candidates * F.ceil(
        num_queries / block_rows
    )


def cogroup_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    group_sizes: DataFrame,
    block_rows: int,
) -> PandasCogroupedOps:
    """Cogroup two DataFrames so that, per group, each query block is paired with each candidate block once.

    Rows are hashed on ``query_id`` or ``key`` into blocks of up to about ``block_rows`` rows, so a
    retried task produces the same blocks. Tiles are assigned to tasks to balance the load. When
    there are too many groups to broadcast, hash partitioning the tiles balances it well enough.
    """
    spark = queries.sparkSession
    collected_sizes = collect_within_limit(
        group_sizes, max(1, BROADCAST_BYTES.of(spark) // _LAYOUT_ROW_BYTES)
    )
    if collected_sizes is None:
        block_counts = (
            F.ceil(F.col(side) / block_rows) for side in ("queries", "candidates")
        )
        layout = group_sizes.select(GROUP, *block_counts).toDF(
            GROUP, "_query_blocks", "_candidate_blocks"
        )
        group_by_tile = partial(_group_tiles_by_hash, materialize(layout))
    else:
        group_by_tile = partial(
            _group_tiles_by_task,
            *_assign_tiles_to_tasks(
                collected_sizes, block_rows, spark.sparkContext.defaultParallelism
            )
        )

    grouped_queries = group_by_tile(
        queries,
        _hash_block_id(["query_id"], "_query_blocks"),
        _explode_block_ids("_candidate_blocks"),
    )
    grouped_candidates = group_by_tile(
        candidates,
        _explode_block_ids("_query_blocks"),
        _hash_block_id(key, "_candidate_blocks"),
    )
    return grouped_queries.cogroup(grouped_candidates)


def _group_tiles_by_hash(
    layout: DataFrame, side: DataFrame, *blocks: Column
) -> GroupedData:
    return (
        _with_tile_key(lookup_join(side, layout, GROUP), blocks)
        .drop(*layout.columns[1:])
        .groupBy(*_TILE_KEY)
    )


def _group_tiles_by_task(
    layout: pa.Table, tasks: int, side: DataFrame, *blocks: Column
) -> GroupedData:
    # Tiles occupy consecutive intervals of the range [0, tasks). A tile's task id is the floor of its midpoint.
    task_id = F.expr(
        "int(_first_task + (_query_block * _candidate_blocks + _candidate_block + 0.5D) * _tile_share)"
    )
    tiled = _with_tile_key(_join_layout(side, layout), blocks).withColumn(
        "_task", task_id
    )
    return (
        tiled.drop(*layout.column_names[1:])
        .repartitionById(tasks, "_task")
        .groupBy("_task", *_TILE_KEY)
    )


def _assign_tiles_to_tasks(
    group_sizes: pa.Table, block_rows: int, cores: int
) -> tuple[pa.Table, int]:
    """Return the layout table (block counts and task range per group) and the total number of tasks."""
    query_counts, candidate_counts = (
        group_sizes[side].to_numpy().astype(float) for side in ("queries", "candidates")
    )
    block_rows = min(
        block_rows,
        max(
            _SMALLEST_BLOCK,
            math.sqrt(query_counts @ candidate_counts / (_TILES_PER_CORE * cores)),
        ),
    )
    query_blocks, candidate_blocks = (
        np.ceil(counts / block_rows).astype(int)
        for counts in (query_counts, candidate_counts)
    )
    group_costs = query_counts * candidate_counts + _PAIRS_PER_ROW * (
        query_counts * candidate_blocks + candidate_counts * query_blocks
    )
    full_tile_cost = block_rows * (block_rows + 2 * _PAIRS_PER_ROW)
    num_tasks = min(
        _MAX_TASKS, cores * max(1, round(group_costs.sum() / (full_tile_cost * cores)))
    )
    tasks_per_group = group_costs * num_tasks / max(group_costs.sum(), 1)
    layout = {
        GROUP: group_sizes[GROUP],
        "_query_blocks": query_blocks,
        "_candidate_blocks": candidate_blocks,
        "_first_task": tasks_per_group.cumsum() - tasks_per_group,
        "_tile_share": tasks_per_group / (query_blocks * candidate_blocks),
    }
    return pa.table(layout), num_tasks


def _join_layout(side: DataFrame, layout: pa.Table) -> DataFrame:
    if layout.num_rows <= LISTED_KEYS:
        side = filter_by_keys(side, GROUP, layout[GROUP])
    if layout.num_rows == 1:
        return side.withColumns(
            {name: F.lit(layout[name][0].as_py()) for name in layout.column_names[1:]}
        )
    return side.join(F.broadcast(side.sparkSession.createDataFrame(layout)), GROUP)


def _with_tile_key(side: DataFrame, blocks: Sequence[Column]) -> DataFrame:
    # Re-alias the group column too, or Spark could not disambiguate the two sides of a self-join.
    key_columns = (
        column.alias(name) for column, name in zip((F.col(GROUP), *blocks), _TILE_KEY)
    )
    return side.select(*side.drop(GROUP).columns, *key_columns)


def _hash_block_id(key: Sequence[str], blocks: str) -> Column:
    return F.pmod(F.xxhash64(*key), blocks)


def _explode_block_ids(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
