"""Connected components, from an edge table or from edges found by comparing nodes within groups."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumavec.limits import IntConfig
from lumavec.llm.arrays import CHUNK_BYTES, run_offsets, to_bytes, rebatch_by_key
from lumavec.operators.joins import join_many_to_one
from lumavec.operators.sizing import broadcast_if_small
from lumavec.workspace import materialize

# The graph is contracted until it has at most this many edges, then labelled in a single task.
MAX_EDGES_PER_TASK = IntConfig("spark.lumavec.taskLinks", 1_000_000)

_INITIAL_GROUPS = 3
_MIN_COMPONENT_FRACTION = 1 / 8

# A predicate takes a row index and an array of candidate row indices, and returns a mask of the adjacent candidates.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
EdgePredicateFactory = Callable[[pa.ChunkedArray], EdgePredicate]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edges ``(a, b)`` with the smallest node ID in its ``component``.

    Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, 2020): each node
    is merged into the neighbour with the smallest hash, which takes a logarithmic number of iterations.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > MAX_EDGES_PER_TASK.of(edges.sparkSession):
        endpoints = [
            F.struct(
                F.xxhash64(name, F.lit(len(contractions))).alias("draw"),
                F.col(name).alias("node"),
            )
            for name in "ab"
        ]
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("choice"),
        )
        contractions.append(
            materialize(
                candidates.groupBy("node").agg(
                    F.min("choice")["node"].alias("component")
                )
            )
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_small_graph, "node long, component long")
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return materialize(_relabel(labels, "component", materialize(min_nodes)))


def components_within_groups(
    members: DataFrame, payloads: DataFrame, predicate_factory: EdgePredicateFactory
) -> DataFrame:
    """Find connected components, covering every pair in a group whose payloads satisfy the edge predicate.

    ``members`` has ``group``, ``node``, the node's ``weight`` as a fraction of one task's capacity,
    and the group's total weight as ``load``. ``payloads`` has ``node`` and ``payload``.

    Candidate pairs are never materialised: tasks return spanning forests. The first pass compares each
    node only within its highest-load groups, and hashes groups too large for one task into overlapping
    blocks. This connects large clusters of similar nodes in linear time. The second pass compares each
    group's residual nodes (those outside its largest component) with all its members, block by block.
    """
    group_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("load"), "group")
    )
    members = materialize(members.withColumn("first", group_rank <= _INITIAL_GROUPS))
    num_blocks = F.when(F.col("load") > 1, F.ceil(2 * F.col("load"))).otherwise(1)
    tile_ids = F.array_distinct(
        F.array(
            *(F.xxhash64("group", _assign_block(num_blocks, seed)) for seed in range(2))
        )
    )
    tiles = members.filter("first").select(
        "node", F.col("node").alias("component"), F.explode(tile_ids).alias("tile")
    )
    labels = connected_components(
        _compute_spanning_forests(
            tiles.withColumn("side", F.lit(0)), payloads, predicate_factory
        )
    )

    members = members.withColumn("unfinished", ~F.col("first") | (F.col("load") > 1))
    if members.filter("unfinished").isEmpty():
        return labels
    members = members.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    residual_edges = _compute_spanning_forests(
        _build_residual_tiles(_find_unresolved_groups(materialize(members))),
        payloads,
        predicate_factory,
    )
    return connected_components(labels.toDF("a", "b").union(residual_edges))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_many_to_one(
        df, labels.toDF(column, "label"), [column], "left", salt=F.struct(*df.columns)
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches, axis=1), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def _assign_block(num_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), num_blocks)


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of groups that may still contain undiscovered edges.

    Groups that are dominated by the same component, and each hold a sizeable fraction of it, are
    merged so that the component is shuffled once rather than once per group.
    """
    weight = F.sum("weight").alias("weight")
    unfinished = F.bool_or("unfinished").alias("unfinished")
    group_components = members.groupBy("group", "component").agg(weight, unfinished)
    groups = group_components.groupBy("group").agg(
        F.max(F.struct("weight", "component")).alias("main"), weight, unfinished
    )
    groups = groups.filter(
        F.col("unfinished") & (F.col("weight") > F.col("main.weight"))
    )

    component_weights = (
        members.dropDuplicates(["node"])
        .groupBy("component")
        .agg(F.sum("weight").alias("whole"))
    )
    is_dominated = F.col("main.weight") >= F.greatest(
        F.col("weight") / 2, F.col("whole") * _MIN_COMPONENT_FRACTION
    )
    merged_id = (
        F.when(is_dominated, F.xxhash64("component"))
        .otherwise(F.col("group"))
        .alias("merged")
    )
    group_mapping = materialize(
        groups.join(
            component_weights, F.col("main.component") == F.col("component")
        ).select("group", merged_id)
    )
    regrouped = join_many_to_one(
        members, group_mapping, ["group"], "inner", salt=F.col("node")
    )
    return materialize(
        regrouped.select(
            F.col("merged").alias("group"), "node", "component", "weight"
        ).distinct()
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of residual nodes with itself and every other block in its group."""
    group_components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = group_components.groupBy("group").agg(
        F.max_by("component", "weight").alias("main"),
        F.ceil(F.max("weight")).alias("main_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    main_blocks = F.col("main_blocks")
    residual_blocks = F.col("stray_blocks")
    layout = materialize(layout.filter(residual_blocks > 0))
    is_residual = F.col("component") != F.col("main")
    num_partners = residual_blocks + F.when(is_residual, main_blocks).otherwise(0)
    block_pairs = join_many_to_one(
        members, layout, ["group"], "inner", salt=F.col("node")
    ).select(
        "group",
        "node",
        "component",
        F.when(is_residual, _assign_block(residual_blocks))
        .otherwise(residual_blocks + _assign_block(main_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    side = F.signum(F.col("block") - F.col("partner")).cast("int")
    return block_pairs.select(
        "node", "component", tile.alias("tile"), side.alias("side")
    )


def _compute_spanning_forests(
    tiles: DataFrame, payloads: DataFrame, predicate_factory: EdgePredicateFactory
) -> DataFrame:
    """Return the edges between components that form a spanning forest of each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_tiles(batches):
            has_edge = predicate_factory(rows["payload"])
            components = rows["component"].to_numpy()
            sides = rows["side"].to_numpy()
            edges = set()
            for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
                edges.update(
                    _find_spanning_edges(
                        np.arange(start, end), components, sides, has_edge
                    )
                )
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T), names=["a", "b"]
            )

    assignments = tiles.groupBy("node", "component").agg(
        F.collect_list(F.struct("tile", "side")).alias("seats")
    )
    tile_rows = payloads.join(broadcast_if_small(materialize(assignments)), "node")
    tile_rows = tile_rows.select("component", "payload", F.inline("seats"))
    return (
        tile_rows.repartition("tile")
        .sortWithinPartitions("tile", "component")
        .mapInArrow(find_edges, "a long, b long")
    )


def _chunk_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for rows in rebatch_by_key(batches, "tile"):
        tile_offsets = run_offsets(rows["tile"].to_numpy())
        byte_offsets = to_bytes(rows["payload"])[1][tile_offsets[:-1]]
        for start, end in pairwise(
            tile_offsets[run_offsets(byte_offsets // CHUNK_BYTES)]
        ):
            yield rows.slice(start, end - start)


def _find_spanning_edges(
    unvisited: np.ndarray,
    components: np.ndarray,
    sides: np.ndarray,
    has_edge: EdgePredicate,
) -> Iterator[tuple[int, int]]:
    """Traverse a tile's graph, comparing each row only with unvisited rows on the other side (any side, if 0)."""
    while len(unvisited) > 1:
        root = int(components[unvisited[0]])
        reached = components[unvisited] == root
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            row = frontier.pop()
            candidates = (
                unvisited[sides[unvisited] != sides[row]] if sides[row] else unvisited
            )
            adjacent_components = components[candidates[has_edge(row, candidates)]]
            if len(adjacent_components):
                yield from (
                    (root, component) for component in adjacent_components.tolist()
                )
                reached = np.isin(components[unvisited], adjacent_components)
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
