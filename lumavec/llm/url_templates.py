"""Learn a tree of path templates for each host, level by level, from counts of labelled URLs.

A path's shape is its list of segments, with numbers and hexadecimal ids replaced by ``*``. Under each
high-cardinality node, rare segments collapse into one wildcard. Sibling branches that are
statistically indistinguishable are merged, as in ``/{de|fr}/news/*``.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.llm.arrays import map_column
from lumavec.operators.joins import join_many_to_one
from lumavec.workspace import materialize

WILDCARD = "*"

_IDENTIFIER = r"(?i)(?<![0-9a-z-])(?=[a-f-]*[0-9])[0-9a-f-]{16,}|[0-9]+"
# Number of hash buckets used to compare the child segments of branches.
_CHILD_SEGMENT_BUCKETS = 32
_NODE_KEY_COLUMNS = ["host", "template"]


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for generalising paths and rejecting templates.

    The tree has at most ``depth`` levels; the remainder of a deeper path is treated as one segment. Under
    a node with more than ``fan_out`` distinct segments, those with less than ``1 / fan_out`` of its URLs
    become a wildcard. Two branches are merged unless their label or child segment distributions differ
    by ``merge_z`` standard deviations in a likelihood-ratio test.

    A template's purity is its fraction of bad labels, smoothed with ``smoothing`` pseudo-counts towards its
    host's fraction, which is in turn smoothed towards ``prior``. Templates at or above ``reject_purity`` are rejected.
    """

    depth: int = 8
    fan_out: int = 16
    merge_z: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.5
    reject_purity: float = 0.8


def path_shape(path: Column, settings: TemplateSettings) -> Column:
    """Split a path into segments with ids masked, ignoring leading, trailing and repeated slashes."""
    masked = F.regexp_replace(F.btrim(path, F.lit("/")), _IDENTIFIER, WILDCARD)
    return F.split(masked, "/+", settings.depth)


def learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``template``, ``purity`` and ``rejected`` flag for each ``host`` and ``shape`` in ``urls``.

    The ``bad`` label is a nullable boolean. Everything after the first aggregation operates on
    distinct shapes, and no task collects more than a node's bounded set of branches.
    """
    counts = [
        F.count("*").alias("urls"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    ]
    levels = [
        materialize(
            urls.groupBy("host", "shape").agg(*counts).withColumn("template", F.lit(""))
        )
    ]
    for level in range(levels[0].agg(F.max(F.size("shape"))).first()[0] or 0):
        levels.append(
            materialize(
                _extend_templates(
                    levels[-1].filter(F.size("shape") > level), level, settings
                )
            )
        )
    shapes = reduce(
        DataFrame.unionByName,
        (df.filter(F.size("shape") == size) for size, df in enumerate(levels)),
    )

    def smoothed_purity(prior: Column) -> Column:
        return (F.sum("bad") + settings.smoothing * prior) / (
            F.sum("labelled") + settings.smoothing
        )

    hosts = materialize(
        shapes.groupBy("host").agg(
            smoothed_purity(F.lit(settings.prior)).alias("host_purity")
        )
    )
    templates = (
        _left_join_shapes(shapes, hosts, ["host"])
        .groupBy(*_NODE_KEY_COLUMNS)
        .agg(smoothed_purity(F.first("host_purity")).alias("purity"))
    )
    scored = _left_join_shapes(
        shapes, materialize(templates), _NODE_KEY_COLUMNS
    ).select("host", "shape", "template", "purity")
    return scored.withColumn("rejected", F.col("purity") >= settings.reject_purity)


def _left_join_shapes(
    shapes: DataFrame, lookup: DataFrame, key: list[str]
) -> DataFrame:
    return join_many_to_one(shapes, lookup, key, "left", salt=F.struct(*shapes.columns))


def _extend_templates(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Extend each shape's template with the branch for its segment at ``level``."""
    shape_segments = shapes.withColumn("segment", F.get("shape", level))
    segment_counts = shape_segments.groupBy(*_NODE_KEY_COLUMNS, "segment").agg(
        F.sum("urls").alias("urls")
    )
    high_fan_out = segment_counts.groupBy(*_NODE_KEY_COLUMNS).agg(
        F.count("*").alias("fan_out"), F.sum("urls").alias("node_urls")
    )
    high_fan_out = materialize(high_fan_out.filter(F.col("fan_out") > settings.fan_out))
    is_literal = F.col("urls") * settings.fan_out >= F.zeroifnull("node_urls")
    literals = (
        _left_join_shapes(segment_counts, high_fan_out, _NODE_KEY_COLUMNS)
        .filter(is_literal)
        .select(*_NODE_KEY_COLUMNS, "segment", F.lit(True).alias("literal"))
    )
    shape_segments = _left_join_shapes(
        shape_segments, materialize(literals), [*_NODE_KEY_COLUMNS, "segment"]
    )
    shape_segments = shape_segments.withColumn(
        "segment", F.when(F.col("literal"), F.col("segment")).otherwise(WILDCARD)
    )

    child_bucket = F.pmod(
        F.xxhash64(F.get("shape", level + 1)), F.lit(_CHILD_SEGMENT_BUCKETS)
    ).alias("follower")
    bucket_counts = shape_segments.groupBy(
        *_NODE_KEY_COLUMNS, "segment", child_bucket
    ).agg(*(F.sum(name).alias(name) for name in ("urls", "labelled", "bad")))
    counts_struct = F.struct("segment", "follower", "urls", "labelled", "bad")
    nodes = (
        bucket_counts.groupBy(*_NODE_KEY_COLUMNS)
        .agg(F.collect_list(counts_struct).alias("tallies"))
        .filter(F.size("tallies") > 1)
    )

    def compute_merges(chunk: pa.Array) -> list[pa.Array]:
        merges = [_merge_branches(node, settings.merge_z) for node in chunk.to_pylist()]
        return [
            pa.array(
                merges,
                pa.list_(pa.struct({"segment": pa.string(), "branch": pa.string()})),
            )
        ]

    branches = map_column(
        nodes,
        "tallies",
        compute_merges,
        "merges array<struct<segment string, branch string>>",
    )
    shape_segments = _left_join_shapes(
        shape_segments,
        materialize(branches.select(*_NODE_KEY_COLUMNS, F.inline("merges"))),
        [*_NODE_KEY_COLUMNS, "segment"],
    )
    template = F.concat_ws("/", "template", F.coalesce("branch", "segment"))
    return shape_segments.withColumn("template", template).select(*shapes.columns)


@dataclass
class _Branch:
    segments: list[str]
    labels: Counter
    followers: Counter

    def resembles(self, other: "_Branch", z: float) -> bool:
        """Check whether two branches can merge. Labelled and unlabelled ones never do, so labels cannot leak."""
        if bool(self.labels) != bool(other.labels):
            return False
        return not _distributions_differ(
            self.labels, other.labels, z
        ) and not _distributions_differ(self.followers, other.followers, z)

    def absorb(self, other: "_Branch") -> None:
        self.segments = sorted({*self.segments, *other.segments})
        self.labels += other.labels
        self.followers += other.followers


def _merge_branches(bucket_counts: list[dict], z: float) -> list[tuple[str, str]]:
    """Greedily merge each branch, largest first, into the first similar one. Return ``(segment, branch)`` for merged segments."""
    branches: dict[str, _Branch] = {}
    for row in bucket_counts:
        labels = Counter(bad=row["bad"], good=row["labelled"] - row["bad"])
        partial_branch = _Branch(
            [row["segment"]], labels, Counter({row["follower"]: row["urls"]})
        )
        branches.setdefault(row["segment"], _Branch([], Counter(), Counter())).absorb(
            partial_branch
        )

    merged: list[_Branch] = []
    for branch in sorted(
        branches.values(), key=lambda b: (-b.followers.total(), b.segments)
    ):
        if similar := next(
            (candidate for candidate in merged if candidate.resembles(branch, z)), None
        ):
            similar.absorb(branch)
        else:
            merged.append(branch)
    alternatives = (branch.segments for branch in merged if len(branch.segments) > 1)
    return [
        (segment, "{" + "|".join(segments) + "}")
        for segments in alternatives
        for segment in segments
    ]


def _distributions_differ(first: Counter, second: Counter, z: float) -> bool:
    """Run a G-test of homogeneity, using the Wilson-Hilferty approximation of the chi-squared quantile."""
    pooled = first + second
    degrees_of_freedom = len(pooled) - 1
    if degrees_of_freedom < 1:
        return False
    statistic = 2 * sum(
        count * math.log(count / counts.total() * pooled.total() / pooled[category])
        for counts in (first, second)
        for category, count in sorted(counts.items())
    )
    variance = 2 / (9 * degrees_of_freedom)
    return (
        statistic > degrees_of_freedom * (1 - variance + z * math.sqrt(variance)) ** 3
    )
