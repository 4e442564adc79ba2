"""Mix data sources to target weights with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a domain, language and source hierarchy, and the token budget is
allocated top-down by weight. Each leaf then samples its documents over successive epochs, with a
different seeded order per epoch, until its budget is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumavec.operators.joins import join_many_to_one
from lumavec.workspace import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

_SAMPLE_KEY_BITS = 60
# Approximate size of a leaf's sample key buckets. Only the bucket containing the budget cutoff is sorted.
_DOCUMENTS_PER_BUCKET = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domains`` maps each source to its domain. Unmapped sources and null names fall under ``unknown``.
    ``weights`` maps a node's path, such as ``("web",)`` or ``("web", "en", "forum")``, to its weight
    relative to its siblings. Leading ``"*"`` wildcards match any ancestor, as in ``("*", "en")``.
    The default weight is 1, and a weight of 0 excludes the node. The budget is ``total_tokens`` if set,
    otherwise ``corpus_share`` of all tokens. Each document is sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min([self.total_tokens or 0, self.corpus_share, *self.weights.values()]) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs at least one epoch, and no negative weight or budget"
            )


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_documents(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample documents ``(doc_id, lang, source)`` into a mixture, returning one row per document and epoch.

    The output contains the full input row as ``document``, its zero-based ``epoch`` and ``n_tokens``,
    and its leaf's ``domain``, ``lang``, ``source``, ``supply`` and ``budget``. ``token_count`` gives
    each document's size and defaults to the word count of ``text``. Documents are never truncated:
    the one that exhausts a budget is the last one sampled. Documents with no tokens, such as null
    texts, are excluded. Duplicate rows are counted separately. Within a leaf, rows with the same or
    a null id share a sample key and are sampled together. Empty input produces empty output.

    The documents are not shuffled as long as the plan, which has one row per leaf, can be broadcast.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN))
    labeled = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.coalesce(_map_lookup(config.domains, source), F.lit(UNKNOWN)).alias("domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        # Wrapping the count in a generator stops Spark from evaluating it a second time for the filter.
        F.explode(
            F.array(
                (word_count("text") if token_count is None else token_count).cast(
                    "long"
                )
            )
        ).alias("n_tokens"),
    ).filter(F.col("n_tokens") > 0)

    doc_sizes = materialize(labeled.drop("document"))
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
    )
    plan = materialize(
        _with_sampling_cutoffs(
            materialize(allocate_budgets(leaves, config)), doc_sizes, config.seed
        )
    )

    joined = join_many_to_one(labeled, plan, LEVELS, "inner", salt=F.col("doc_id"))
    in_partial_epoch = _sample_key(config.seed, F.col("full_epochs")) <= F.col(
        "last_draw"
    )
    num_epochs = F.col("full_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    epoch = F.explode(
        F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs.cast("int") - 1))
    )
    return joined.select(
        "document", epoch.alias("epoch"), "n_tokens", *LEVELS, "supply", "budget"
    )


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer token ``budget`` column to the leaves ``(domain, lang, source, supply)``.

    A node whose share exceeds its capacity is capped, and the shortfall is redistributed among its
    siblings by weight. Only the shortfall they cannot absorb is passed up to the parent's siblings.
    """
    weights = [_resolve_weight(config, depth) for depth in range(1, len(LEVELS) + 1)]
    capacity = F.when(
        F.least(*weights) > 0, F.col("supply") * config.max_epochs
    ).otherwise(0)
    tree = materialize(leaves.withColumns({"root": F.lit(True), "capacity": capacity}))

    target = (
        F.floor(F.sum("supply") * config.corpus_share)
        if config.total_tokens is None
        else config.total_tokens
    )
    budgets = tree.groupBy("root").agg(
        F.least(F.lit(target), F.sum("capacity")).alias("budget")
    )
    for depth, (level, weight) in enumerate(zip(LEVELS, weights)):
        parent_cols = ["root", *LEVELS[:depth]]
        children = (
            tree.groupBy(*parent_cols, level)
            .agg(F.sum("capacity").alias("capacity"))
            .filter(F.col("capacity") > 0)
        )
        budgets = _allocate_to_children(
            children.withColumn("weight", weight).join(budgets, parent_cols),
            parent_cols,
            level,
        )
    return tree.join(budgets, ["root", *LEVELS], "left").select(
        *leaves.columns, F.zeroifnull("budget").alias("budget")
    )


def _allocate_to_children(
    children: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by water-filling, preserving the exact token total."""
    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("budget")
    sibling_window = Window.partitionBy(*parent_cols).orderBy(capacity / weight, level)
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # With this ordering, a child is capped if its share reaches its capacity when all earlier siblings are capped.
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    children = children.withColumn(
        "short", capacity * remaining_weight <= remaining_budget * weight
    )

    is_capped = F.col("short")
    uncapped_budget = budget - F.sum(F.when(is_capped, capacity).otherwise(0)).over(
        full_window
    )
    uncapped_weight = F.sum(F.when(~is_capped, weight))
    # Round the running total rather than each share to keep the sum exact.
    children = children.withColumn(
        "given",
        F.round(
            uncapped_budget
            * (uncapped_weight.over(running_window) / uncapped_weight.over(full_window))
        ),
    )
    share = F.least(
        capacity,
        (F.col("given") - F.zeroifnull(F.lag("given").over(sibling_window))).cast(
            "long"
        ),
    )
    return children.select(
        *parent_cols,
        level,
        F.when(is_capped, capacity).otherwise(share).alias("budget")
    )


def _with_sampling_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, seed: int
) -> DataFrame:
    """Add each leaf's ``full_epochs`` count and ``last_draw``, the sample key cutoff for its final partial epoch."""
    plan = budgets.withColumns(
        {
            "full_epochs": F.expr("budget div supply"),
            "left": F.col("budget") % F.col("supply"),
        }
    )
    sample_key = _sample_key(seed, F.col("full_epochs"))
    num_buckets = F.ceil(F.col("documents") / _DOCUMENTS_PER_BUCKET)
    bucketed = join_many_to_one(
        doc_sizes, plan.filter(F.col("left") > 0), LEVELS, "inner", salt=F.col("doc_id")
    ).select(
        *LEVELS,
        "left",
        "n_tokens",
        sample_key.alias("last_draw"),
        F.floor(sample_key / 2**_SAMPLE_KEY_BITS * num_buckets).alias("bucket")
    )
    cutoff_buckets = materialize(_find_budget_cutoff(bucketed, "bucket"))
    candidates = join_many_to_one(
        bucketed.drop("left"),
        cutoff_buckets,
        [*LEVELS, "bucket"],
        "inner",
        salt=F.col("last_draw"),
    )
    return plan.drop("left").join(
        _find_budget_cutoff(candidates, "last_draw").drop("left"), list(LEVELS), "left"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that exhausts each leaf's budget ``left``, and the budget remaining just before it."""
    totals = df.groupBy(*LEVELS, "left", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - F.col("n_tokens")
    totals = totals.withColumn("left", F.col("left") - preceding_tokens)
    return totals.filter(F.col("left").between(1, F.col("n_tokens"))).drop("n_tokens")


def _sample_key(seed: int, epoch: Column) -> Column:
    """Return a document's deterministic sort key for an epoch, independent of partitioning and row order."""
    digest = F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), epoch.cast("string"), F.col("doc_id").cast("string")
        )
    )
    return F.conv(F.substring(digest, 1, _SAMPLE_KEY_BITS // 4), 16, 10).cast("long")


def _resolve_weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of a row's node at ``depth``, using the matching path with the fewest wildcards."""
    weights = {
        path: float(weight)
        for path, weight in config.weights.items()
        if len(path) == depth
    }
    paths = (
        F.array(*[F.lit("*")] * num_wildcards, *LEVELS[num_wildcards:depth])
        for num_wildcards in range(depth)
    )
    return F.coalesce(*(_map_lookup(weights, path) for path in paths), F.lit(1.0))


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    entries = (
        list(value) if isinstance(value, tuple) else value
        for value in chain(*mapping.items())
    )
    return (
        F.try_element_at(F.create_map(*map(F.lit, entries)), key)
        if mapping
        else F.lit(None)
    )
