"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated into a single node.
2. The join clusters all nodes whose signatures are within the search radius of each other.
3. Edges within each cluster are verified on the full shingle sets. Only the texts of clustered nodes are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.limits import MIB, IntConfig
from lumavec.llm.arrays import map_column
from lumavec.llm.components import components_within_groups
from lumavec.llm.hamming import hamming_clusters
from lumavec.llm.minhash import MinHash
from lumavec.operators.joins import join_many_to_one
from lumavec.operators.sizing import broadcast_if_small, ensure_parallelism
from lumavec.workspace import materialize, stored

# Target text size per block. Larger clusters are split into multiple blocks.
BLOCK_TEXT_BYTES = IntConfig("spark.lumavec.blockTextBytes", 2 * MIB)
# Fixed overhead added to each text's size, which also bounds the number of texts per block.
_TEXT_OVERHEAD_BYTES = 4096


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row ``(doc_id, text)``.

    A group is a connected component of the near-duplicate graph. Its ``component_id`` is its smallest
    ``doc_id``, and that document is marked ``kept``. A text shorter than the shingle size has a single
    shingle of all its words. A null text, or one with no words, has no shingles and forms its own group.
    Every row is treated as a document, including duplicate rows and duplicate ids. Null ids sort
    last. Extra columns are ignored, and empty input produces empty output.
    """
    representative_id = F.col("leader.doc_id")
    return _with_representatives(documents, minhash).select(
        "doc_id",
        "n_shingles",
        representative_id.alias("component_id"),
        representative_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    Only the keys of the rows to drop are joined, so the documents are not shuffled as long as those
    keys can be broadcast.
    """
    by_key = _with_representatives(documents, minhash).groupBy("row_key")
    key_stats = by_key.agg(
        F.bool_or(F.col("leader.row_key") == F.col("row_key")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("leads") | (F.col("rows") > 1))
    )

    keyed = documents.select(F.struct("*").alias("row"), _row_key())
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select("row_key")), "row_key", "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("row_key")
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(broadcast_if_small(tied_keys), "row_key", "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("row_key").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Build a key from the id and text hash to distinguish rows with duplicate or null ids."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("row_key")


def _with_representatives(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and ``leader`` (its group representative's id and key)."""
    texts = ensure_parallelism(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id", "text", _row_key()
    )
    sketches = stored(
        map_column(
            texts,
            "text",
            minhash.sketch,
            "n_shingles long, digest binary, signature binary",
        )
    )

    row_ref = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    nodes = by_digest.agg(
        F.min(row_ref).alias("first"),
        F.count("*").alias("rows"),
        F.first("signature").alias("signature"),
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))

    clusters = hamming_clusters(nodes, minhash.index())
    components = _verify_candidate_clusters(
        clusters.join(nodes.select("node", "first.row_key"), "node"), texts, minhash
    )

    duplicates = nodes.join(components, "node", "left").filter(
        F.isnotnull("component") | (F.col("rows") > 1)
    )
    duplicates = materialize(
        duplicates.select(
            "digest", "first", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    lookup = join_many_to_one(
        duplicates, representatives, ["component"], "inner", salt=F.col("digest")
    ).select("digest", "leader")
    joined = join_many_to_one(
        sketches.drop("signature"), lookup, ["digest"], "left", salt=F.col("row_key")
    )
    return joined.select(
        "doc_id", "row_key", "n_shingles", F.coalesce("leader", row_ref).alias("leader")
    )


def _verify_candidate_clusters(
    clusters: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Split candidate clusters into connected components using exact Jaccard similarity."""
    candidates = materialize(
        clusters.select("row_key", "node", F.col("component").alias("group"))
    )
    weight = (F.octet_length("text") + _TEXT_OVERHEAD_BYTES) / BLOCK_TEXT_BYTES.of(
        texts.sparkSession
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "row_key")
    payloads = stored(
        candidate_texts.select(
            "group", "node", weight.alias("weight"), F.col("text").alias("payload")
        )
    )
    if payloads.count() > candidates.count():
        payloads = stored(payloads.dropDuplicates(["node"]))

    group_weights = materialize(
        payloads.groupBy("group").agg(F.sum("weight").alias("load"))
    )
    members = join_many_to_one(
        payloads.drop("payload"), group_weights, ["group"], "inner", salt=F.col("node")
    )
    return components_within_groups(
        members, payloads.select("node", "payload"), minhash.comparer
    )
