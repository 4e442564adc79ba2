"""Self-join of signatures by Hamming distance, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a binary value of 16-bit symbols. The distance between two is the number of differing symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.limits import IntConfig
from lumavec.llm.arrays import chunks, map_column, run_offsets, run_sums, to_bytes
from lumavec.llm.components import EdgePredicate, components_within_groups
from lumavec.llm.packets import Batches, Shard, map_reduce_records
from lumavec.llm.words import GOLDEN_GAMMA, mix64
from lumavec.operators.batches import to_list_array
from lumavec.operators.joins import join_many_to_one
from lumavec.workspace import materialize

SYMBOL_BITS = 16
# Number of signatures per block. Larger buckets are split into multiple blocks.
BLOCK_SIGNATURES = IntConfig("spark.lumavec.blockSignatures", 1024)

# Aggregates of the nodes that share a key: partial (per input chunk, fewer than 65,536 nodes) and total.
_PARTIAL_BUCKET_DTYPE = np.dtype([("key", "<i8"), ("roster", "<i8"), ("size", "<u2")])
_BUCKET_TOTAL_DTYPE = np.dtype([("key", "<i8"), ("roster", "<i8"), ("size", "<i8")])


@dataclass(frozen=True)
class MultiIndex:
    """Generates bucket keys such that signatures of ``length`` symbols within ``radius`` always share a key.

    The signature is split into enough chunks that, by the pigeonhole principle, one of them has
    at most ``chunk_errors`` mismatches. Each combination of mismatch positions in a chunk gives one key:
    a hash of the chunk's remaining symbols.
    """

    length: int
    radius: int
    chunk_errors: int = 1

    def __post_init__(self):
        if (
            min(self.radius, self.chunk_errors) < 0
            or self.length // self.chunks <= self.chunk_errors
        ):
            raise ValueError(f"{self} leaves a chunk no symbol to match on")

    @property
    def chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    def probes(self) -> list[tuple[int, ...]]:
        """Return the symbol positions that must match for each key."""
        chunks = np.array_split(np.arange(self.length), self.chunks)
        return [
            probe
            for chunk in chunks
            for probe in combinations(chunk.tolist(), len(chunk) - self.chunk_errors)
        ]

    def keys(self, signatures: pa.Array) -> np.ndarray:
        """Return a matrix of bucket keys with one row per signature."""
        position_salts = (
            np.arange(1, self.length + 1, dtype=np.uint64)[:, None] << SYMBOL_BITS
        )
        symbol_hashes = mix64(
            np.ascontiguousarray(self._symbols(signatures).T) + position_salts
        )
        return np.stack(
            [symbol_hashes[list(probe)].sum(axis=0) for probe in self.probes()], axis=1
        ).view(np.int64)

    def comparer(self, signatures: pa.ChunkedArray) -> EdgePredicate:
        symbols = self._symbols(signatures)
        return (
            lambda row, candidates: (symbols[candidates] != symbols[row]).sum(
                axis=1, dtype=np.uint16
            )
            <= self.radius
        )

    def _symbols(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return to_bytes(signatures)[0].view("<u2").reshape(-1, self.length)


def hamming_clusters(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Cluster ``(node, signature)`` rows so that any two within the radius get the same ``component``.

    Node IDs must be unique. Nodes with no neighbour within the radius are omitted. Only keys are
    shuffled to find the buckets, and buckets with identical members are searched only once.
    """
    signatures = signatures.select("node", "signature")
    keys = map_column(
        signatures,
        "signature",
        lambda chunk: [to_list_array(index.keys(chunk))],
        "keys array<long>",
    )
    entries = keys.select("node", F.explode("keys").alias("group"))
    weight = F.lit(1 / BLOCK_SIGNATURES.of(signatures.sparkSession))
    buckets = materialize(_find_candidate_buckets(signatures, index))
    members = materialize(
        join_many_to_one(
            entries, buckets, ["group"], "inner", salt=F.col("node"), counts="size"
        )
    )
    members = members.withColumns({"weight": weight, "load": F.col("size") * weight})
    return components_within_groups(
        members, signatures.withColumnRenamed("signature", "payload"), index.comparer
    )


def _find_candidate_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the key (as ``group``) and ``size`` of buckets with two or more nodes, deduplicated by membership."""

    def map_buckets(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunks(batches, "signature"):
            keys = index.keys(chunk["signature"])
            order = np.argsort(keys, axis=None)
            columns = [
                keys.ravel()[order],
                chunk["node"].to_numpy()[order // keys.shape[1]],
                np.ones(keys.size),
            ]
            yield _merged(
                np.rec.fromarrays(columns, _PARTIAL_BUCKET_DTYPE),
                run_offsets(columns[0]),
                _PARTIAL_BUCKET_DTYPE,
            )

    def reduce_buckets(shards: Iterator[Shard]) -> Batches:
        for partials, offsets in shards:
            totals = _merged(partials, offsets, _BUCKET_TOTAL_DTYPE)
            yield pa.record_batch(
                {
                    name: totals[name][totals["size"] > 1]
                    for name in _BUCKET_TOTAL_DTYPE.names
                }
            )

    buckets = map_reduce_records(
        signatures,
        map_buckets,
        reduce_buckets,
        "key long, roster long, size long",
        dtype=_PARTIAL_BUCKET_DTYPE,
        key=lambda partials: partials["key"].view(np.uint64),
        expected=signatures.count() * len(index.probes()),
    )
    return (
        buckets.groupBy("size", "roster")
        .agg(F.min("key").alias("group"))
        .drop("roster")
    )


def _merged(partials: np.ndarray, offsets: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Merge the partial aggregates in each run into one record.

    ``roster`` is a membership checksum: the sum of the node hashes. Single-node buckets store the
    node ID instead, which compresses better.
    """
    checksums = partials["roster"]
    sizes = run_sums(partials["size"], offsets, np.int64)
    hash_sums = run_sums(
        np.where(
            partials["size"] > 1,
            checksums,
            mix64(checksums.view(np.uint64) + GOLDEN_GAMMA).view(np.int64),
        ),
        offsets,
    )
    return np.rec.fromarrays(
        [
            partials["key"][offsets[:-1]],
            np.where(sizes > 1, hash_sums, checksums[offsets[:-1]]),
            sizes,
        ],
        dtype,
    )
