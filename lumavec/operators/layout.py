"""Vectors laid out as transposed matrix blocks, for consumers that score by matrix multiplication."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.operators.batches import to_list_array, to_matrix, normalize_rows
from lumavec.operators.corpus import Corpus
from lumavec.operators.numbering import with_row_index

BLOCK_SCHEMA = "block_no bigint, dimension int, first_id bigint, last_id bigint, components array<float>"


def build_transposed_blocks(corpus: Corpus, block_size: int = 1024) -> DataFrame:
    """Split the unit vectors into blocks in key order and return one row of ``components`` per block and dimension."""
    (key,), vector_col, dimension = corpus.key, corpus.vector, corpus.dimension

    def transpose_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        return pa.table(
            {
                "block_no": pa.repeat(block["block_no"][0], dimension),
                "dimension": np.arange(dimension, dtype=np.int32),
                "first_id": pa.repeat(block[key][0], dimension),
                "last_id": pa.repeat(block[key][-1], dimension),
                "components": to_list_array(
                    normalize_rows(to_matrix(block[vector_col])).T.astype(np.float32)
                ),
            }
        )

    indexed = with_row_index(
        corpus.rows.select(F.col(key).cast("bigint"), vector_col), key, "_place"
    )
    blocks = indexed.select(
        F.expr(f"_place div {block_size:d}").alias("block_no"), key, vector_col
    )
    return blocks.groupBy("block_no").applyInArrow(transpose_block, BLOCK_SCHEMA)
