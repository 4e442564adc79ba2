"""Helpers to build small test corpora and query DataFrames."""

import numpy as np
import pyarrow as pa

from lumavec.operators.corpus import Corpus

ROW_SCHEMA = "id bigint, v array<float>, label bigint"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, change_type string, commit_version bigint"


def create_df(spark, rows, schema):
    """Create a DataFrame from an Arrow table to avoid running a Python job each time it is read."""
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def make_corpus(spark, rows, dimension=2):
    return Corpus(
        create_df(spark, rows, ROW_SCHEMA),
        vector="v",
        dimension=dimension,
        filterable=("id", "label"),
    )


def make_queries(spark, vectors):
    return create_df(
        spark, list(enumerate(vectors)), "query_id bigint, query_vector array<double>"
    )


def make_clustered_rows(num_rows, dimension=16, clusters=12, noise=0.15, seed=0):
    """Generate rows with vectors sampled around random centroids, labelled by cluster."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(clusters, size=num_rows)
    vectors = rng.normal(size=(clusters, dimension))[labels] + rng.normal(
        0, noise, (num_rows, dimension)
    )
    return list(
        zip(range(num_rows), vectors.astype(np.float32).tolist(), labels.tolist())
    )


def vectors_by_key(rows):
    return {row[0]: np.array(row[1]) for row in rows}


def collect_ranked_ids(hits_df):
    return [row.id for row in hits_df.orderBy("rank").collect()]
