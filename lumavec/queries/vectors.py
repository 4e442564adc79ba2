"""Vector table maintenance: import, publishing, reshaping and compression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.functions.vectors import norm, normalize
from lumavec.operators.changes import INSERT, POSTIMAGE
from lumavec.operators.compression import unpack_codes, quantize
from lumavec.operators.layout import build_transposed_blocks
from lumavec.plans.training import store_product_codes, store_reduced_vectors
from lumavec.plans.vector_tables import import_vector_files, publish_vectors
from lumavec.queries.inputs import (
    DIMENSION,
    new_scratch_table_name,
    read_repartitioned_image_corpus,
    read_repartitioned_table,
)
from lumavec.sources.catalog import append_table, overwrite_table, register_table
from lumavec.sources.tables import read_table, table_path
from lumavec.workspace import create_scratch_database


def import_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import vectors and return the dimension count and validation status of each, including quarantined rows."""
    path = table_path(data_dir, "image_vectors")
    result = import_vector_files(
        spark, path, new_scratch_table_name(spark, "vectors"), DIMENSION
    )
    all_vectors = result.written.withColumn("reason", F.lit("ok")).unionByName(
        result.quarantined
    )
    return all_vectors.select(
        "id",
        F.array_size("image_embeddings").alias("dimensions"),
        F.col("reason").alias("status"),
    )


def publish_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the precomputed vectors that have a matching image as a change-tracked table."""
    database = create_scratch_database(spark)
    vectors_table, images_table = (
        register_table(
            spark, f"{database}.{name}", table_path(data_dir, name), like=name
        )
        for name in ("image_vectors", "images")
    )
    return publish_vectors(spark, vectors_table, images_table, f"{database}.vectors")


def append_embedding_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vector snapshot as batch 0, then append inserted and updated vectors from the change feed."""
    table = new_scratch_table_name(spark, "embedding_batches")
    snapshot = read_table(spark, data_dir, "image_vectors").withColumn(
        "batch_no", F.lit(0).cast("bigint")
    )
    overwrite_table(snapshot.select("id", "batch_no", "image_embeddings"), table)
    changes = read_table(spark, data_dir, "vector_changes").filter(
        F.col("change_type").isin(INSERT, POSTIMAGE)
    )
    return append_table(changes.withColumnRenamed("commit_version", "batch_no"), table)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's L2 norm and the corresponding unit vector."""
    vectors = read_repartitioned_table(
        spark, data_dir, "image_vectors", "id", "image_embeddings"
    )
    unit_vector = normalize("image_embeddings", "norm").cast("array<float>")
    return vectors.withColumn("norm", norm("image_embeddings")).select(
        "id", "norm", unit_vector.alias("unit_vector")
    )


def transpose_vector_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the unit vectors in blocks of 1,024, producing one array per block and dimension."""
    return build_transposed_blocks(read_repartitioned_image_corpus(spark, data_dir))


def quantize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the vectors to one byte per component and write them to a table."""
    return overwrite_table(
        quantize(read_repartitioned_image_corpus(spark, data_dir)),
        new_scratch_table_name(spark, "compact_vectors"),
    )


def train_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product quantization codebooks and encode each vector as 64 one-byte codes."""
    codes, _ = store_product_codes(
        read_repartitioned_image_corpus(spark, data_dir),
        new_scratch_table_name(spark, "codes"),
    )
    return codes.select("id", unpack_codes("codes").alias("codes"))


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each unit vector onto the top 64 principal components."""
    return store_reduced_vectors(
        read_repartitioned_image_corpus(spark, data_dir),
        new_scratch_table_name(spark, "reduced_vectors"),
    )
