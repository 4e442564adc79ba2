"""Helpers that load the standard tables as job inputs: corpora, models and query DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.functions.vectors import is_usable
from lumavec.models.linear import PatchProjection, WordAverage
from lumavec.models.registry import ModelSpec
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_texts, text_queries
from lumavec.operators.sizing import ensure_parallelism
from lumavec.sources.tables import read_table, table_path
from lumavec.workspace import create_scratch_database

DIMENSION = 512
FILTERABLE_COLUMNS = ("id", "label")
LIBRARY_ROOT = "/library"
IMAGE_INDEX = "image_index"
CAPTION_INDEX = "caption_index"


def new_scratch_table_name(spark: SparkSession, table_name: str) -> str:
    """Create a scratch database and return ``table_name`` qualified with it."""
    return f"{create_scratch_database(spark)}.{table_name}"


def with_image_md5(df: DataFrame, image_col: str = "image") -> DataFrame:
    """Replace the image bytes with their MD5 hash so that results can be displayed and compared."""
    return df.withColumn("image_md5", F.md5(image_col)).drop(image_col)


def load_text_model(spark: SparkSession, data_dir: str) -> WordAverage:
    return WordAverage(read_table(spark, data_dir, "word_weights"), DIMENSION)


def text_model_spec(data_dir: str) -> ModelSpec:
    return {
        "kind": "word_average",
        "path": table_path(data_dir, "word_weights"),
        "dimension": DIMENSION,
    }


def load_image_model(spark: SparkSession, data_dir: str) -> PatchProjection:
    return PatchProjection(read_table(spark, data_dir, "patch_weights"), DIMENSION)


def image_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus(
        read_table(spark, data_dir, "image_vectors"),
        dimension=DIMENSION,
        filterable=FILTERABLE_COLUMNS,
    )


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str, key: str, *columns: str
) -> DataFrame:
    """Read ``key`` and ``columns`` from a table, partitioned across all cores for expensive per-row work."""
    return ensure_parallelism(
        read_table(spark, data_dir, table_name).select(key, *columns), key
    )


def read_repartitioned_image_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Read the image corpus, partitioned for jobs that scan it repeatedly or do expensive per-row work."""
    vectors_df = ensure_parallelism(
        read_table(spark, data_dir, "image_vectors"), "id", reused=True
    )
    return Corpus(vectors_df, dimension=DIMENSION, filterable=FILTERABLE_COLUMNS)


def caption_corpus(spark: SparkSession, data_dir: str, model: WordAverage) -> Corpus:
    """Build a corpus of captions embedded on the fly, keeping their title and text columns."""
    captions_df = read_repartitioned_table(
        spark, data_dir, "captions", "caption_id", "title", "text"
    )
    embedded_df = embed_texts(captions_df, model, element="double", keep_text=True)
    return Corpus(embedded_df, ("caption_id",), "text_embedding", DIMENSION)


def saved_queries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_queries").select("query_id", *columns)


def read_saved_vector_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved queries that have a valid query vector."""
    return saved_queries(spark, data_dir, "query_vector").filter(
        is_usable("query_vector", DIMENSION)
    )


def read_saved_text_queries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the saved queries whose text can be embedded, using the embedding as the query vector."""
    return text_queries(
        saved_queries(spark, data_dir, "query_text", *columns),
        load_text_model(spark, data_dir),
    )


def read_search_log(spark: SparkSession, data_dir: str, index_name: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log").filter(
        F.col("index_name") == index_name
    )
