"""Standard text corpus tables. Schemas are declared explicitly, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from lumavec.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema, widening narrower numeric types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
