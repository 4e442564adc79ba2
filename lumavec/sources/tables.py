"""Schemas and readers for the standard input tables. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

_VECTOR_SCHEMA = "id bigint, image_embeddings array<float>, label bigint"

SCHEMAS = {
    "dataset_records": "record_no bigint, edition string, split string, path string, image binary, label bigint",
    "dataset_manifest": "path string, size_bytes bigint, sha256 string",
    "library_files": "path string, modified_at timestamp, size_bytes bigint, content binary",
    "images": "id bigint, image binary, label bigint",
    "image_vectors": _VECTOR_SCHEMA,
    "vector_changes": f"{_VECTOR_SCHEMA}, change_type string, commit_version bigint, committed_at timestamp",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "captions": "caption_id bigint, image_id bigint, title string, text string",
    "search_log": (
        "request_id bigint, requested_at timestamp, caller string, index_name string, "
        "request_body string, status_code int, response_body string"
    ),
    "saved_queries": (
        "query_id bigint, query_text string, query_vector array<float>, query_image binary, "
        "filters_json string, num_results int, result_columns array<string>, wanted_label bigint"
    ),
    "class_names": "label bigint, class_name string",
    "word_weights": "word string, weights array<float>",
    "patch_weights": "feature bigint, weights array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines with the schema of the standard table ``name``, failing on malformed records."""
    if file_format not in ("parquet", "json"):
        raise ValueError(f"the format must be 'parquet' or 'json', not {file_format!r}")
    return spark.read.load(path, file_format, SCHEMAS[name], mode="FAILFAST")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_with_schema(spark, name, table_path(data_dir, name))
