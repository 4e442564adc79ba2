"""Image and text embedding and vector search on Spark.

Inputs containing a slash are read as Parquet paths, and all others as table names. Models are specified as JSON,
such as '{"kind": "word_average", "path": "models/words.parquet"}'.
"""

from pyspark.sql import DataFrame, SparkSession

from lumavec.indexes.vector_index import VectorIndex
from lumavec.models.files import broadcast_model_file
from lumavec.models.registry import ModelSpec, load_model
from lumavec.operators import library
from lumavec.operators.cells import train_deterministic_centroids, square_root_cells
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import BATCH_SIZE, embed_image_file, embed_prompt
from lumavec.operators.images import compute_mean_colours
from lumavec.operators.joins import fetch_records
from lumavec.operators.nearest import as_anchors
from lumavec.operators.search import DEFAULT_NUM_RESULTS
from lumavec.plans import image_search, indexing, ingest, vector_tables
from lumavec.plans.dataset_search import DatasetSearchPipeline
from lumavec.queries import discover_queries
from lumavec.sources.catalog import (
    get_change_feed,
    open_table,
    overwrite_table,
    register_table,
)
from lumavec.sources.folders import read_folder
from lumavec.sources.tables import read_with_schema
from lumavec.streaming.index_sync import IndexSync
from lumavec.workspace import create_scratch_database


def _read_input(
    spark: SparkSession, source: str, schema_name: str | None = None
) -> DataFrame:
    if "/" not in source:
        return open_table(spark, source)
    return (
        read_with_schema(spark, schema_name, source)
        if schema_name
        else spark.read.parquet(source)
    )


def _read_library_files(
    spark: SparkSession, root: str, files: str | None, with_content: bool = True
) -> DataFrame:
    return (
        _read_input(spark, files, "library_files")
        if files
        else read_folder(spark, root, with_content=with_content)
    )


def _ensure_database(spark: SparkSession, name: str) -> str:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})
    return name


def verify_dataset(
    spark: SparkSession, records: str, manifest: str, report_table: str
) -> dict:
    """Validate a dataset against its manifest. Fails if any file is missing, unexpected or modified."""
    inputs = _read_input(spark, records, "dataset_records"), _read_input(
        spark, manifest, "dataset_manifest"
    )
    report_df, passed = ingest.check_dataset(*inputs, report_table)
    status_counts = dict(report_df.groupBy("status").count().collect())
    if not passed:
        raise ValueError(
            f"the dataset failed verification: {status_counts}; see {report_table}"
        )
    return status_counts


def ingest_dataset(
    spark: SparkSession,
    records: str,
    manifest: str,
    edition: str = "full_size",
    split: str = "train",
    database: str = "default",
    table: str = "images",
) -> dict:
    """Overwrite the image table with the verified records of one split."""
    inputs = _read_input(spark, records, "dataset_records"), _read_input(
        spark, manifest, "dataset_manifest"
    )
    return ingest.ingest_dataset(
        *inputs, edition, split, f"{_ensure_database(spark, database)}.{table}"
    ).report()


def append_split(
    spark: SparkSession,
    records: str,
    table: str,
    split: str,
    edition: str = "full_size",
) -> dict:
    """Append a split to an image table, preserving existing IDs."""
    return {
        "rows": ingest.append_split(
            _read_input(spark, records, "dataset_records"), edition, split, table
        ).count()
    }


def lookup_images(spark: SparkSession, images: str, ids: str) -> DataFrame:
    """Look up images by a comma-separated list of integer IDs."""
    return fetch_records(_read_input(spark, images, "images"), map(int, ids.split(",")))


def list_folder(
    spark: SparkSession, root: str, folder: str, files: str | None = None
) -> DataFrame:
    """List a library's class folder, from the directory tree at --root or the --files table that mirrors it."""
    return library.list_folder(
        _read_library_files(spark, root, files, with_content=False), root, folder
    ).orderBy("name")


def decode_library(
    spark: SparkSession, root: str, files: str | None = None
) -> DataFrame:
    """Show the decode status, size and mean colour of each file in a library."""
    return compute_mean_colours(
        _read_library_files(spark, root, files).select("path", "content"), "content"
    )


def ingest_library(
    spark: SparkSession,
    root: str,
    class_names: str,
    table: str,
    files: str | None = None,
) -> dict:
    """Overwrite an image table with a library's images, labelled by class folder."""
    classes_df = _read_input(spark, class_names, "class_names")
    return ingest.ingest_library(
        _read_library_files(spark, root, files), classes_df, root, table
    ).report()


def embed_library(
    spark: SparkSession,
    root: str,
    target: str,
    model: ModelSpec,
    files: str | None = None,
) -> dict:
    """Overwrite a vector table keyed by path with the embeddings of a library's images."""
    return vector_tables.embed_library(
        _read_library_files(spark, root, files), target, load_model(spark, model)
    ).report()


def embed_images(
    spark: SparkSession,
    source: str,
    target: str,
    model: ModelSpec,
    batch_size: int = BATCH_SIZE,
) -> dict:
    """Overwrite a change-tracked vector table with the embeddings of an image table."""
    if "/" in source:
        source = register_table(
            spark, f"{create_scratch_database(spark)}.images", source, like="images"
        )
    return vector_tables.embed_image_table(
        spark, source, target, load_model(spark, model), batch_size
    ).report()


def embed_texts(
    spark: SparkSession,
    source: str,
    target: str,
    model: ModelSpec,
    text: str = "text",
    batch_size: int = BATCH_SIZE,
) -> dict:
    """Overwrite a table with the embeddings of a text column."""
    texts_df = _read_input(spark, source, "captions")
    encoder = load_model(spark, model)
    return {
        "rows": vector_tables.embed_text_table(
            texts_df, text, target, encoder, batch_size
        ).count()
    }


def import_vectors(
    spark: SparkSession,
    path: str,
    target: str,
    dimension: int = 512,
    file_format: str = "parquet",
) -> dict:
    """Overwrite a vector table with the valid vectors from Parquet or JSON Lines files."""
    return vector_tables.import_vector_files(
        spark, path, target, dimension, file_format
    ).report()


def train_centroids(
    spark: SparkSession,
    source: str,
    target: str,
    cells: int = 16,
    iterations: int = 10,
    key: str = "index",
    vector: str = "image_embeddings",
    dimension: int = 512,
) -> DataFrame:
    """Overwrite a table with deterministically trained centroids, for use with build-index --centroids."""
    corpus = Corpus(_read_input(spark, source), (key,), vector, dimension)
    return overwrite_table(
        train_deterministic_centroids(corpus, cells, iterations), target
    ).orderBy("cell")


def build_index(
    spark: SparkSession,
    source: str,
    index_root: str,
    index: str,
    cells: int | None = None,
    centroids: str | None = None,
    key: str = "index",
    vector: str = "image_embeddings",
    dimension: int = 512,
) -> dict:
    """Build a named index from a vector table.

    Uses the --centroids table if given, otherwise trains --cells centroids (default: square root of the row count).
    """
    cell_spec = square_root_cells if cells is None else cells
    if centroids:
        cell_spec = as_anchors(_read_input(spark, centroids), "cell", "centroid")
    vector_index = VectorIndex(spark, index_root, index)
    indexing.index_vectors(
        Corpus(_read_input(spark, source), (key,), vector, dimension),
        vector_index,
        cell_spec,
    )
    return vector_index.describe()


def describe_index(spark: SparkSession, index_root: str, index: str) -> dict:
    """Show an index's readiness, settings and row count."""
    return VectorIndex(spark, index_root, index).describe()


def sync_index(spark: SparkSession, source: str, index_root: str, index: str) -> dict:
    """Apply pending changes from a vector table's change feed to the index built from that table."""
    vector_index = VectorIndex(spark, index_root, index)
    change_feed = get_change_feed(spark, source)
    if change_feed is None:
        raise ValueError(f"{source} is not a table whose changes are tracked")
    snapshot = vector_index.open().like_entries(open_table(spark, source))
    IndexSync(
        change_feed.stream(), snapshot, vector_index, f"{vector_index.path}/sync"
    ).catch_up()
    return vector_index.describe()


def search(
    spark: SparkSession,
    index_root: str,
    index: str,
    prompt: str | None = None,
    image: str | None = None,
    vector: str | None = None,
    model: dict | None = None,
    images: str | None = None,
    columns: str | None = None,
    num_results: int = DEFAULT_NUM_RESULTS,
    filters: dict | None = None,
    n_probe: int | None = None,
) -> DataFrame:
    """Search an index by text --prompt, --image file, or comma-separated --vector.

    --prompt and --image require a --model. Hits include the index columns listed in --columns (comma-separated)
    and the matching rows of the --images table. --filters takes JSON, such as '{"index <": 500}'. --n-probe
    limits the number of cells scanned.
    """
    if [prompt, image, vector].count(None) != 2 or (model is None) == (vector is None):
        raise ValueError(
            "give either a --vector, or a --model with a --prompt or an --image"
        )
    if vector is not None:
        query_vector = list(map(float, vector.split(",")))
    elif image is not None:
        query_vector = embed_image_file(
            broadcast_model_file(spark, image).content.value, load_model(spark, model)
        )
    else:
        query_vector = embed_prompt(prompt, load_model(spark, model))

    vector_index = VectorIndex(spark, index_root, index)
    options = {
        "filters": filters,
        "n_probe": n_probe,
        "columns": columns.split(",") if columns else [],
    }
    if images is None:
        return (
            vector_index.open()
            .search_vector(query_vector, num_results, **options)
            .orderBy("rank")
        )
    images_df = _read_input(spark, images, "images")
    return image_search.find_images_by_vector(
        query_vector, vector_index, images_df, num_results, **options
    ).orderBy("rank")


def sample_search(
    spark: SparkSession,
    prompt: str,
    images: str,
    text_model: ModelSpec,
    image_model: ModelSpec,
    sample_size: int = 100,
    seed: int = 0,
    num_results: int = 5,
) -> DataFrame:
    """Search a random sample of images to try out a pair of text and image models."""
    images_df = _read_input(spark, images, "images")
    models = (load_model(spark, text_model), load_model(spark, image_model))
    return image_search.search_sample(
        images_df, prompt, *models, sample_size, seed, num_results
    ).orderBy("rank")


def dataset_search(
    spark: SparkSession,
    records: str,
    prompts: str,
    text_model: ModelSpec,
    image_model: ModelSpec,
    database: str,
    folder: str,
    edition: str = "full_size",
    split: str = "train",
) -> dict:
    """Run the end-to-end search pipeline on a dataset split, resuming any previous run in --folder."""
    models = load_model(spark, image_model), load_model(spark, text_model)
    pipeline = DatasetSearchPipeline(
        edition, split, *models, _ensure_database(spark, database), folder
    )
    prompts_df = _read_input(spark, prompts, "saved_queries").select(
        "query_id", "query_text"
    )
    return pipeline.run(_read_input(spark, records, "dataset_records"), prompts_df)[1]


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as diverse_search, on a directory of standard tables."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose one of {', '.join(queries)}"
        )
    return queries[name](spark, data_dir)


COMMANDS = (
    verify_dataset,
    ingest_dataset,
    append_split,
    lookup_images,
    list_folder,
    decode_library,
    ingest_library,
    embed_library,
    embed_images,
    embed_texts,
    import_vectors,
    train_centroids,
    build_index,
    describe_index,
    sync_index,
    search,
    sample_search,
    dataset_search,
    query,
)
