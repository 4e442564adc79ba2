"""Exact similarity search by vector, text and image."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.functions.text import format_hit_line, snippet
from lumavec.functions.vectors import METRICS
from lumavec.operators.classification import CLASS_PROMPT
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_image_queries, score_texts, text_queries
from lumavec.operators.joins import attach_records, lookup_join
from lumavec.operators.neighbours import exact_neighbours
from lumavec.operators.reranking import diverse_top_k, feedback_top_k
from lumavec.operators.search import SCORE_COLUMN, score_pairs, top_k
from lumavec.plans.dataset_search import DatasetSearchPipeline
from lumavec.plans.image_search import export_hits, find_images, search_sample
from lumavec.plans.saved_searches import run_image_searches, run_vector_searches
from lumavec.plans.vector_tables import embed_library
from lumavec.queries.inputs import (
    caption_corpus,
    image_corpus,
    load_image_model,
    saved_queries,
    read_saved_text_queries,
    read_saved_vector_queries,
    new_scratch_table_name,
    read_repartitioned_image_corpus,
    read_repartitioned_table,
    load_text_model,
    with_image_md5,
)
from lumavec.sources.tables import read_table
from lumavec.workspace import create_scratch_database, new_scratch_path

# Example prompts and the class names in the vehicle image library.
SAMPLE_PROMPT = "a dog in the snow"
SEARCH_PROMPT = "a dog playing in the snow"
VEHICLES = ("car", "motorcycle", "truck", "bus")


def text_search_with_images(
    spark: SparkSession, data_dir: str, prompt: str = SEARCH_PROMPT, k: int = 10
) -> DataFrame:
    """Return the top-k images for a text prompt."""
    images = read_table(spark, data_dir, "images")
    hits = find_images(
        prompt,
        load_text_model(spark, data_dir),
        image_corpus(spark, data_dir),
        images,
        k,
    )
    return with_image_md5(
        hits.select(
            "rank", F.col("id").alias("index"), SCORE_COLUMN, "id", "label", "image"
        )
    )


def image_search_with_images(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top-k most similar images for each saved image query."""
    queries = saved_queries(spark, data_dir, "query_image")
    rejected_table = new_scratch_table_name(spark, "refused_queries")
    hits = run_image_searches(
        queries,
        load_image_model(spark, data_dir),
        image_corpus(spark, data_dir),
        rejected_table,
        k,
    )
    hits_with_images = attach_records(hits, read_table(spark, data_dir, "images"))
    return with_image_md5(
        hits_with_images.select(
            "query_id", "rank", "id", SCORE_COLUMN, "label", "image"
        )
    )


def sample_text_search(
    spark: SparkSession, data_dir: str, prompt: str = SAMPLE_PROMPT
) -> DataFrame:
    """Return the top 5 matches for a prompt from a random sample of 100 images."""
    images = read_table(spark, data_dir, "images")
    return search_sample(
        images,
        prompt,
        load_text_model(spark, data_dir),
        load_image_model(spark, data_dir),
    )


def dataset_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training split's image table, vector table and index, then run the saved text queries."""
    models = load_image_model(spark, data_dir), load_text_model(spark, data_dir)
    pipeline = DatasetSearchPipeline(
        "full_size",
        "train",
        *models,
        create_scratch_database(spark),
        new_scratch_path(spark)
    )
    hits, _ = pipeline.run(
        read_table(spark, data_dir, "dataset_records"),
        saved_queries(spark, data_dir, "query_text"),
    )
    return with_image_md5(
        hits.select("query_id", "rank", "id", SCORE_COLUMN, "label", "image")
    )


def library_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the library files and return the top 10 for each vehicle class prompt."""
    files = read_repartitioned_table(
        spark, data_dir, "library_files", "path", "content"
    )
    vectors = embed_library(
        files,
        new_scratch_table_name(spark, "vectors"),
        load_image_model(spark, data_dir),
        "double",
    ).written
    texts = [CLASS_PROMPT % vehicle for vehicle in VEHICLES]
    prompts = spark.createDataFrame(pa.table({"query_id": texts, "query_text": texts}))
    hits = top_k(
        text_queries(prompts, load_text_model(spark, data_dir)),
        Corpus(vectors, ("path",)),
    )
    return hits.withColumnRenamed("query_id", "prompt")


def batch_vector_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k corpus vectors for each saved vector query."""
    queries = saved_queries(spark, data_dir, "query_vector")
    return run_vector_searches(
        queries,
        image_corpus(spark, data_dir),
        new_scratch_table_name(spark, "refused_queries"),
        k,
    )


def filtered_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved vector query with its own filters and result limit."""
    queries = saved_queries(
        spark, data_dir, "query_vector", "filters_json", "num_results"
    )
    rejected_table = new_scratch_table_name(spark, "refused_queries")
    return run_vector_searches(
        queries, image_corpus(spark, data_dir), rejected_table, columns=["label"]
    )


def search_result_columns(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run each saved vector query, populating only the result columns it requests."""
    queries = saved_queries(spark, data_dir, "query_vector", "result_columns")
    rejected_table = new_scratch_table_name(spark, "refused_queries")
    return run_vector_searches(
        queries,
        image_corpus(spark, data_dir),
        rejected_table,
        k,
        ["label", "image_embeddings"],
    )


def search_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits per saved vector query and metric in a single scan."""
    queries = read_saved_vector_queries(spark, data_dir).withColumn(
        "metric", F.explode(F.lit(list(METRICS)))
    )
    hits = top_k(
        queries.withColumn("query_id", F.struct("query_id", "metric")),
        image_corpus(spark, data_dir),
    )
    return hits.select("query_id.*", "rank", "id", SCORE_COLUMN)


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every saved vector query against every corpus vector, returning one row per pair."""
    metric_by_column = {"dot_product": "dot", SCORE_COLUMN: "projection"}
    return score_pairs(
        read_saved_vector_queries(spark, data_dir),
        image_corpus(spark, data_dir),
        metric_by_column,
    )


def score_threshold_search(
    spark: SparkSession, data_dir: str, threshold: float = 0.4
) -> DataFrame:
    """Return all images with cosine similarity of at least ``threshold`` to each saved text query."""
    queries = read_saved_text_queries(spark, data_dir)
    corpus = image_corpus(spark, data_dir)
    return score_pairs(
        queries, corpus, {"cosine": "cosine"}, columns=["label"], at_least=threshold
    )


def score_caption_image_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity between each caption and the image it references."""
    captions = read_repartitioned_table(
        spark, data_dir, "captions", "caption_id", "image_id", "text"
    )
    vectors = image_corpus(spark, data_dir).rows.select(
        F.col("id").alias("image_id"), "image_embeddings"
    )
    pairs = lookup_join(captions, vectors, "image_id", "left").select(
        "caption_id", "image_id", "text", "image_embeddings"
    )
    return score_texts(
        pairs, load_text_model(spark, data_dir), "text", "image_embeddings"
    )


def best_hits_per_label(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top-k images per label for each saved text query."""
    hits = top_k(
        read_saved_text_queries(spark, data_dir),
        image_corpus(spark, data_dir),
        k,
        per="label",
    )
    return hits.select("query_id", "label", "rank", "id", SCORE_COLUMN)


def related_images_within_label(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each image's k nearest neighbours among images with the same label."""
    neighbours = exact_neighbours(
        read_repartitioned_image_corpus(spark, data_dir), k, within="label"
    )
    return neighbours.select("id", "rank", "label", "neighbour_id", SCORE_COLUMN)


def exact_neighbour_lists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute exact k-NN for the 64-dimensional embeddings, as ground truth for approximate indexes."""
    return exact_neighbours(
        Corpus(read_table(spark, data_dir, "embeddings"), ("vec_id",), "embedding", 64),
        k,
    )


def export_hit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hit images to one directory per saved vector query and return the file listing."""
    hits = top_k(
        read_saved_vector_queries(spark, data_dir), image_corpus(spark, data_dir)
    )
    return with_image_md5(
        export_hits(
            hits, read_table(spark, data_dir, "images"), new_scratch_path(spark)
        ),
        "content",
    )


def image_to_caption_search(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top-k captions for each saved image query."""
    queries = embed_image_queries(
        saved_queries(spark, data_dir, "query_image"), load_image_model(spark, data_dir)
    )
    return top_k(
        queries,
        caption_corpus(spark, data_dir, load_text_model(spark, data_dir)),
        k,
        columns=["text"],
    )


def format_hit_lines(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Format the top-k captions for each saved text query as human-readable lines."""
    model = load_text_model(spark, data_dir)
    queries = text_queries(saved_queries(spark, data_dir, "query_text"), model)
    hits = top_k(
        queries, caption_corpus(spark, data_dir, model), k, columns=["title", "text"]
    )
    line = format_hit_line("caption_id", "title", "text", SCORE_COLUMN)
    return hits.select(
        "query_id",
        "rank",
        "caption_id",
        snippet("text").alias("snippet"),
        line.alias("line"),
    )


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each saved text query after three rounds of relevance feedback."""
    return feedback_top_k(
        read_saved_text_queries(spark, data_dir),
        read_repartitioned_image_corpus(spark, data_dir),
    )


def diverse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 hits per saved vector query, reranked for diversity to demote near-duplicates."""
    return diverse_top_k(
        read_saved_vector_queries(spark, data_dir), image_corpus(spark, data_dir)
    )
