"""Queries that evaluate models and indexes, and classify images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.operators.cells import label_centroids
from lumavec.operators.classification import classify, build_prompt_prototypes
from lumavec.operators.evaluation import label_precision, recall_curve
from lumavec.operators.quantiles import compute_score_quantiles
from lumavec.plans.training import train_classifier
from lumavec.queries.inputs import (
    image_corpus,
    read_saved_text_queries,
    read_saved_vector_queries,
    new_scratch_table_name,
    read_repartitioned_image_corpus,
    load_text_model,
)
from lumavec.sources.tables import read_table
from lumavec.workspace import materialize


def text_search_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 and the rank of the first image matching ``wanted_label`` for each saved text query."""
    queries_df = read_saved_text_queries(spark, data_dir, "wanted_label")
    corpus = read_repartitioned_image_corpus(spark, data_dir)
    return label_precision(queries_df, corpus, k=5).withColumnRenamed(
        "precision", "precision_at_5"
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 scores of each saved text query, to help choose a relevance threshold."""
    return compute_score_quantiles(
        read_saved_text_queries(spark, data_dir),
        image_corpus(spark, data_dir),
        (50, 90, 99),
    )


def probe_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and the fraction of vectors scored as the number of probed per-class cells increases."""
    corpus = read_repartitioned_image_corpus(spark, data_dir)
    centroids_df = materialize(label_centroids(corpus))
    return recall_curve(
        read_saved_vector_queries(spark, data_dir),
        corpus,
        centroids_df,
        (1, 2, 4, 8, 16),
    )


def zero_shot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each image using one text prompt per class, and compare the prediction with its stored label."""
    prototypes = build_prompt_prototypes(
        read_table(spark, data_dir, "class_names"), load_text_model(spark, data_dir)
    )
    predictions_df = classify(image_corpus(spark, data_dir), prototypes)
    return predictions_df.withColumn(
        "agrees", F.col("label") == F.col("predicted_label")
    )


def train_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled vectors and return its predictions for the held-out and unlabelled vectors."""
    predictions_df, _ = train_classifier(
        read_repartitioned_image_corpus(spark, data_dir),
        new_scratch_table_name(spark, "predictions"),
    )
    return predictions_df.drop("cosine")
