"""Jobs that train a model on a vector table, save it, and then apply the saved model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.operators.cells import label_centroids
from lumavec.operators.classification import classify
from lumavec.operators.compression import (
    encode,
    fit_pca,
    project_vectors,
    train_codebooks,
)
from lumavec.operators.corpus import Corpus
from lumavec.sources.catalog import overwrite_table

logger = logging.getLogger(__name__)


def store_product_codes(
    corpus: Corpus, table: str, num_subvectors: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Write product quantization codes (one byte per subvector) to ``table``, and the codebooks to ``<table>_codebooks``."""
    codebooks = overwrite_table(
        train_codebooks(corpus, num_subvectors), f"{table}_codebooks"
    )
    return overwrite_table(encode(corpus, codebooks), table), codebooks


def store_reduced_vectors(
    corpus: Corpus, table: str, num_components: int = 64
) -> DataFrame:
    """Write the PCA-reduced vectors to ``table``, and the mean and principal components to ``<table>_projection``."""
    projection = overwrite_table(fit_pca(corpus, num_components), f"{table}_projection")
    return overwrite_table(project_vectors(corpus, projection), table)


def train_classifier(
    corpus: Corpus, table: str, hold_out_every: int = 5
) -> tuple[DataFrame, float | None]:
    """Train a nearest-centroid classifier, and predict labels for the held-out and unlabelled rows.

    A labelled row is held out if its id is divisible by ``hold_out_every``. The model is written to
    ``<table>_model`` and the predictions to ``table``. Returns the predictions and the held-out accuracy.
    """
    (key,) = corpus.key
    role = F.when(F.isnull("label"), "unlabelled").when(
        F.col(key) % hold_out_every == 0, "held_out"
    )
    dataset = corpus.rows.select(key, role.alias("role"), "label", corpus.vector)
    model = overwrite_table(
        label_centroids(corpus.with_rows(dataset.filter("role IS NULL"))),
        f"{table}_model",
    )
    predictions = overwrite_table(
        classify(corpus.with_rows(dataset.filter("role IS NOT NULL")), model), table
    )
    is_correct = F.col("label").eqNullSafe(F.col("predicted_label")).cast("int")
    accuracy = predictions.filter("role = 'held_out'").agg(F.avg(is_correct)).first()[0]
    logger.info("held-out accuracy of %s: %s", table, accuracy)
    return predictions, accuracy
