"""Corpus preprocessing pipeline for LLM training: quality filtering, near-deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the standard tables.
"""

from pyspark.sql import DataFrame, SparkSession

from lumavec.llm.minhash import MinHash
from lumavec.llm.mixing import mix_documents
from lumavec.llm.near_duplicates import drop_near_duplicates
from lumavec.llm.queries import (
    DEFAULT_MIXTURE_CONFIG,
    encode_and_verify,
    train_default_quality_model,
)
from lumavec.llm.tables import read_corpus_table
from lumavec.workspace import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the quality labels in ``sf_dir``."""
    return train_default_quality_model(spark, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near duplicates (at least 80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default mixture. Each document appears zero, one or two times."""
    return mix_documents(docs, DEFAULT_MIXTURE_CONFIG).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece IDs and verify that they decode to the original text."""
    return encode_and_verify(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
