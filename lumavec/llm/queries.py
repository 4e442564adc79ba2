"""Predefined queries that run the corpus operators on a directory of standard tables (see ``tables``).

Each query takes a SparkSession and the data directory, reads its input tables in full and returns a DataFrame.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.llm.fingerprints import fingerprint_documents
from lumavec.llm.minhash import MinHash
from lumavec.llm.mixing import MixtureConfig, mix_documents
from lumavec.llm.near_duplicates import near_duplicate_groups
from lumavec.llm.page_templates import extract_main_text
from lumavec.llm.pieces import load_codec
from lumavec.llm.quality import QualityModel, train_quality_model
from lumavec.llm.suffix_tree import train_suffix_tree
from lumavec.llm.tables import read_corpus_table
from lumavec.llm.threads import render_chats, thread_messages
from lumavec.llm.tree_search import nearest_neighbours
from lumavec.llm.urls import ALLOW, BLOCK, classify_urls, contains_keyword

# Source numbers for each domain, and target weights for the default mixture.
DOMAIN_SOURCES = {
    "web": range(10),
    "books": range(10, 15),
    "reference": range(15, 18),
    "forums": range(18, 20),
}
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{number}": domain
        for domain, numbers in DOMAIN_SOURCES.items()
        for number in numbers
    },
    weights={
        ("web",): 8,
        ("books",): 6,
        ("reference",): 4,
        ("forums",): 1,
        ("*", "en"): 4,
        ("*", "de"): 2,
        ("*", "es"): 2,
        ("*", "fr"): 2,
        ("*", "*", "src0"): 3,
    },
    corpus_share=0.8,
    max_epochs=2,
)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Keywords that suggest advertising, gambling, drug or adult sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

PIECE_MODEL = "piece_bpe_32k.model"


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the default mixture, with its leaf's supply and budget."""
    mixture = mix_documents(
        read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIXTURE_CONFIG
    )
    return mixture.select("document.doc_id", *mixture.drop("document").columns)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using URL templates learned from the default rules with spam keywords as a fallback."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        URL_RULES,
        bad=contains_keyword("url", SPAM_WORDS),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model and its unigram baseline, trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7), "text"
    )
    tree = train_suffix_tree(documents.filter(~F.col("held_out")))
    scores = tree.score(documents).withColumn(
        "train_tokens", F.lit(tree.tokens).cast("long")
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat, in reply order and with quoted text removed."""
    return render_chats(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with a model trained on three of four folds."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(4), "text"
    )
    n_bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5))
    count_cols = F.size("line_scores").alias("n_lines"), n_bad_lines.alias(
        "n_bad_lines"
    )
    return (
        train_default_quality_model(spark, data_dir)
        .score(documents)
        .select("doc_id", "held_out", "score", "predicted", *count_cols)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes to the original text."""
    return encode_and_verify(read_corpus_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint from its paragraphs."""
    return fingerprint_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "fingerprint")


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``, holding out one of four folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def encode_and_verify(
    documents: DataFrame, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Encode and decode ``(doc_id, text)`` rows, reporting in ``round_trip`` whether the text was preserved.

    ``model_path`` defaults to ``PIECE_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    codec = load_codec(
        documents.sparkSession,
        model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}",
    )
    encoded = codec.encode(
        documents.select("doc_id", F.xxhash64("text").alias("digest"), "text"), n_best
    )
    decoded = codec.decode(encoded)
    round_trip = (F.xxhash64("text") == F.col("digest")).alias("round_trip")
    return decoded.select(
        "doc_id",
        F.array_size("ids").alias("n_pieces"),
        "ids",
        "segmentations",
        round_trip,
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in the held-out fold, assigning folds by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
