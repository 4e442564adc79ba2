"""Classify vectors by their nearest class prototype."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.models.encoders import TextEncoder
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_texts
from lumavec.operators.nearest import with_best_anchor

CLASS_PROMPT = "a photo of a %s"


def build_prompt_prototypes(
    class_names: DataFrame, encoder: TextEncoder, prompt_template: str = CLASS_PROMPT
) -> DataFrame:
    """Build zero-shot prototypes by embedding one prompt per ``(label, class_name)`` row."""
    prompts = class_names.select(
        F.col("label").alias("anchor"),
        F.format_string(prompt_template, "class_name").alias("prompt"),
    )
    return embed_texts(prompts, encoder, "prompt", "vector", element="double").filter(
        "vector IS NOT NULL"
    )


def classify(corpus: Corpus, prototypes: DataFrame) -> DataFrame:
    """Replace each vector with its ``predicted_label`` and its ``cosine`` similarity to that class's prototype."""
    return with_best_anchor(corpus, prototypes, "predicted_label", keep_vector=False)
