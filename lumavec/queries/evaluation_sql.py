"""DuckDB reference SQL for the queries in ``evaluation``."""

from lumavec.queries.inputs_sql import (
    COSINE,
    IMAGE_CORPUS,
    LABEL_CELLS,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    best,
    text_embeddings,
)

TEXT_SEARCH_PRECISION = f"""WITH {IMAGE_CORPUS}, {TEXT_QUERIES},
asked AS (
    SELECT query_id, q, wanted_label FROM text_queries JOIN saved_queries USING (query_id)
    WHERE wanted_label IS NOT NULL),
relevant AS (SELECT query_id, rank FROM {best("asked, image_corpus", "rank")} WHERE label = wanted_label)
SELECT query_id, count(rank) AS n_relevant, count(*) FILTER (rank <= 5) / 5 AS precision_at_5,
    min(rank)::BIGINT AS first_relevant_rank
FROM asked LEFT JOIN relevant USING (query_id) GROUP BY ALL"""

PROBE_RECALL_CURVE = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}, {LABEL_CELLS},
pairs AS (
    SELECT rank, turn FROM {best("vector_queries, image_corpus", "rank")}
    LEFT JOIN cells USING (id) LEFT JOIN probes USING (query_id, cell))
SELECT n_probe, count(*) FILTER (rank <= 10 AND turn <= n_probe) / nullif(count(*) FILTER (rank <= 10), 0) AS recall,
    count(*) FILTER (turn <= n_probe) / nullif(count(rank), 0) AS share_scored
FROM (SELECT unnest([1, 2, 4, 8, 16]) AS n_probe) LEFT JOIN pairs ON true GROUP BY ALL"""

_CLASS_PROMPTS = "(SELECT label AS predicted_label, 'a photo of a ' || class_name AS prompt FROM class_names)"

ZERO_SHOT_LABELS = f"""WITH {IMAGE_CORPUS},
prompts AS {text_embeddings(_CLASS_PROMPTS, "predicted_label", "prompt", "q")},
named AS (
    SELECT id, predicted_label, similarity_score
    FROM {best("prompts, image_corpus", 1, "id", "predicted_label", COSINE)})
SELECT id, label, predicted_label, similarity_score AS cosine, label = predicted_label AS agrees
FROM image_corpus LEFT JOIN named USING (id)"""
