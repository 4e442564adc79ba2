"""DuckDB reference SQL for the expected results of the queries in ``search``."""

from lumavec.queries.inputs_sql import (
    CAPTION_CORPUS,
    COSINE,
    IMAGE_CORPUS,
    MEETS_CONDITIONS,
    PROJECTION,
    PROMPT_QUERY,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    best,
    conditions,
    usable,
)

TEXT_SEARCH_WITH_IMAGES = f"""WITH {IMAGE_CORPUS}, {PROMPT_QUERY}
SELECT rank, id AS index, similarity_score, id, images.label, md5(image) AS image_md5
FROM {best("prompt_query, image_corpus", 10)} JOIN images USING (id)"""

BATCH_VECTOR_SEARCH = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, rank, id, similarity_score FROM {best("vector_queries, image_corpus", 10)}"""

FILTERED_VECTOR_SEARCH = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES},
asked AS (
    SELECT query_id, q, coalesce(num_results, 10) AS k, {conditions("filters_json")} AS conditions
    FROM vector_queries JOIN saved_queries USING (query_id))
SELECT query_id, rank, id, label, similarity_score FROM {best(f"asked, image_corpus WHERE {MEETS_CONDITIONS}", "k")}"""

SEARCH_RESULT_COLUMNS = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, rank, if('id' IN result_columns, id, NULL) AS id,
    if('label' IN result_columns, image_vectors.label, NULL) AS label,
    if('image_embeddings' IN result_columns, image_embeddings, NULL) AS image_embeddings, similarity_score
FROM {best("vector_queries, image_corpus", 5)} JOIN saved_queries USING (query_id) JOIN image_vectors USING (id)
WHERE len(result_columns) > 0
    AND len(result_columns) = len(list_filter(result_columns, lambda c: c IN ('id', 'label', 'image_embeddings')))"""

_METRICS = "(SELECT unnest(['projection', 'cosine', 'dot', 'l2']) AS metric)"
_SCORE_BY_METRIC = f"""CASE metric WHEN 'projection' THEN {PROJECTION} WHEN 'cosine' THEN {COSINE}
    WHEN 'dot' THEN list_dot_product(q, v) ELSE -list_distance(q, v) END"""

SEARCH_BY_METRIC = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, metric, rank, id, similarity_score
FROM {best(f"vector_queries, {_METRICS}, image_corpus", 10, "query_id, metric", score=_SCORE_BY_METRIC)}"""

SCORE_ALL_PAIRS = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, id, list_dot_product(q, v) AS dot_product, {PROJECTION} AS similarity_score
FROM vector_queries, image_corpus"""

SCORE_THRESHOLD_SEARCH = f"""WITH {IMAGE_CORPUS}, {TEXT_QUERIES}
SELECT query_id, id, label, {COSINE} AS cosine FROM text_queries, image_corpus WHERE round(cosine, 6) >= 0.4"""

SCORE_CAPTION_IMAGE_PAIRS = f"""WITH {IMAGE_CORPUS}, {CAPTION_CORPUS}
SELECT caption_id, image_id, list_dot_product(q, v) AS dot_product, {PROJECTION} AS similarity_score, {COSINE} AS cosine
FROM captions
LEFT JOIN (SELECT caption_id, v AS q FROM caption_corpus WHERE {usable("v")}) USING (caption_id)
LEFT JOIN image_corpus ON image_id = id"""

BEST_HITS_PER_LABEL = f"""WITH {IMAGE_CORPUS}, {TEXT_QUERIES}
SELECT query_id, label, rank, id, similarity_score FROM {best("text_queries, image_corpus", 3, "query_id, label")}"""

RELATED_IMAGES_WITHIN_LABEL = f"""WITH {IMAGE_CORPUS},
pairs AS (
    SELECT a.id, a.label, b.id AS neighbour_id, a.v AS q, b.v
    FROM image_corpus a JOIN image_corpus b ON a.label = b.label AND a.id <> b.id)
SELECT id, rank, label, neighbour_id, similarity_score FROM {best("pairs", 5, "id", "neighbour_id")}"""

EXACT_NEIGHBOUR_LISTS = f"""WITH
corpus AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE {usable("embedding", 64)}),
pairs AS (SELECT a.vec_id, b.vec_id AS neighbour_id, a.v AS q, b.v FROM corpus a JOIN corpus b ON a.vec_id <> b.vec_id)
SELECT vec_id, rank, neighbour_id, similarity_score FROM {best("pairs", 10, "vec_id", "neighbour_id")}"""

EXPORT_HIT_IMAGES = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, rank, id,
    printf('%d/%02d_%d.%s', query_id, rank, id, if(starts_with(hex(image), '89504E470D0A1A0A'), 'png', 'bin'))
        AS file_name,
    octet_length(image) AS size_bytes, md5(image) AS image_md5
FROM {best("vector_queries, image_corpus", 10)} JOIN images USING (id) WHERE octet_length(image) > 0"""

FORMAT_HIT_LINES = f"""WITH {CAPTION_CORPUS}, {TEXT_QUERIES}
SELECT query_id, rank, caption_id, if(length(text) > 32, substring(text, 1, 32) || '...', text) AS snippet,
    printf('id: %d  title: %s text: ''%s'' score: %.3f', caption_id, coalesce(title, 'None'), snippet, similarity_score)
        AS line
FROM {best("text_queries, caption_corpus", 5, ties="caption_id")} JOIN captions USING (caption_id)"""
