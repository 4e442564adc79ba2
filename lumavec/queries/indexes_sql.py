"""DuckDB reference SQL for the queries in ``indexes``."""

from lumavec.queries.inputs_sql import (
    CAPTION_CORPUS,
    CURRENT_STATE,
    IMAGE_CORPUS,
    LATEST_CHANGE_RANK,
    PROMPT_QUERY,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    best,
    usable,
)

_CURRENT_CORPUS = f"""{CURRENT_STATE},
current_corpus AS (
    SELECT id, label, image_embeddings::DOUBLE[] AS v FROM current_state WHERE {usable("image_embeddings")})"""

READY_INDEX_SEARCH = f"""WITH {IMAGE_CORPUS}, {PROMPT_QUERY},
pictured AS (SELECT * FROM image_corpus SEMI JOIN images USING (id))
SELECT rank, id, image_embeddings, similarity_score
FROM {best("prompt_query, pictured", 5)} JOIN image_vectors USING (id)"""

MANAGED_TEXT_INDEX_SEARCH = f"""WITH {CAPTION_CORPUS}, {TEXT_QUERIES},
asked AS (SELECT query_id, q, coalesce(num_results, 10) AS k FROM text_queries JOIN saved_queries USING (query_id))
SELECT query_id, rank, caption_id, title, similarity_score
FROM {best("asked, caption_corpus", "k", ties="caption_id")} JOIN captions USING (caption_id)"""

DIRECT_INDEX_UPSERT_DELETE = f"""
SELECT id, image_embeddings, label, commit_version FROM vector_changes
WHERE change_type = 'delete' OR change_type IN ('insert', 'update_postimage') AND {usable("image_embeddings")}
QUALIFY {LATEST_CHANGE_RANK} AND change_type <> 'delete'"""

INDEX_STATUS = f"""WITH {IMAGE_CORPUS}, {_CURRENT_CORPUS}
SELECT count(s.id) AS n_source, count(i.id) AS n_indexed, count(*) FILTER (i.id IS NULL) AS n_missing,
    count(*) FILTER (s.id = i.id AND (s.label IS DISTINCT FROM i.label OR s.v <> i.v)) AS n_stale,
    count(*) FILTER (s.id IS NULL) AS n_orphaned, n_missing + n_stale + n_orphaned = 0 AS ready
FROM current_corpus s FULL JOIN image_corpus i ON s.id = i.id"""

SEARCH_WITH_PENDING_CHANGES = f"""WITH {_CURRENT_CORPUS}, {VECTOR_QUERIES}
SELECT query_id, rank, id, similarity_score FROM {best("vector_queries, current_corpus", 10)}"""
