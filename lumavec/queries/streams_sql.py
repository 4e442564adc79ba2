"""DuckDB reference SQL for the expected results of the queries in ``streams`` once all input is processed."""

from lumavec.queries.inputs_sql import (
    CAPTION_CORPUS,
    CURRENT_STATE,
    IMAGE_CORPUS,
    LIBRARY,
    TEXT_QUERIES,
    best,
    text_embeddings,
    usable,
)
from lumavec.queries.requests_sql import REQUESTS

STREAM_LIBRARY_INGEST = f"""WITH {LIBRARY}
SELECT path, make_timestamp(epoch_us(modified_at)) AS modified_at, format, label, image_md5 FROM library_images"""

SYNC_INDEX_STREAM = f"WITH {CURRENT_STATE} SELECT * FROM current_state WHERE {usable('image_embeddings')}"

STREAM_TEXT_INDEX = f"""WITH {CAPTION_CORPUS}
SELECT caption_id, title, image_id, v::FLOAT[] AS text_embedding FROM captions JOIN caption_corpus USING (caption_id)"""

STREAM_ANSWER_REQUESTS = f"""WITH {CAPTION_CORPUS}, {REQUESTS},
asked AS (
    SELECT request_id, k, embedded.q
    FROM requests JOIN {text_embeddings("requests", "request_id", "text", "q")} embedded USING (request_id)
    WHERE index_name = 'caption_index')
SELECT request_id, rank, caption_id, similarity_score
FROM {best("asked, caption_corpus", "k", "request_id", "caption_id")}"""

STREAM_STANDING_QUERIES = f"""WITH {IMAGE_CORPUS}, {TEXT_QUERIES}
SELECT query_id, rank, id, similarity_score FROM {best("text_queries, image_corpus", 10)}"""

STREAM_CHANGE_COUNTS = """
SELECT date_trunc('hour', make_timestamp(epoch_us(committed_at))) AS hour_start, change_type,
    count(DISTINCT (id, commit_version)) AS n_changes, count(DISTINCT id) AS n_ids, max(commit_version) AS max_version
FROM vector_changes WHERE change_type <> 'update_preimage' GROUP BY ALL"""
