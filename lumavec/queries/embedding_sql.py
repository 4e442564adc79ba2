"""DuckDB reference SQL for the queries in ``embedding``."""

from lumavec.queries.inputs_sql import CAPTION_CORPUS, known_words

EMBED_CAPTIONS = f"""WITH {CAPTION_CORPUS},
counts AS (SELECT caption_id, count(*) AS n FROM {known_words("captions", "caption_id", "text")} GROUP BY ALL)
SELECT caption_id, coalesce(n, 0)::INT AS n_known, v::FLOAT[] AS text_embedding
FROM captions LEFT JOIN counts USING (caption_id) LEFT JOIN caption_corpus USING (caption_id)"""
