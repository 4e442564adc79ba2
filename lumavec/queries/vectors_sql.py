"""DuckDB reference SQL for the expected results of the queries in ``vectors``."""

from lumavec.queries.inputs_sql import IMAGE_CORPUS, NORM, usable

_ALL_FINITE = (
    "len(list_filter(image_embeddings, lambda x: isfinite(x))) = len(image_embeddings)"
)

IMPORT_VECTORS = f"""
SELECT id, len(image_embeddings)::INT AS dimensions,
    CASE WHEN image_embeddings IS NULL THEN 'no_vector' WHEN len(image_embeddings) <> 512 THEN 'wrong_size'
        WHEN NOT {_ALL_FINITE} THEN 'not_finite' WHEN {usable("image_embeddings")} THEN 'ok' ELSE 'zero' END AS status
FROM image_vectors"""

PUBLISH_VECTOR_TABLE = "SELECT id AS index, image_embeddings FROM image_vectors SEMI JOIN images USING (id)"

APPEND_EMBEDDING_BATCHES = """
SELECT id, 0::BIGINT AS batch_no, image_embeddings FROM image_vectors
UNION ALL
SELECT id, commit_version, image_embeddings FROM vector_changes WHERE change_type IN ('insert', 'update_postimage')"""

NORMALIZE_VECTORS = f"""WITH measured AS (
    SELECT *, CASE WHEN {_ALL_FINITE}
        THEN sqrt(coalesce(list_sum(list_transform(image_embeddings, lambda x: x::DOUBLE * x)), 0)) END AS norm
    FROM image_vectors)
SELECT id, norm,
    CASE WHEN norm > 0 THEN list_transform(image_embeddings, lambda x: (x / norm)::FLOAT) END AS unit_vector
FROM measured"""

TRANSPOSE_VECTOR_BLOCKS = f"""WITH {IMAGE_CORPUS},
blocks AS (
    SELECT *, {NORM.format("v")} AS norm, (row_number() OVER (ORDER BY id) - 1) // 1024 AS block_no FROM image_corpus),
elements AS (SELECT block_no, id, unnest(v) / norm AS x, (generate_subscripts(v, 1) - 1)::INT AS dimension FROM blocks)
SELECT block_no, dimension, min(id) AS first_id, max(id) AS last_id, list(x::FLOAT ORDER BY id) AS components
FROM elements GROUP BY ALL"""
