"""Shared DuckDB SQL fragments for the reference queries. ``q`` is the query vector and ``v`` the candidate vector."""

NORM = "sqrt(list_dot_product({0}, {0}))"
PROJECTION = f"list_dot_product(q, v) / {NORM.format('v')}"
COSINE = f"{PROJECTION} / {NORM.format('q')}"


def usable(vector_col: str, dimension: int = 512) -> str:
    return (
        f"(len({vector_col}) = {dimension} AND len(list_filter({vector_col}, lambda x: isfinite(x))) = {dimension}"
        f" AND len(list_filter({vector_col}, lambda x: x <> 0)) > 0)"
    )


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def known_words(table: str, key: str, text_col: str) -> str:
    """Build a subquery with one (``key``, ``weights``) row per in-vocabulary word of each text."""
    return f"""(
        SELECT {key}, weights
        FROM (SELECT {key}, lower(unnest(regexp_extract_all({text_col}, '[A-Za-z0-9]+'))) AS word FROM {table})
        JOIN word_weights USING (word))"""


def mean_vectors(
    table: str, key: str, vector_col: str, output_col: str, divisor: str = "1"
) -> str:
    """Build a subquery for the element-wise mean of ``vector_col / divisor``, grouped by ``key``."""
    return f"""(
        SELECT {key}, list(mean ORDER BY place) AS {output_col}
        FROM (SELECT {key}, place, avg(x::DOUBLE / divisor) AS mean
              FROM (SELECT {key}, divisor, unnest({vector_col}) AS x, generate_subscripts({vector_col}, 1) AS place
                    FROM (SELECT *, {divisor} AS divisor FROM {table}))
              GROUP BY ALL)
        GROUP BY ALL)"""


def text_embeddings(table: str, key: str, text_col: str, output_col: str) -> str:
    return mean_vectors(known_words(table, key, text_col), key, "weights", output_col)


def best(
    from_clause: str,
    k: int | str,
    lists: str = "query_id",
    ties: str = "id",
    score: str = PROJECTION,
) -> str:
    """Build a top-``k`` subquery over ``from_clause``, partitioned by ``lists`` with ``ties`` as the tie-breaker.

    The vector columns are replaced by ``similarity_score`` and ``rank``.
    """
    return f"""(
        SELECT *,
            (row_number() OVER (PARTITION BY {lists} ORDER BY round(similarity_score, 6) DESC, {ties}))::INT AS rank
        FROM (SELECT * EXCLUDE (q, v), {score} AS similarity_score FROM {from_clause})
        QUALIFY rank <= {k})"""


def conditions(filters_json: str) -> str:
    """Build an expression that parses a JSON filter into a list of (``key``, ``bound``) structs, or null if invalid."""
    json_expr = f"TRY_CAST(coalesce({filters_json}, '{{}}') AS JSON)"
    value_expr = f"""json_extract({json_expr}, '$."' || name || '"')"""
    is_valid = f"regexp_full_match(name, '(id|label)( [<>]=?)?') AND regexp_full_match({value_expr}::VARCHAR, '-?[0-9]+')"
    return f"""
        CASE WHEN json_type({json_expr}) = 'OBJECT'
            AND len(list_filter(json_keys({json_expr}), lambda name: NOT ({is_valid}))) = 0
        THEN list_transform(json_keys({json_expr}), lambda name: {{'key': name, 'bound': {value_expr}::VARCHAR::HUGEINT}})
        END"""


MEETS_CONDITIONS = """len(conditions) = len(list_filter(conditions, lambda c: CASE c.key
    WHEN 'id' THEN id = c.bound WHEN 'label' THEN label = c.bound
    WHEN 'id <' THEN id < c.bound WHEN 'label <' THEN label < c.bound
    WHEN 'id <=' THEN id <= c.bound WHEN 'label <=' THEN label <= c.bound
    WHEN 'id >' THEN id > c.bound WHEN 'label >' THEN label > c.bound
    WHEN 'id >=' THEN id >= c.bound WHEN 'label >=' THEN label >= c.bound END))"""

IMAGE_CORPUS = f"""image_corpus AS (
    SELECT id, label, image_embeddings::DOUBLE[] AS v FROM image_vectors WHERE {usable("image_embeddings")})"""

CAPTION_CORPUS = (
    f"caption_corpus AS {text_embeddings('captions', 'caption_id', 'text', 'v')}"
)

VECTOR_QUERIES = f"""vector_queries AS (
    SELECT query_id, query_vector::DOUBLE[] AS q FROM saved_queries WHERE {usable("query_vector")})"""

TEXT_QUERIES = (
    f"text_queries AS {text_embeddings('saved_queries', 'query_id', 'query_text', 'q')}"
)

_PROMPT = "(SELECT 0 AS query_id, 'a dog playing in the snow' AS prompt)"
PROMPT_QUERY = f"prompt_query AS {text_embeddings(_PROMPT, 'query_id', 'prompt', 'q')}"

LATEST_CHANGE_RANK = """row_number() OVER (PARTITION BY id
    ORDER BY commit_version DESC, list_position(['delete', 'insert', 'update_postimage'], change_type) DESC) = 1"""

CURRENT_STATE = f"""deciding AS (
    SELECT * FROM vector_changes WHERE change_type IN ('delete', 'insert', 'update_postimage') QUALIFY {LATEST_CHANGE_RANK}),
current_state AS (
    SELECT id, image_embeddings, label, commit_version FROM deciding WHERE change_type <> 'delete'
    UNION ALL
    SELECT id, image_embeddings, label, NULL FROM image_vectors ANTI JOIN deciding USING (id))"""

# One IVF cell per label: assign each candidate to its nearest centroid and compute each query's probe order (``turn``).
LABEL_CELLS = f"""centroids AS (
    SELECT label AS cell, v FROM {mean_vectors("image_corpus", "label", "v", "v", NORM.format("v"))}
    WHERE label IS NOT NULL),
cells AS (SELECT id, cell FROM {best("(SELECT id, v AS q FROM image_corpus), centroids", 1, "id", "cell", COSINE)}),
probes AS (
    SELECT query_id, cell, rank AS turn FROM {best("vector_queries, centroids", 16, ties="cell", score=COSINE)})"""

LIBRARY = f"""library AS (
    SELECT *, regexp_extract(path, '^/library/([^/]*)/', 1) AS folder,
        {ascii_lower("regexp_extract(path, '[.]([^./]*)$', 1)")} AS extension,
        CASE WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
            WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
            WHEN starts_with(hex(content), '424D') THEN 'bmp' ELSE 'unknown' END AS format
    FROM library_files),
library_images AS (
    SELECT path, modified_at, format, md5(content) AS image_md5,
        (SELECT min(label) FROM class_names WHERE {ascii_lower("class_name")} = {ascii_lower("folder")}) AS label
    FROM library WHERE format <> 'unknown')"""
