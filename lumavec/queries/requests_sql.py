"""DuckDB reference SQL for the queries in ``requests``."""

from lumavec.queries.inputs_sql import (
    IMAGE_CORPUS,
    MEETS_CONDITIONS,
    best,
    conditions,
    usable,
)

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_CALLS_CTE = """calls AS (
    SELECT DISTINCT request_id, index_name, status_code,
        TRY_CAST(request_body AS JSON) AS body, TRY_CAST(response_body AS JSON) AS response
    FROM search_log)"""

_REQUEST_FIELDS = ", ".join(
    f"nullif(body -> '{name}', 'null') AS {name}"
    for name in ("query_vector", "query_text", "columns", "num_results", "filters_json")
)

# Parse the fields of each request body; invalid values become null.
REQUESTS = f"""{_CALLS_CTE},
members AS (
    SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS is_object, {_REQUEST_FIELDS},
        list_transform(json_extract(body, '$.query_vector[*]'),
            lambda x: CASE WHEN json_type(x) IN {_NUMERIC_TYPES} THEN x::DOUBLE END) AS numbers,
        json_type(body, '$.columns[*]') AS column_types
    FROM calls),
requests AS (
    SELECT request_id, index_name, is_object, query_vector IS NOT NULL AND query_text IS NOT NULL AS asks_twice,
        CASE WHEN {usable("numbers")} THEN list_filter(numbers, lambda x: x IS NOT NULL) END AS q,
        CASE WHEN json_type(query_text) = 'VARCHAR' THEN query_text ->> '$' END AS text,
        coalesce(list_distinct(column_types) = ['VARCHAR'], false) AS has_columns,
        CASE WHEN num_results IS NULL THEN 10
            WHEN regexp_full_match(num_results::VARCHAR, '[1-9][0-9]*') THEN TRY_CAST(num_results AS HUGEINT) END AS k,
        CASE WHEN filters_json IS NULL OR json_type(filters_json) = 'VARCHAR'
            THEN {conditions("(filters_json ->> '$')")} END AS conditions
    FROM members)"""

_EXACT_HITS = f"""{IMAGE_CORPUS}, {REQUESTS},
asked AS (
    SELECT request_id, q, k, conditions FROM requests
    WHERE index_name = 'image_index' AND q IS NOT NULL AND k IS NOT NULL AND conditions IS NOT NULL),
exact_hits AS {best(f"asked, image_corpus WHERE {MEETS_CONDITIONS}", "k", "request_id")}"""

_LOGGED_HITS = f"""entries AS (
    SELECT request_id, index_name, unnest(listed) AS entry, generate_subscripts(listed, 1)::INT AS rank
    FROM (SELECT *, json_extract(response, '$.result.data_array[*]') AS listed FROM calls WHERE status_code = 200)),
logged_hits AS (
    SELECT request_id, index_name, rank,
        TRY_CAST(regexp_extract(entry ->> '$[0]', '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS index,
        CASE WHEN json_type(entry, '$[#-1]') IN {_NUMERIC_TYPES} THEN (entry ->> '$[#-1]')::DOUBLE END AS similarity_score
    FROM entries WHERE json_array_length(entry) >= 2 AND index IS NOT NULL)"""

VALIDATE_SEARCH_REQUESTS = f"""WITH {REQUESTS}
SELECT request_id,
    CASE WHEN NOT is_object THEN 'bad_json'
        WHEN coalesce(index_name, '') NOT IN ('image_index', 'caption_index') THEN 'unknown_index'
        WHEN asks_twice OR if(index_name = 'image_index', q IS NULL, text IS NULL) THEN 'bad_query'
        WHEN NOT has_columns THEN 'bad_columns' WHEN TRY_CAST(k AS INT) IS NULL THEN 'bad_count'
        WHEN conditions IS NULL THEN 'bad_filter' ELSE 'ok' END AS status,
    if(status = 'ok', k::INT, NULL) AS num_results, if(status = 'ok', len(conditions)::INT, NULL) AS n_conditions
FROM requests"""

ANSWER_LOGGED_REQUESTS = (
    f"WITH {_EXACT_HITS} SELECT request_id, rank, id, similarity_score FROM exact_hits"
)

PARSE_SEARCH_RESPONSES = f"""WITH {_CALLS_CTE}, {_LOGGED_HITS}
SELECT request_id, rank, index, similarity_score FROM logged_hits"""

LOGGED_HITS_WITH_IMAGES = f"""WITH {_CALLS_CTE}, {_LOGGED_HITS}
SELECT request_id, rank, index, similarity_score, id, label, md5(image) AS image_md5
FROM logged_hits JOIN images ON index = id WHERE index_name = 'image_index'"""

AUDIT_LOGGED_RECALL = f"""WITH {_EXACT_HITS}, {_LOGGED_HITS},
lists AS (
    SELECT request_id, coalesce(exact, []) AS exact, coalesce(returned, []) AS returned
    FROM asked JOIN calls USING (request_id)
    LEFT JOIN (SELECT request_id, list(id) AS exact FROM exact_hits GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, list(DISTINCT index) AS returned FROM logged_hits GROUP BY ALL) USING (request_id)
    WHERE status_code = 200 AND response IS NOT NULL)
SELECT request_id, len(exact)::INT AS n_exact, len(returned)::INT AS n_returned,
    len(list_intersect(exact, returned))::INT AS n_found, n_found / nullif(n_exact, 0) AS recall
FROM lists"""
