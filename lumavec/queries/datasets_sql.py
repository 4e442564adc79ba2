"""DuckDB reference SQL for the queries in ``datasets``."""

from lumavec.queries.inputs_sql import LIBRARY, usable

_RECORDS_CTE = "records AS (SELECT DISTINCT * FROM dataset_records)"

_VERIFICATION_CTES = f"""{_RECORDS_CTE},
verdicts AS (
    SELECT record_no, edition, split, label, image, coalesce(r.path, m.path) AS path,
        size_bytes AS expected_bytes, octet_length(image) AS actual_bytes,
        CASE WHEN record_no IS NULL THEN 'missing' WHEN m.path IS NULL THEN 'extra'
            WHEN image IS NULL OR octet_length(image) <> size_bytes OR sha256(image) <> lower(m.sha256) THEN 'altered'
            ELSE 'ok' END AS status
    FROM records r FULL JOIN dataset_manifest m ON r.path = m.path)"""

_POSITIONS_CTE = (
    "positions AS (SELECT row_number() OVER (ORDER BY id) - 1 AS index, * FROM images)"
)

INGEST_IMAGE_DATASET = f"""WITH {_VERIFICATION_CTES}
SELECT row_number() OVER (ORDER BY record_no) - 1 AS id, label, md5(image) AS image_md5
FROM verdicts WHERE edition = 'full_size' AND split = 'train' AND status = 'ok'"""

LOAD_DATASET_SPLITS = f"""WITH {_RECORDS_CTE}
SELECT edition, split, label, count(*) AS n_records,
    count(*) FILTER (coalesce(octet_length(image), 0) = 0) AS n_without_image,
    coalesce(sum(octet_length(image)), 0)::BIGINT AS total_bytes
FROM records GROUP BY ALL"""

VERIFY_DATASET = f"WITH {_VERIFICATION_CTES} SELECT record_no, path, status, expected_bytes, actual_bytes FROM verdicts"

APPEND_DATASET_SPLIT = f"""WITH {_RECORDS_CTE}
SELECT id, NULL::BIGINT AS record_no, label, md5(image) AS image_md5 FROM images
UNION ALL
SELECT coalesce((SELECT max(id) FROM images), -1) + row_number() OVER (ORDER BY record_no), record_no, label, md5(image)
FROM records WHERE edition = 'full_size' AND split = 'validation' AND image IS NOT NULL"""

LIST_LIBRARY_FOLDER = """WITH entries AS (
    SELECT *, regexp_extract(path, '^/library/Car/([^/]*/?)', 1) AS name, ends_with(name, '/') AS is_folder
    FROM library_files WHERE starts_with(path, '/library/Car/'))
SELECT DISTINCT '/library/Car/' || name AS path, name, if(is_folder, 0, size_bytes) AS size_bytes,
    if(is_folder, NULL, make_timestamp(epoch_us(modified_at))) AS modified_at, is_folder
FROM entries"""

LIBRARY_INVENTORY = f"""WITH {LIBRARY}
SELECT folder, extension, count(*) AS n_files, count(*) FILTER (size_bytes = 0) AS n_empty,
    sum(size_bytes)::BIGINT AS total_bytes, make_timestamp(epoch_us(max(modified_at))) AS newest_at
FROM library GROUP BY ALL"""

DETECT_IMAGE_FORMATS = f"""WITH {LIBRARY}
SELECT path, format, format || '.' || extension IN ('png.png', 'jpeg.jpg', 'jpeg.jpeg', 'bmp.bmp') AS extension_matches
FROM library"""

INGEST_IMAGE_LIBRARY = f"""WITH {LIBRARY}
SELECT row_number() OVER (ORDER BY encode(path)) - 1 AS id, path, format, label, image_md5 FROM library_images"""

EMBEDDING_JOIN_COUNTS = f"""
SELECT count(i.id) AS n_images, count(v.id) AS n_vectors, count(*) FILTER (i.id = v.id) AS n_joined,
    count(*) FILTER (v.id IS NULL) AS n_images_without_vector,
    count(*) FILTER (i.id IS NULL) AS n_vectors_without_image,
    count(*) FILTER (i.id = v.id AND {usable("image_embeddings")}) AS n_joined_usable
FROM images i FULL JOIN image_vectors v ON i.id = v.id"""

PREVIEW_IMAGES = """
SELECT id, images.label, octet_length(image) AS image_bytes, len(image_embeddings)::INT AS dimensions
FROM images LEFT JOIN image_vectors USING (id) ORDER BY id LIMIT 20"""

LOOKUP_IMAGES = """
SELECT caption_id, image_id, id IS NOT NULL AS found, label, md5(image) AS image_md5
FROM captions LEFT JOIN images ON image_id = id"""

FIRST_IMAGES = f"WITH {_POSITIONS_CTE} SELECT index, id, label, md5(image) AS image_md5 FROM positions WHERE index < 9469"

SAMPLE_IMAGES_WITH_REPLACEMENT = f"""WITH {_POSITIONS_CTE}
SELECT draw::INT AS draw, index, id, label
FROM range(100) draws(draw)
JOIN positions ON index = ('0x' || md5('0:' || draw)[:15])::BIGINT % (SELECT nullif(count(*), 0) FROM images)"""
