"""Small standard tables of edge-case rows. All data is synthetic, including the corrupt files and malformed JSON."""

import hashlib
import json
import math
import shutil
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lumavec.sources.tables import SCHEMAS
from tests.support.image_files import (
    GREY,
    PALETTE,
    RGB_ALPHA,
    encode_bmp,
    encode_png,
    random_pixels,
)

MODEL_TABLES = ("word_weights", "patch_weights", "class_names")
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
LARGE_ID = 2**63 - 1000

TEXTS = [
    "a dog in the snow",
    "A  DOG\tin\nthe SNOW!",
    "snow the in dog a",
    "dog",
    "dog dog dog",
    "red car near 4K harbour 😀 雪の上で and a long tail of words",
    "exactly thirty-two chars: a bus.",
    "Kite İn café cat",
    "blue truck " * 3000 + "at sunset",
    "nothing known",
    " ",
    "",
    None,
]
FILTERS = [
    None,
    "{}",
    '{"label": 0}',
    '{"label >=": 1, "label <": 3, "id >": 30}',
    '{"id <=": -1}',
    f'{{"id >": {LARGE_ID - 1}}}',
    '{"id <": 100000000000000000000}',
    '{"id >=": 100000000000000000000}',
    '{"label": 999}',
    '{"label": 1.5}',
    '{"label": 1.0}',
    '{"label": "1"}',
    '{"label": true}',
    '{"label": null}',
    '{"Label": 1}',
    '{"id  <": 5}',
    '{"id !=": 5}',
    '{"id": 5} trailing',
    '{"id": ',
    "[3]",
    "null",
    "",
]


def write_empty_tables(folder, models_from):
    """Write empty tables, except for the model tables and saved queries, which are copied from ``models_from``."""
    for name in SCHEMAS:
        if name in (*MODEL_TABLES, "saved_queries"):
            shutil.copyfile(models_from / f"{name}.parquet", folder / f"{name}.parquet")
        else:
            pq.write_table(
                pq.read_schema(models_from / f"{name}.parquet").empty_table(),
                folder / f"{name}.parquet",
            )


def write_odd_tables(folder, models_from):
    write_empty_tables(folder, models_from)
    rng = np.random.default_rng(7)
    word_weights = dict(
        zip(*pq.read_table(folder / "word_weights.parquet").to_pydict().values())
    )
    centroids = np.array(
        [word_weights[name] for name in ("car", "truck", "dog", "bus")]
    )

    def make_vector(cluster):
        return (
            (centroids[cluster % 4] + rng.normal(0, 0.25, 512))
            .astype(np.float32)
            .tolist()
        )

    vector_rows = _make_vector_rows(make_vector)
    files = _files()
    records = _make_record_rows(files)
    tables = {
        "image_vectors": vector_rows,
        "embeddings": [
            (key, vector and vector[:64], None) for key, vector, _ in vector_rows
        ],
        "images": [
            (row[0], files[i % len(files)], row[2])
            for i, row in enumerate(vector_rows)
            if i % 11
        ]
        + [(5000 + i, content, None) for i, content in enumerate(files)],
        "vector_changes": _make_change_rows(make_vector, vector_rows),
        "captions": [
            (
                90 - i,
                (3, 3, 12, None, 77777, 900)[i % 6],
                None if i % 4 else "Tïtle %s",
                text,
            )
            for i, text in enumerate(TEXTS * 4)
        ],
        "saved_queries": _make_saved_query_rows(make_vector, vector_rows, files),
        "search_log": _make_search_log_rows(make_vector),
        "dataset_records": records,
        "dataset_manifest": _make_manifest_rows(records),
        "library_files": _make_library_rows(files),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(folder / f"{name}.parquet")
        shuffled = [
            dict(zip(schema.names, rows[i])) for i in rng.permutation(len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema),
            folder / f"{name}.parquet",
            row_group_size=50,
        )


def _make_invalid_vectors(valid_vector):
    non_finite = [
        [None, *valid_vector[1:]],
        [math.nan, *valid_vector[1:]],
        [-math.inf] * 512,
    ]
    return [
        None,
        [],
        [0.0] * 512,
        valid_vector[:511],
        [*valid_vector, 1.0],
        *non_finite,
    ]


def _make_vector_rows(make_vector):
    """Build skewed rows: a third share the same vector, and one label covers about half."""
    duplicate_vector = make_vector(0)
    rows = [
        (3 * i - 9, make_vector(i), None if i % 13 == 0 else i % 4) for i in range(80)
    ]
    rows += [(300 + i, duplicate_vector, 0) for i in range(45)]
    rows += [
        (400, [2 * value for value in duplicate_vector], 0),
        (LARGE_ID, make_vector(1), -5),
        (2**53 + 1, make_vector(2), 2),
    ]
    return rows + [
        (900 + i, vector, 1)
        for i, vector in enumerate(_make_invalid_vectors(duplicate_vector))
    ]


def _files():
    rgb_png = encode_png(random_pixels(1, 20, 31))
    return [
        rgb_png,
        rgb_png,
        encode_png(random_pixels(2, 1, 1)),
        encode_png(random_pixels(3, 9, 1, 1), GREY),
        encode_png(random_pixels(4, 5, 40, 4), RGB_ALPHA),
        encode_png(
            random_pixels(5, 17, 16, 1, 7), PALETTE, palette=random_pixels(6, 7, 1)
        ),
        encode_png(random_pixels(7, 12, 13), interlaced=True),
        rgb_png[:-30],
        b"<html>gone</html>",
        b"",
        None,
        *(encode_png(random_pixels(seed, 8, 8)) for seed in range(8, 14)),
    ]


def _make_change_rows(make_vector, vector_rows):
    snapshot = {key: (vector, label) for key, vector, label in vector_rows}
    new_vector = make_vector(1)
    nan_vector = [math.nan] * 512
    changes = [
        (3, *snapshot[3], "update_postimage", 2),
        (6, snapshot[6][0], 99, "update_postimage", 2),
        (9, *snapshot[9], "delete", 3),
        (9, new_vector, 1, "insert", 3),
        (12, new_vector, 1, "update_postimage", 4),
        (12, None, None, "delete", 9),
        (15, new_vector, 1, "insert", 5),
        (15, nan_vector, 1, "update_postimage", 5),
        (18, new_vector, 1, "update_preimage", 6),
        (21, new_vector, 1, "truncate", 6),
        (900, [], 1, "update_postimage", 7),
        (901, new_vector, None, "update_postimage", 7),
        (906, *snapshot[906], "update_postimage", 7),
        (2**40, make_vector(2), None, "insert", 8),
        (2**41, None, None, "delete", 8),
    ]
    change_types = ("insert", "update_postimage", "delete")
    changes += [
        (24, make_vector(version), version % 4, change_types[version % 3], version)
        for version in range(10, 32)
    ]
    return [
        (*change, START_TIME + timedelta(minutes=25 * change[4]))
        for change in changes + changes[::3]
    ]


def _make_saved_query_rows(make_vector, vector_rows, files):
    result_counts = (None, 1, 3, 0, 2000, -2, 10)
    columns = (
        ["id"],
        ["label", "image_embeddings"],
        ["id", "id"],
        [],
        None,
        ["id", "image"],
        ["id", None],
        ["ID"],
    )
    queries = [
        (None, make_vector(i), None, filters) for i, filters in enumerate(FILTERS * 2)
    ]
    queries += [(None, vector_rows[100][1], None, None)] * 4
    queries += [
        ("dog", vector, files[0], None)
        for vector in _make_invalid_vectors(make_vector(0))
    ]
    queries += [(text, None, None, None) for text in TEXTS]
    queries += [("nothing known", None, content, None) for content in files[:11]]
    return [
        (i, *query, result_counts[i % 7], columns[i % 8], (2, 0, None, 999, -5)[i % 5])
        for i, query in enumerate(queries)
    ]


def _make_search_log_rows(make_vector):
    def make_body(**fields):
        return json.dumps({"columns": ["id"], **fields})

    valid_vector = make_vector(0)
    vector_bodies = [
        make_body(query_vector=make_vector(i), filters_json=filters)
        for i, filters in enumerate(FILTERS)
    ]
    vector_bodies += [make_body(query_vector=valid_vector, num_results=4)] * 12
    vector_bodies += [
        make_body(query_vector=valid_vector, num_results=k)
        for k in (None, 0, -1, 2.5, 3.0, "3", True, 2**31 - 1, 2**31)
    ]
    vector_bodies += [
        make_body(query_vector=valid_vector, columns=names)
        for names in (None, [], "id", [1], ["id", None])
    ]
    vector_bodies += [
        make_body(query_vector=vector)
        for vector in (
            None,
            [],
            [0] * 512,
            valid_vector[1:],
            "text",
            ["1", *valid_vector[1:]],
        )
    ]
    vector_bodies += [
        make_body(query_vector=[value, *valid_vector[1:]])
        for value in (None, True, [1], 2, 1e-7)
    ]
    vector_bodies += [
        make_body(query_vector=valid_vector, query_text=text) for text in (None, "dog")
    ]
    vector_bodies += [
        make_body(query_vector=valid_vector, filters_json={"id": 3}),
        make_body(query_vector=valid_vector) + " x",
    ]
    vector_bodies += [
        make_body(query_vector=valid_vector)[:-1],
        None,
        "",
        "[]",
        "null",
        "7",
        "{'columns': ['id']}",
    ]
    text_bodies = [
        make_body(query_text=text, num_results=3)
        for text in (*TEXTS, 5, ["dog"], "dog", "dog", "dog")
    ]
    text_bodies += [
        make_body(query_text="car", filters_json="?"),
        make_body(query_text="car", query_vector=valid_vector),
    ]
    text_bodies += ['{"query_text": "do']
    requests = [("image_index", body) for body in vector_bodies] + [
        ("caption_index", body) for body in text_bodies
    ]
    requests += [(name, vector_bodies[0]) for name in ("Image_Index", None)]

    entries = (
        f'[3, 0.5], [3.0, "x", 1], ["300", null], [], [6], null, 7, [null, 1], [6.5, 1], ["six", 1], [true, 1], '
        f'[[6], 1], [{LARGE_ID}, 1e-3], [{2**53 + 1}, "0.5"], [{2**63}, 1], [-9, 2, [1]], [3, 0.25]'
    )
    response_body = f'{{"result": {{"data_array": [{entries}]}}}}'
    responses = [(200, response_body)] * 3
    responses += [
        (200, body)
        for body in (response_body[:-1], "{}", '{"result": {"data_array": []}}', None)
    ]
    responses += [
        (200, '{"result": {"data_array": 5}}'),
        (500, response_body),
        (503, "<html>busy</html>"),
        (None, None),
    ]
    log_rows = [
        (i, START_TIME, "app", *request, *responses[i % len(responses)])
        for i, request in enumerate(requests)
    ]
    return log_rows + log_rows[::4]


def _make_record_rows(files):
    splits = (
        "train",
        "train",
        "validation",
        "train",
        "Train",
        None,
        "",
        "a/b=c%",
        "train",
    )
    paths = [None if i % 15 == 14 else f"p/{i % 40}.png" for i in range(60)]
    editions = ("thumbnail", *["full_size"] * 6)
    records = [
        (5 * i, editions[i % 7], splits[i % 9], path, files[i % 17], i % 3 or None)
        for i, path in enumerate(paths)
    ]
    return records + records[::5] + [records[1]] * 30


def _make_manifest_rows(records):
    manifest = {"never/arrived.png": (10, "ab")}
    for i, (_, _, _, path, content, _) in enumerate(records[:36]):
        size = len(content or b"")
        digest = hashlib.sha256(content or b"").hexdigest()
        variants = [
            (size, digest),
            (size, digest.upper()),
            (None, None),
            (size + 1, None),
            (None, "0"),
            (size, digest),
        ]
        manifest[path or "unnamed"] = variants[i % 6]
    return [(path, *entry) for path, entry in manifest.items()]


def _make_library_rows(files):
    folders = (
        "Car",
        "Car",
        "car",
        "Caravan",
        "Car/old/côte",
        "Car/50%+ x",
        "TRUCK",
        "Unsorted",
        "Kite",
    )
    names = (
        "a.png",
        "B.PNG",
        "写真.jpeg",
        "no_extension",
        "two.dots.BMP",
        ".hidden",
        "ends.",
        "\U0001f600.jpg",
        "￮.png",
    )
    contents = [
        *files,
        encode_bmp(random_pixels(20)),
        encode_bmp(random_pixels(21))[:-9],
        b"\xff\xd8\xff\xe0cut",
    ]
    paths = [
        f"/library/{folder}/{i}{name}"
        for i, folder in enumerate(folders)
        for name in names
    ]
    paths += [
        "/library/car.png",
        "/library/Car",
        "/elsewhere/Car/a.png",
        "/library/v1.0/readme",
    ]
    return [
        (path, START_TIME - timedelta(days=400 * (i % 3)), len(content or b""), content)
        for i, (path, content) in enumerate(zip(paths, contents * 5))
    ]
