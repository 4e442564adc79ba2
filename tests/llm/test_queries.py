"""Integration tests for the predefined queries and the corpus pipeline on the standard tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from lumavec.llm import queries, queries_sql
from lumavec.llm.tables import SCHEMAS, read_corpus_table
from lumavec.workspace import stored
from tests.llm.test_tree_search import collect_neighbors, exact_neighbors
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    with duckdb.connect() as connection:
        connection.create_function(
            "checksum", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table().to_pylist()


def test_duplicate_groups(spark, folder, sql):
    assert_same_rows(
        collect_dicts(queries.duplicate_groups(spark, folder)),
        sql(queries_sql.DUPLICATE_GROUPS),
    )


def test_language_model_scores(spark, folder, sql):
    rows = collect_dicts(queries.language_model_scores(spark, folder))
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.8
    )
    assert all(row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, sql(queries_sql.UNIGRAM_SCORES), tolerance=1e-6)


def test_url_verdicts(spark, folder, sql):
    rows = collect_dicts(queries.url_verdicts(spark, folder).drop("template", "purity"))
    assert {row["verdict"] for row in rows if not row["rule"]} == {"allow", "block"}
    assert_same_rows(
        [row | {"verdict": row["rule"] and row["verdict"]} for row in rows],
        sql(queries_sql.URL_RULE_MATCHES),
    )


def test_quality_scores(spark, folder, sql):
    labels = {row["doc_id"]: row["quality"] for row in sql("FROM labels")}
    rows = collect_dicts(queries.quality_scores(spark, folder))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


def test_embedding_neighbours(spark, folder, sql):
    vectors = {row["vec_id"]: row["embedding"] for row in sql("FROM embeddings")}
    expected = exact_neighbors(vectors, [key for key in vectors if key % 50 == 0], 5)
    actual = collect_neighbors(queries.embedding_neighbours(spark, folder))
    assert actual.keys() == expected.keys() and {
        len(hits) for hits in actual.values()
    } == {5}
    assert (
        np.mean(
            [
                len(dict(actual[key]).keys() & dict(expected[key]).keys()) / 5
                for key in expected
            ]
        )
        >= 0.9
    )


def test_page_texts(spark, folder, sql):
    def extract_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in collect_dicts(queries.page_texts(spark, folder))
    }
    assert actual == {
        row["page_id"]: (text := extract_article(row["html"]), len(text))
        for row in sql("FROM pages")
    }


def test_formatted_chats(spark, folder, sql):
    chat_expr = "string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn)"
    expected = sql(
        f"SELECT conv_id, {chat_expr} AS text FROM conversations GROUP BY conv_id"
    )
    assert_same_rows(
        collect_dicts(queries.formatted_chats(spark, folder).select("conv_id", "text")),
        expected,
    )


def test_source_mixture(spark, folder):
    rows = collect_dicts(queries.source_mixture(spark, folder))
    budgets = Counter()
    for domain, *_, budget in {
        (row["domain"], row["lang"], row["source"], row["budget"]) for row in rows
    }:
        budgets[domain] += budget
    assert {row["epoch"] for row in rows} == {0, 1}
    weights = {domain: budget / budgets["forums"] for domain, budget in budgets.items()}
    assert weights == pytest.approx(
        {domain: queries.DEFAULT_MIXTURE_CONFIG.weights[domain,] for domain in budgets},
        rel=1e-3,
    )


def test_piece_encodings_and_document_fingerprints(spark, folder, sql):
    ((num_documents, num_distinct_texts),) = (
        row.values()
        for row in sql("SELECT count(*), count(DISTINCT text) FROM documents")
    )
    assert (
        queries.piece_encodings(spark, folder)
        .filter("round_trip AND n_pieces > 0")
        .count()
        == num_documents
    )
    assert (
        queries.document_fingerprints(spark, folder)
        .select("fingerprint")
        .distinct()
        .count()
        == num_distinct_texts
    )


def test_pipeline_filters_deduplicates_mixes_and_encodes(
    spark, folder, sql, monkeypatch
):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_dfs.append(stored(df)) or stage_dfs[-1],
    )
    corpus_pipeline.run(spark, folder)
    assert all(
        df.dtypes == read_corpus_table(spark, folder, "documents").dtypes
        for df in stage_dfs[:-1]
    )
    filtered, deduplicated, mixed = (
        Counter(tuple(row.values()) for row in collect_dicts(df))
        for df in stage_dfs[:-1]
    )
    assert (
        {tuple(row.values()) for row in sql("FROM documents")}
        > filtered.keys()
        > deduplicated.keys()
        > mixed.keys()
    )

    passed_ids = {row[0] for row in filtered}
    assert (
        np.mean(
            [
                (row["doc_id"] in passed_ids) == row["quality"]
                for row in sql("FROM labels")
            ]
        )
        >= 0.98
    )
    assert len({row[1] for row in deduplicated}) == deduplicated.total() and set(
        mixed.values()
    ) == {1, 2}
    encoded_rows = stage_dfs[-1].filter("round_trip").select("doc_id").collect()
    assert Counter(row[0] for row in encoded_rows) == Counter(
        row[0] for row in mixed.elements()
    )
