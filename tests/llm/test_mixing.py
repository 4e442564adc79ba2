import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count, groupby

import pytest
from pyspark.sql import functions as F

from lumavec.llm.mixing import MixtureConfig, allocate_budgets, mix_documents
from tests.llm.support import split_words
from tests.support.compare import get_query_plan, collect_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES = [
    ("web", "en", "tiny", 10),
    ("web", "en", "large", 1000),
    ("web", "de", "large", 1000),
    ("books", "en", "few", 20),
    ("books", "en", "banned", 1000),
    ("code", "en", "plenty", 1000),
]
WEIGHTS = {("web",): 2, ("*", "en"): 9, ("web", "en"): 3, ("*", "*", "banned"): 0}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        # Every leaf has enough tokens for its budget.
        (80, [15, 15, 10, 20, 0, 20]),
        # The shortfall of "tiny" is reallocated only to its sibling, and that of "books" to the other domains.
        (640, [20, 280, 100, 40, 0, 200]),
        (10**9, [20, 2000, 2000, 40, 0, 2000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, budgets):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, supply long"
    )
    budgets_df = allocate_budgets(
        leaves_df, MixtureConfig(weights=WEIGHTS, total_tokens=total, max_epochs=2)
    )
    assert sorted(map(tuple, budgets_df.collect())) == sorted(
        (*leaf, budget) for leaf, budget in zip(LEAVES, budgets)
    )


def take_until_token_budget(documents, budget, seed):
    """Sample a leaf's documents in hash order, epoch by epoch, until the token budget is exhausted."""
    sample_counts = Counter()
    for epoch in count():

        def sampling_key(document, epoch=epoch):
            hash_input = ":".join(
                str(part) for part in (seed, epoch, document[0]) if part is not None
            )
            return hashlib.md5(hash_input.encode()).hexdigest()

        for _, tied_documents in groupby(
            sorted(documents, key=sampling_key), key=sampling_key
        ):
            if budget <= 0:
                return sample_counts
            for doc_id, n_tokens in tied_documents:
                sample_counts[doc_id, n_tokens, epoch] += 1
                budget -= n_tokens


def test_each_leaf_is_sampled_across_epochs_until_budget_is_reached(spark, either_size):
    rng = random.Random(0)
    rows = [(i, "w " * rng.randint(1, 30), "en", "hot") for i in range(3000)]
    rows += [
        (3000 + n, "w\n" * rng.randint(1, 30), ("en", "de")[n % 2], "rare")
        for n in range(300)
    ]
    rows += [
        (None, "a b", None, None),
        (None, "c", None, None),
        (1, "d\te", None, None),
        rows[-1],
        rows[-1],
    ]
    rows += [
        (5000, None, "en", "rare"),
        (5001, " ", "fr", "rare"),
        (5002, "w " * 100_000, "de", "hot"),
    ]
    config = MixtureConfig(
        {"hot": "web", "rare": "books"},
        {("web",): 2},
        total_tokens=30_001,
        max_epochs=3,
        seed=7,
    )
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"epoch": F.lit("x"), "domain": F.lit("y")}
    )
    mixture_df = mix_documents(documents_df, config)
    assert mixture_df.select("document.*").dtypes == documents_df.dtypes

    actual = defaultdict(Counter)
    budgets = {}
    docs_by_leaf = defaultdict(list)
    for row in collect_dicts(mixture_df):
        actual[row["lang"], row["source"]][
            row["document"]["doc_id"], row["n_tokens"], row["epoch"]
        ] += 1
        budgets[row["lang"], row["source"]] = row["budget"]
    for doc_id, text, lang, source in rows:
        if split_words(text):
            docs_by_leaf[lang or "unknown", source or "unknown"].append(
                (doc_id, len(split_words(text)))
            )
    assert sum(budgets.values()) == 30_001 and budgets["unknown", "unknown"] == 15
    assert budgets["en", "hot"] == pytest.approx(2 * budgets["de", "rare"], abs=3)
    assert actual == {
        leaf: take_until_token_budget(docs, budgets[leaf], config.seed)
        for leaf, docs in docs_by_leaf.items()
    }


def test_plan_has_no_shuffle_or_python_udfs(spark, small_dir):
    plan = get_query_plan(
        mix_documents(
            spark.read.parquet(f"{small_dir}/documents.parquet"),
            MixtureConfig(),
            F.col("n_chars"),
        )
    )
    assert not any(node in plan for node in (") Exchange", "Python", "Arrow", "Pandas"))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        mix_documents(
            spark.createDataFrame([], DOCUMENT_SCHEMA), MixtureConfig()
        ).count()
        == 0
    )
    for overrides in (
        {"max_epochs": 0},
        {"weights": {("web",): -1}},
        {"total_tokens": -1},
    ):
        with pytest.raises(ValueError, match="recipe"):
            replace(MixtureConfig(), **overrides)
