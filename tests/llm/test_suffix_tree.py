import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from lumavec.limits import BROADCAST_BYTES
from lumavec.llm.suffix_tree import SuffixTreeSettings, train_suffix_tree
from tests.llm.support import LARGE_DATA_CONF, generate_words, split_words
from tests.support.compare import get_query_plan, collect_dicts
from tests.support.settings import applied

END = ""
SETTINGS = SuffixTreeSettings(depth=3, min_share=0.001, min_count=3)


class ReferenceSuffixTree:
    """Dict-based reference implementation that sums each KL divergence over the full vocabulary."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.root, self.weight = self.followers[()], cache(self.weight)
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        min_occurrences = SETTINGS.least_occurrences(self.totals[()])
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_occurrences
        ]
        self.retained = {
            context[start:]
            for context in filter(self.diverges, candidates)
            for start in range(len(context))
        }

    @staticmethod
    def events(text):
        tokens = [END, *split_words(text), END]
        return [
            (tuple(tokens[max(0, n - SETTINGS.depth) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def own(self, context):
        return [
            token
            for token, count in self.followers[context].items()
            if count >= SETTINGS.min_count
        ]

    def weight(self, context):
        leftover_mass = [
            1 - sum(self.probability(ctx, token) for token in self.own(context))
            for ctx in (context, context[1:])
        ]
        return leftover_mass[0] / leftover_mass[1]

    def probability(self, context, token):
        count = self.followers[context][token]
        if not context:
            return (count + 1) / (self.totals[()] + len(self.root) + 1)
        if count >= SETTINGS.min_count:
            return (count - SETTINGS.discount) / self.totals[context]
        return self.weight(context) * self.probability(context[1:], token)

    def diverges(self, context):
        probs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in [*self.root, None]
        ]
        assert sum(prob for prob, _ in probs) == pytest.approx(1)
        bic_penalty = (
            len(self.own(context))
            * math.log(self.totals[context])
            / (2 * self.totals[context])
        )
        return sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in probs
        ) >= max(bic_penalty, SETTINGS.min_divergence)

    def scores(self, text):
        events = self.events(text)
        states = [
            next((h[n:] for n in range(len(h)) if h[n:] in self.retained), ())
            for h, _ in events
        ]
        return {
            "n_tokens": len(events),
            "n_known": sum(token in self.root for _, token in events),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in events
            ),
            "score": sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, events)
            ),
        }


def phrases(seed, count=25):
    """Generate text in which the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    choices = [
        "End of the road",
        "top of the hill",
        "red",
        "green",
        *generate_words(seed, 1),
    ]
    return " ".join(rng.choices(choices, k=count))


@pytest.fixture(scope="module")
def trees(spark):
    texts = [*map(phrases, range(150)), None, "", phrases(0), phrases(0)]
    with applied(spark, LARGE_DATA_CONF):
        return train_suffix_tree(
            spark.createDataFrame(zip(texts), "text string"), SETTINGS
        ), ReferenceSuffixTree(texts)


def test_retains_only_informative_contexts(trees):
    tree, reference = trees
    assert {("end", "of", "the"), ("of", "the")} <= reference.retained and (
        "red",
        "green",
    ) not in reference.retained
    assert Counter(
        len(row["suffixes"]) for row in collect_dicts(tree.states)
    ) == Counter(map(len, reference.retained))


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 25, 1500, 0], ids=["broadcast", "split", "joined"]
)
def test_scores_match_reference_implementation(spark, trees, broadcast_bytes):
    tree, reference = trees
    texts = [
        phrases(500),
        phrases(500),
        phrases(501, 20_000),
        None,
        "",
        "never seen of the",
        "TOP of\tthe road",
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "serial long, text string"
    ).withColumn("score", F.lit(1))
    with applied(spark, {BROADCAST_BYTES.setting: broadcast_bytes}):
        scored = {
            row.pop("serial"): row for row in collect_dicts(tree.score(documents_df))
        }
    assert [scored[i] for i in range(len(texts))] == [
        pytest.approx(reference.scores(text)) for text in texts
    ]
    assert scored[0]["score"] > 0.6 * scored[0]["base_score"]


def test_retains_rare_context_in_large_corpus(spark, either_size):
    rare_phrases = ["north bank of the river", "south bank of the lake"]
    texts = [*rare_phrases * 5, *["filler " * 1000] * 600]
    tree = train_suffix_tree(spark.createDataFrame(zip(texts), "text string"))
    test_df = spark.createDataFrame(
        list(enumerate([rare_phrases[0], "north bank of the lake"])),
        "serial long, text string",
    )
    scores = {row["serial"]: row["score"] for row in collect_dicts(tree.score(test_df))}
    # Only the four-word context distinguishes the two texts. In its parent, both endings have probability 4.25 / 10.
    river_prob = 4.25 / 5
    lake_prob = (0.75 / 5) * 0.425 / (1 - 0.425)
    assert scores[0] - scores[1] == pytest.approx(math.log10(river_prob / lake_prob))


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], "text string")
    tree = train_suffix_tree(empty_df)
    assert tree.score(empty_df).count() == 0
    scored = collect_dicts(
        tree.score(spark.createDataFrame([("two words",)], "text string"))
    )
    assert scored == [{"n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}]


def test_score_plan_excludes_shuffle_of_all_rare_ngrams(spark, trees):
    with applied(spark, {BROADCAST_BYTES.setting: 0}):
        scored_df = trees[0].score(
            spark.createDataFrame([(phrases(7),)], "text string")
        )
        assert "gram#" not in get_query_plan(scored_df)
        assert collect_dicts(scored_df) == [pytest.approx(trees[1].scores(phrases(7)))]
