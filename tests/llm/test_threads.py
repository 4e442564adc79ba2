"""Tests for message threading and chat rendering. All messages are synthetic."""

import random

from pyspark.sql import functions as F

from lumavec.llm.quotes import strip_quotes
from lumavec.llm.threads import render_chats, thread_messages
from tests.llm.support import sentence
from tests.support.brute_force import group_rows_by
from tests.support.compare import get_query_plan, collect_dicts

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Which river is the longest? I need to know it by Monday."


def collect_threads(threaded_df, *columns):
    threads = group_rows_by(
        sorted(collect_dicts(threaded_df), key=lambda row: row["position"]), "conv_id"
    )
    assert all(
        [row["position"] for row in rows] == list(range(len(rows)))
        for rows in threads.values()
    )
    return {
        conv_id: [tuple(row[name] for name in columns) for row in rows]
        for conv_id, rows in threads.items()
    }


def test_resolves_reply_parents_from_quotes(spark):
    rows = [
        (1, 0, "user", QUESTION),
        (1, 1, "user", "And which mountain is the highest?"),
        (1, 2, "assistant", "It is probably the Nile."),
        (
            1,
            3,
            "assistant",
            "On Monday, a user wrote:\n> and WHICH mountain\n> is the  highest\n\nEverest.",
        ),
        (
            1,
            5,
            "user",
            "> > Which river is the longest?\n> It is probably the Nile.\nAre you sure?",
        ),
        (1, 6, None, "> Something that nobody here has said.\nI agree."),
        (1, 7, "user", "> I need to know it by Monday."),
        # A quote must not match identical text in another conversation or in a later turn of this one.
        (2, 0, "user", f"> {QUESTION}\nA first message."),
        (2, 1, "user", QUESTION),
    ]
    threaded_df = thread_messages(
        spark.createDataFrame(rows + rows[:3], MESSAGE_SCHEMA).withColumn(
            "message", F.lit("clash")
        )
    )
    assert collect_threads(
        threaded_df, "turn", "reply_to", "link", "depth", "text"
    ) == {
        1: [
            (0, None, None, 0, QUESTION),
            (1, 0, "previous", 1, "And which mountain is the highest?"),
            (3, 1, "quote", 2, "Everest."),
            (2, 0, "nested_quote", 1, "It is probably the Nile."),
            (5, 2, "quote", 2, "Are you sure?"),
            (6, 5, "previous", 3, "I agree."),
            (7, 0, "quote", 1, ""),
        ],
        2: [(0, None, None, 0, "A first message."), (1, 0, "previous", 1, QUESTION)],
    }
    chats_df = render_chats(threaded_df, "%s: %s\n", part_messages=4)
    last_part = next(row for row in collect_dicts(chats_df) if row["part"] == 1)
    assert (last_part["turns"], last_part["replies_to"]) == ([5, 6, 7], [2, 5, 0])
    assert last_part["text"] == "user: Are you sure?\nunknown: I agree.\n"
    assert not any(
        node in get_query_plan(chats_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_long_branching_conversation_is_returned_in_preorder(spark, either_size):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([turn - 1, 0, rng.randrange(turn)]) for turn in range(1, 120)
    }
    rows = [(9, 0, "user", sentence(0))]
    rows += [
        (9, turn, "user", f"> {sentence(parent)}\n{sentence(turn)}")
        for turn, parent in parents.items()
    ]
    long_text = sentence("long", 50_000)
    rows += [
        (None, None, None, None),
        (None, 4, "user", "tie"),
        (None, 4, "bot", "tie"),
        (None, 2, "user", long_text),
    ]

    def traverse_preorder(turn, depth):
        subtrees = [
            traverse_preorder(reply, depth + 1)
            for reply, parent in parents.items()
            if parent == turn
        ]
        return sum(subtrees, [(turn, parents.get(turn), depth, sentence(turn))])

    actual = collect_threads(
        thread_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)),
        "turn",
        "reply_to",
        "depth",
        "text",
    )
    assert actual[9] == traverse_preorder(0, 0)
    assert actual[None] == [
        (2, None, 0, long_text),
        (4, 2, 1, "tie"),
        (4, 4, 2, "tie"),
        (None, 4, 3, ""),
    ]


def test_strips_only_quotes_and_attribution_lines(spark):
    cases = {
        " a > b, as I wrote:\nplain \n": " a > b, as I wrote:\nplain \n",
        "Kim wrote:\r\n\r\n> one\r\nyes\r\n>> two\r\nno": "yes\r\nno",
        "> how?\nLike this:\n```\n>>> 1 + 1\n```\n> thanks": "Like this:\n```\n>>> 1 + 1\n```",
        ">" * 20_000: "",
    }
    texts_df = spark.createDataFrame(zip(cases), "text string")
    assert dict(texts_df.select("text", strip_quotes(F.col("text"))).collect()) == cases


def test_handles_empty_input(spark):
    assert (
        render_chats(thread_messages(spark.createDataFrame([], MESSAGE_SCHEMA))).count()
        == 0
    )
