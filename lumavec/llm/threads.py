"""Thread conversations into reply order and strip quoted text, using only DataFrame operations.

Quoted passages are joined to the messages they first appeared in to find each message's parent.
The resulting reply trees are put in reading order by list ranking their Euler tours, so no
conversation is ever collected or sorted in a single task, regardless of its length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.llm.quotes import strip_quotes, passages
from lumavec.operators.joins import join_many_to_one
from lumavec.operators.numbering import positions
from lumavec.workspace import materialize, stored

# Format string for a ChatML message. Takes the role, then the text.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def thread_messages(messages: DataFrame, min_quote_chars: int = 8) -> DataFrame:
    """Arrange messages ``(conv_id, turn, role, text)`` in reply order and strip quotes from their ``text``.

    A message's parent is the earlier message it quotes in the same conversation. The lowest quote level
    with at least ``min_quote_chars`` matched characters is used; within it, the most-quoted message wins,
    with ties going to the latest. If the message quotes nothing, its parent is inferred from a later
    message that quotes it, using the next deeper quote level. Otherwise, its parent is the previous
    message. ``link`` records the rule used: ``quote``, ``nested_quote`` or ``previous``. ``reply_to`` is
    the parent's turn. Both are null for the first message of a conversation.

    ``position`` is the zero-based index in a pre-order traversal of the conversation's reply tree,
    visiting earlier replies first. ``depth`` is the distance from the first message.

    Rows are deduplicated, and null texts are treated as empty. Messages with the same turn are ordered
    by hash, null turns sort last, and messages with a null ``conv_id`` form one conversation. Extra
    columns are ignored, and empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(
        "conv_id", F.isnull("turn"), "turn", F.xxhash64(F.isnull("role"), "role", text)
    )
    parsed_columns = strip_quotes(text).alias("text"), passages(text).alias("passages")
    # Scan the input only once. Downstream, quoted text is shuffled only as hashes.
    parsed = stored(
        messages.select(key.alias("key"), "role", *parsed_columns)
    ).dropDuplicates(["key"])
    message_ids = materialize(positions(parsed, "key", "message"))

    parents = materialize(
        _resolve_parents(
            message_ids,
            _find_quote_sources(parsed.join(message_ids, "key"), min_quote_chars),
        )
    )
    thread_order = materialize(
        parents.join(_compute_thread_order(parents), "message")
        .join(message_ids, "message")
        .drop("parent")
    )
    threaded = parsed.join(thread_order, "key")
    return threaded.select(
        "key.conv_id",
        "position",
        "key.turn",
        "role",
        "text",
        "reply_to",
        "link",
        "depth",
    )


def render_chats(
    threaded: DataFrame, template: str = CHATML_TEMPLATE, part_messages: int = 1000
) -> DataFrame:
    """Render the output of ``thread_messages`` as one ``text`` per conversation, with its ``turns`` in reply order.

    ``template`` takes the role and the text; a null role is rendered as ``unknown``. Quote-only messages
    appear in ``turns`` but not in ``text``. To bound row size, a conversation with more than
    ``part_messages`` messages is split across rows numbered by ``part``.
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    message = F.struct(
        "position",
        "turn",
        "reply_to",
        F.when(F.col("text") != "", rendered).alias("written"),
    )
    parts = threaded.groupBy(
        "conv_id", F.floor(F.col("position") / part_messages).alias("part")
    ).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        F.count_if(F.col("link").endswith("quote")).alias("n_quote_links"),
    )
    return parts.select(
        "conv_id",
        "part",
        F.col("messages.turn").alias("turns"),
        F.col("messages.reply_to").alias("replies_to"),
        "n_quote_links",
        F.array_join("messages.written", "").alias("text"),
    )


def _find_quote_sources(messages: DataFrame, min_quote_chars: int) -> DataFrame:
    """Find the quoted ``source`` message for each ``message`` and quote ``level``."""
    # A null conv_id hashes to a non-null value, so those messages still match in the join.
    join_keys = ["conversation", "hash"]
    all_passages = stored(
        messages.select(
            "message",
            F.xxhash64("key.conv_id").alias("conversation"),
            F.inline("passages"),
        )
    )
    is_quoted = F.col("level") > 0

    passage_sources = all_passages.groupBy(*join_keys).agg(
        F.min(F.when(~is_quoted, F.col("message"))).alias("source"),
        F.count_if(is_quoted).alias("quotes"),
    )
    originals = stored(
        passage_sources.filter((F.col("quotes") > 0) & F.isnotnull("source"))
    )
    matches = join_many_to_one(
        all_passages.filter(is_quoted),
        originals,
        join_keys,
        "inner",
        salt=F.col("message"),
        counts="quotes",
    )
    candidates = matches.filter(F.col("source") < F.col("message")).groupBy(
        "message", "level", "source"
    )
    candidates = candidates.agg(F.sum("length").alias("length")).filter(
        F.col("length") >= min_quote_chars
    )
    best_source = F.max(F.struct("length", "source"))["source"]
    return materialize(
        candidates.groupBy("message", "level").agg(best_source.alias("source"))
    )


def _resolve_parents(message_ids: DataFrame, quote_sources: DataFrame) -> DataFrame:
    """Resolve the ``parent``, ``link`` type and parent's turn for each ``message``."""

    def make_candidate(rank: int, level: Column, parent: Column, link: str) -> Column:
        fields = {
            "rank": F.lit(rank),
            "level": level,
            "parent": parent,
            "link": F.lit(link),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "claim"
        )

    level, message = F.col("level"), F.col("message")
    direct = quote_sources.select(
        "message", make_candidate(0, level, F.col("source"), "quote")
    )

    inner_quotes = quote_sources.select(
        "message", (level - 1).alias("level"), F.col("source").alias("answered")
    )
    nested = quote_sources.join(inner_quotes, ["message", "level"]).filter(
        F.col("answered") < F.col("source")
    )
    nested = nested.select(
        F.col("source").alias("message"),
        make_candidate(1, level, F.col("answered"), "nested_quote"),
    )

    next_messages = message_ids.select(
        (message + 1).alias("message"), F.col("key.conv_id").alias("continued")
    )
    adjacent = message_ids.join(next_messages, "message").filter(
        F.col("continued").eqNullSafe(F.col("key.conv_id"))
    )
    adjacent = adjacent.select(
        "message", make_candidate(2, F.lit(0), message - 1, "previous")
    )

    best_candidates = (
        direct.union(nested)
        .union(adjacent)
        .groupBy("message")
        .agg(F.min("claim").alias("claim"))
    )
    links = materialize(best_candidates.select("message", "claim.parent", "claim.link"))
    parent_turns = message_ids.select(
        message.alias("parent"), F.col("key.turn").alias("reply_to")
    )
    links = join_many_to_one(links, parent_turns, ["parent"], "inner", salt=message)
    return message_ids.select("message").join(links, "message", "left")


def _compute_thread_order(parents: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` as prefix sums over its Euler tour, using pointer jumping.

    In each iteration, a step adds the sums of its predecessor (``before``) and takes over its pointer.
    No two steps share a predecessor, so the joins have no hot keys. Short tours finish early and drop out.
    """
    steps = materialize(_build_euler_tours(parents))
    finished = []
    while not steps.filter(F.isnotnull("before")).isEmpty():
        finished.append(steps.filter(F.isnull("before")))
        predecessors = steps.toDF(
            "before", "before_that", "more_position", "more_depth"
        )
        sums = [
            (F.col(name) + F.col(f"more_{name}")).alias(name)
            for name in ("position", "depth")
        ]
        all_predecessors = reduce(DataFrame.union, finished[:-1], predecessors)
        steps = materialize(
            steps.join(all_predecessors, "before").select(
                "step", F.col("before_that").alias("before"), *sums
            )
        )
    enter_steps = reduce(DataFrame.union, finished, steps).filter(
        F.col("step") % 2 == 0
    )
    return enter_steps.select(
        F.shiftright("step", 1).alias("message"), "position", "depth"
    )


def _build_euler_tours(parents: DataFrame) -> DataFrame:
    """Build tour steps with position and depth deltas. Step ``2 * message`` enters a message; ``2 * message + 1`` exits it."""
    replies = parents.filter(F.isnotnull("parent")).select(
        F.struct("parent", "message").alias("reply")
    )
    ranked = positions(replies, "reply").select("index", "reply.*")
    prev_replies = ranked.select(
        (F.col("index") + 1).alias("index"), "parent", F.col("message").alias("elder")
    )
    prev_siblings = ranked.join(prev_replies, ["index", "parent"]).select(
        "message", "elder"
    )
    last_children = (
        parents.groupBy("parent").agg(F.max("message")).toDF("message", "youngest")
    )

    def make_step(
        step_id: Column,
        predecessor: Column,
        position_delta: Column,
        depth_delta: Column,
    ) -> Column:
        fields = {
            "step": step_id,
            "before": predecessor,
            "position": position_delta,
            "depth": depth_delta,
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    enter_id = 2 * F.col("message")
    is_reply = F.isnotnull("parent")
    enter_step = make_step(
        enter_id,
        F.coalesce(2 * F.col("elder") + 1, 2 * F.col("parent")),
        is_reply,
        is_reply,
    )
    exit_step = make_step(
        enter_id + 1,
        F.coalesce(2 * F.col("youngest") + 1, enter_id),
        F.lit(0),
        F.lit(-1),
    )
    nodes = parents.join(prev_siblings, "message", "left").join(
        last_children, "message", "left"
    )
    return nodes.select(F.inline(F.array(enter_step, exit_step)))
