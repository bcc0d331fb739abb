"""Tests for linking quotations to their source messages, using synthetic chat turns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.llm.quotations import link_quotations
from cupel.llm.reply_order import (
    SHORT_CONVERSATION_THRESHOLD,
    conversation_key,
    with_previous_message,
)
from cupel.operators.skew import HOT_KEY_THRESHOLD_SETTING
from tests.llm.corpus import LONG_TEXT
from tests.support import frame, overridden, collect_sorted_rows

CODE_BLOCK_TEXT = "Try this:\n```\n> Which tent is best?\n```"
THREAD_TEXTS = [
    "Which tent is best? We hike in\nrain and wind.",
    "Take a tunnel tent. It is light.",
    "Or a dome.",
    "On Monday, Kim wrote:\r\n> > Which tent is best?\r\n> TAKE a tunnel\r\n>   tent.\r\n\r\nWhy?",
    "It sheds wind.",
    "Bring boots too.\n\n> We hike in rain\n> and wind.",
    "> Nobody said this.\n>> Or a dome.\nWho said that?",
    CODE_BLOCK_TEXT,
]


def create_messages_df(spark, *rows):
    df = frame(spark, "conv_id bigint, turn bigint, role string, text string", *rows)
    return df.selectExpr("*", "1 AS message", "2 AS parent", "3 AS position")


def test_sorts_thread_in_reply_order_and_strips_quotes(spark):
    # Space the turn numbers far apart so that each falls in a different window block.
    rows = [(1, 1000 * turn, "user", text) for turn, text in enumerate(THREAD_TEXTS)]
    result = link_quotations(create_messages_df(spark, *rows))
    columns = (
        "position",
        "turn",
        "reply_to",
        "depth",
        "quotes.level",
        "quotes.turn",
        "text",
    )
    assert collect_sorted_rows(result, *columns) == [
        (0, 0, None, 0, [], [], THREAD_TEXTS[0]),
        (1, 1000, 0, 1, [], [], THREAD_TEXTS[1]),
        (2, 2000, 1000, 2, [], [], "Or a dome."),
        (3, 6000, 2000, 3, [1, 2], [None, 2000], "Who said that?"),
        (4, 7000, 6000, 4, [], [], CODE_BLOCK_TEXT),
        (5, 3000, 1000, 2, [1, 2], [1000, 0], "Why?"),
        (6, 4000, 3000, 3, [], [], "It sheds wind."),
        (7, 5000, 0, 1, [1], [0], "Bring boots too."),
    ]


def test_handles_edge_case_rows(spark):
    multiline_text = LONG_TEXT.replace("a ", "a\n")
    rows = [(None, None, None, None), (None, 1, "user", ""), (None, 1, "user", "")]
    rows += [(1, 0, "user", "> Said later.\nEarly."), (1, 1, "user", "Said later.")]
    rows += [
        (2, 0, "user", multiline_text),
        (2, 1, None, "Hm."),
        (2, 2, "user", "> Said later."),
    ]
    rows += [(2, 3, "user", "> " + multiline_text.replace("\n", "\n> ") + "\nLong.")]
    rows += [(3, 0, "user", "Tie."), (3, 0, "assistant", "Tie.")]
    result = link_quotations(create_messages_df(spark, *rows))
    assert collect_sorted_rows(
        result, "conv_id", "position", "turn", "reply_to", "quotes.turn", "text"
    ) == [
        (None, 0, None, None, [], None),
        (None, 1, 1, None, [], ""),
        (1, 0, 0, None, [None], "Early."),
        (1, 1, 1, 0, [], "Said later."),
        (2, 0, 0, None, [], multiline_text),
        (2, 1, 1, 0, [], "Hm."),
        (2, 2, 2, 1, [None], ""),
        (2, 3, 3, 0, [0], "Long."),
        (3, 0, 0, None, [], "Tie."),
        (3, 1, 0, 0, [], "Tie."),
    ]


def traverse_depth_first(parents, turn=0, depth=0):
    yield turn, parents[turn], depth
    for reply, parent in enumerate(parents):
        if parent == turn:
            yield from traverse_depth_first(parents, reply, depth + 1)


@pytest.mark.parametrize("short", [SHORT_CONVERSATION_THRESHOLD, 5])
def test_short_and_long_conversations_match_depth_first_traversal(spark, short):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, num_turns in {None: 12, 1: 1, 2: 5, 3: 6, 4: 30}.items():
        parents = [None]
        rows.append((conv_id, 0, "user", "Point 0."))
        for turn in range(1, num_turns):
            quoted_turn = rng.choice([None, rng.randrange(turn)])
            parents.append(turn - 1 if quoted_turn is None else quoted_turn)
            quotation = "" if quoted_turn is None else f"> Point {quoted_turn}.\n"
            rows += [
                (conv_id, turn, "user", f"{quotation}Point {turn}.")
            ] * rng.randint(1, 2)
        expected += [
            (conv_id, position, *row)
            for position, row in enumerate(traverse_depth_first(parents))
        ]
    with overridden(
        spark,
        {HOT_KEY_THRESHOLD_SETTING: 2} if short == SHORT_CONVERSATION_THRESHOLD else {},
    ):
        result = link_quotations(create_messages_df(spark, *rows), short)
    assert (
        collect_sorted_rows(result, "conv_id", "position", "turn", "reply_to", "depth")
        == expected
    )


def test_quote_matching_ignores_whitespace_and_case(spark):
    variants = [
        ">Été comes late up north.",
        " >\tÉTÉ  comes \t late\x0bup north. ",
        "> été comes  \n>\x0c late\t\n>   up north.\r\n",
    ]
    texts = [
        "Mind this.  Été comes\r\n late up north. \r\n\r\nBye",
        "Other.",
        *variants,
    ]
    result = link_quotations(
        create_messages_df(spark, *[(1, n, "user", t) for n, t in enumerate(texts)])
    )
    assert collect_sorted_rows(result, "turn", "reply_to") == [
        (0, None),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_conversation_with_null_turns_is_distributed_across_partitions(spark, tmp_path):
    message_expr = (
        "named_struct('conv_id', 1, 'turn', int(NULL), 'hash', id) AS message"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        df = spark.range(3000).selectExpr(message_expr)
        linked_df = with_previous_message(
            df, conversation_key(), "previous", str(tmp_path)
        )
        linked_df = linked_df.withColumn("task", F.spark_partition_id())
        actual = collect_sorted_rows(linked_df, "message.hash", "previous.hash", "task")
    hashes, previous_hashes, partition_ids = zip(*actual, strict=True)
    assert (
        previous_hashes == (None, *hashes[:-1])
        and max(Counter(partition_ids).values()) < 1500
    )


def test_handles_empty_input(spark):
    assert link_quotations(create_messages_df(spark)).isEmpty()
