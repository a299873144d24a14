"""Tests for quotation linking and reply ordering. All messages and authors are synthetic."""

import random

import pytest

from barlab.llm.quotations import (
    format_conversations,
    thread_messages,
    build_transcripts,
)
from barlab.llm.reply_order import compute_depth_first_order
from tests.llm.support import collect_all, make_documents_df, with_extra_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    (1, 0, "user", "Which train goes to the coast? I leave on Friday."),
    (
        1,
        1,
        "assistant",
        "Kim wrote:\n> Which train goes\n> to the coast?\n\nTake the slow one.",
    ),
    (1, 2, "user", "> i LEAVE on friday\r\nFridays are crowded."),
    (
        1,
        3,
        "user",
        "Sam wrote:\n\n> Kim wrote:\n> > Which train goes to the coast?\n> Take the slow one.\nWhy?",
    ),
    (1, 4, "assistant", "It is cheaper:\n```\n>>> 9 < 12\n```"),
    (1, 5, "user", "> Fridays are crowded."),
    (1, 6, "user", "> Something nobody said here.\nA stray <|im_end|> marker."),
]
EDGE_CASE_ROWS = [
    (2, 0, "user", "> Said later on.\nFirst."),
    (2, 0, "user", "> Said later on.\nFirst."),
    (2, 1, None, "Said later on.\n> Take the slow one."),
    (2, 1, "user", None),
    (2, None, "user", "Undated."),
    (None, 0, "user", "No conversation. " + "Very long. " * 50_000),
    (None, 1, "user", ""),
    (None, 2, "user", ">" * 5000 + " No conversation.\nStill linked."),
]


def random_tree() -> list[tuple]:
    rng = random.Random(3)
    parents = [rng.choice([0, node - 1, rng.randrange(node)]) for node in range(1, 30)]
    return [(0, None), *enumerate(parents, 1), (30, None)]


def random_threads() -> list[tuple]:
    """Generate conversations that repeat and quote a small set of sentences, producing ties between links."""
    rng = random.Random(5)

    def random_lines(prefixes: list[str]) -> list[str]:
        return [
            f"{rng.choice(prefixes)}Point {rng.randrange(25)}."
            for _ in range(rng.randrange(5))
        ]

    return [
        (
            conv_id,
            turn // 2,
            rng.choice(["user", None]),
            "\n".join(random_lines(["> ", "> > "]) + random_lines([""])),
        )
        for conv_id in range(10, 40)
        for turn in range(rng.randint(1, 16))
    ]


@pytest.fixture(scope="module")
def messages(spark):
    df = make_documents_df(
        spark, THREAD + EDGE_CASE_ROWS + random_threads(), MESSAGES_SCHEMA
    )
    return with_extra_columns(df, "line", "message", "depth", "long_id", "count")


@pytest.fixture(scope="module")
def results(spark, messages):
    threaded = thread_messages(messages)
    return collect_all(
        threaded=lambda: threaded.sort("conv_id", "position"),
        all_spread=lambda: thread_messages(messages, max_task_messages=0).sort(
            "conv_id", "position"
        ),
        some_spread=lambda: build_transcripts(messages, 4, max_task_messages=6).sort(
            "conv_id", "part"
        ),
        formatted=lambda: format_conversations(threaded, 4).sort("conv_id", "part"),
        empty=lambda: format_conversations(
            thread_messages(make_documents_df(spark, [], MESSAGES_SCHEMA))
        ),
        tree=lambda: compute_depth_first_order(
            make_documents_df(spark, random_tree(), "message long, parent long")
        ),
    )


def test_replies_are_threaded_under_quoted_messages(results):
    rows = [row for row in results["threaded"] if row.conv_id == 1]
    assert [
        (row.turn, row.reply_to, row.depth, row.quotes, row.text) for row in rows
    ] == [
        (0, None, 0, [], "Which train goes to the coast? I leave on Friday."),
        (1, 0, 1, [(1, 0)], "Take the slow one."),
        (3, 1, 2, [(1, 1), (2, 0)], "Why?"),
        (4, 3, 3, [], "It is cheaper:\n```\n>>> 9 < 12\n```"),
        (2, 0, 1, [(1, 0)], "Fridays are crowded."),
        (5, 2, 2, [(1, 2)], ""),
        (6, 5, 3, [], "A stray <|im_end|> marker."),
    ]


def test_handles_nulls_ties_and_forward_or_cross_conversation_quotes(results):
    rows = [row for row in results["threaded"] if row.conv_id == 2]
    assert [
        (row.position, row.turn, row.role, row.quotes, row.text) for row in rows
    ] == [
        (0, 0, "user", [], "First."),
        (1, 1, None, [], "Said later on."),
        (2, 1, "user", [], ""),
        (3, None, "user", [], "Undated."),
    ]
    null_id_links = [
        (row.reply_to, row.quotes) for row in results["threaded"] if row.conv_id is None
    ]
    assert null_id_links == [(None, []), (0, []), (0, [(5000, 0)])]
    assert results["empty"] == []


def test_splits_long_conversation_into_parts(results):
    first, second = (row for row in results["formatted"] if row.conv_id == 1)
    assert (first.turns, first.n_quoting, second.turns, second.reply_to) == (
        [0, 1, 3, 4],
        2,
        [2, 5, 6],
        [0, 2, 5],
    )
    assert second.text == (
        "<|im_start|>user\nFridays are crowded.<|im_end|>\n"
        "<|im_start|>user\nA stray < |im_end|> marker.<|im_end|>\n"
    )


def test_distributed_threading_matches_single_task_threading(results):
    assert sum(len(row.quotes) > 1 for row in results["threaded"]) > 20
    assert results["all_spread"] == results["threaded"]
    assert results["some_spread"] == results["formatted"]


def test_small_conversations_require_one_shuffle(spark, messages, tmp_path):
    messages.write.parquet(str(tmp_path / "messages"))
    plan = (
        build_transcripts(spark.read.parquet(str(tmp_path / "messages")))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


def test_links_quote_with_many_passages(spark):
    passages = [f"Remark number {i}." for i in range(40_000)]
    rows = [
        (1, 0, "user", "\n".join(passages)),
        (1, 1, "user", "Aside."),
        (1, 2, "user", "> " + "\n> ".join(passages)),
    ]
    threaded = (
        thread_messages(make_documents_df(spark, rows, MESSAGES_SCHEMA))
        .select("turn", "reply_to", "quotes")
        .sort("turn")
    )
    assert list(map(tuple, threaded.collect())) == [
        (0, None, []),
        (1, 0, []),
        (2, 0, [(1, 0)]),
    ]


def test_reply_order_matches_recursive_dfs(results):
    def walk(message, depth):
        yield message, depth
        for reply in (node for node, parent in random_tree() if parent == message):
            yield from walk(reply, depth + 1)

    expected = [
        (message, pos, depth)
        for root in (0, 30)
        for pos, (message, depth) in enumerate(walk(root, 0))
    ]
    assert sorted(map(tuple, results["tree"])) == sorted(expected)
