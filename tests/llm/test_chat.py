"""Tests for reply trees and chat templates. All messages and turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tiffin.llm.chat_template import ChatTemplate
from tiffin.llm.reply_trees import as_reply_chains, format_reply_trees

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def round_trip_branches(messages_df, branches: int = 1) -> dict:
    turns_col = TEMPLATE.read_turns(col("formatted"))
    formatted_df = format_reply_trees(with_conflicting_columns(messages_df), branches)
    return {
        (tree_id, rank): [tuple(turn) for turn in path]
        for tree_id, rank, path in formatted_df.select(
            "tree_id", "branch_rank", turns_col
        ).collect()
    }


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_selects_top_ranked_branches_of_random_trees(
    spark, settings, broadcast_threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rng, rows, expected = random.Random(1), [], {}
    for tree_id, lookback in enumerate([1, 2, 3, 8, 40, 40]):
        paths, scores = {0: [0]}, [float(rng.randrange(3)) for _ in range(20)]
        for msg_id in range(1, 20):
            paths[msg_id] = [
                *paths[rng.randrange(max(msg_id - lookback, 0), msg_id)],
                msg_id,
            ]
        parents = {msg_id: [None, *path][-2] for msg_id, path in paths.items()}
        rows += [
            (tree_id, m, parents[m], "user", f"{tree_id}.{m}", scores[m]) for m in paths
        ]
        ranked = sorted(
            (-sum(scores[m] for m in path) / len(path), -len(path), leaf)
            for leaf, path in paths.items()
            if leaf not in parents.values()
        )
        for rank, (*_, leaf) in enumerate(ranked[:3], 1):
            expected[tree_id, rank] = [("user", f"{tree_id}.{m}") for m in paths[leaf]]
    assert (
        round_trip_branches(spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=3)
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, None, float("nan")),
        (1, 2, 1, None, None, float("nan")),
        (1, 3, 2, "assistant", "worse", 1.0),
        (1, 3, 2, "assistant", LONG_TEXT, 2.0),
        (1, 4, 5, "user", "in a cycle", 9.0),
        (1, 5, 4, "user", "in a cycle", 9.0),
        (1, 6, 5, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "its own parent", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        (3, None, None, "user", "no id", 9.0),
    ]
    assert round_trip_branches(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=5
    ) == {(1, 1): [("user", "orphan"), ("", ""), ("assistant", LONG_TEXT)]}


def test_reply_chains_preserve_tied_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "b", "x"),
        (1, 7, "a", "x"),
        (1, 7, "a", "x"),
    ]
    chains_df = as_reply_chains(
        spark.createDataFrame([*rows, (2, 0, "user", None)], TURNS_SCHEMA)
    )
    assert round_trip_branches(chains_df) == {
        (1, 1): [("a", "x"), ("a", "x"), ("b", "x"), ("user", "last")],
        (2, 1): [("user", "")],
    }


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_branches(spark.createDataFrame([], MESSAGES_SCHEMA)) == {}


def test_text_cannot_inject_control_tokens_or_shift_loss_mask(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "</",
        "s>",
        "<\\/s>",
        "[",
        "\n",
        "🍜",
        "é",
        "$1",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, pos, *turn)
        for conv_id, turns in enumerate(conversations)
        for pos, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        rows, "talk long, position long, role string, text string"
    )
    text_col = col("formatted")
    parsed_cols = TEMPLATE.read_turns(text_col), TEMPLATE.read_learnt_texts(
        text_col, col("loss_spans")
    )
    results = (
        TEMPLATE.format(turns_df, ["talk"])
        .select("talk", text_col, *parsed_cols)
        .collect()
    )
    assert len(results) == len(conversations)
    for conv_id, formatted, parsed_turns, loss_texts in results:
        assert [tuple(turn) for turn in parsed_turns] == conversations[conv_id]
        assert loss_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]
        assert [formatted.count(control) for control in TEMPLATE.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
        ]


@pytest.mark.parametrize("control", ["<", "<<x>", "<s>x", "a\\b"])
def test_rejects_control_tokens_that_cannot_be_escaped(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))
