"""Tests for reply tree branch selection and chat formatting. All messages are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, posexplode

from crossfoot.llm.chat_template import (
    ROW_CHARS,
    escape,
    format_conversations,
    parse_turns,
    extract_loss_text,
    unescape,
)
from crossfoot.llm.queries import conversation_digests
from crossfoot.llm.reply_trees import select_best_branches, build_reply_chains
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]"]


def generate_adversarial_texts(count):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"\\<>|[/s\n😀\ufeff$", "<|assistant|>\n"]
    return ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(count)]


def compute_expected_paths(rows, max_branches):
    messages_by_id = {row[:2]: row for row in rows}
    branches = defaultdict(list)
    for conv_id, leaf_id in messages_by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [messages_by_id[conv_id, leaf_id]]
        while parent := messages_by_id.get((conv_id, path[0][2])):
            path.insert(0, parent)
        scores = [row[5] for row in path if row[5] is not None]
        branches[conv_id].append(
            (
                -sum(scores) / len(scores) if scores else float("inf"),
                -len(path),
                leaf_id,
                path,
            )
        )
    selected = [
        (leaf_id, path)
        for candidates in branches.values()
        for _, _, leaf_id, path in sorted(candidates)[:max_branches]
    ]
    return collect_sorted_rows(
        (row[0], leaf_id, position, row[1])
        for leaf_id, path in selected
        for position, row in enumerate(path)
    )


def generate_message_trees():
    rng = random.Random(2)
    return [
        (
            conv_id,
            message_id,
            rng.randrange(max(0, message_id - 4), message_id) if message_id else None,
            "user",
            f"m{message_id}",
            score,
        )
        for conv_id in (None, *range(8))
        for message_id, score in enumerate(
            rng.choices([None, 0.0, 1.0, 2.0], k=rng.randint(1, 25))
        )
    ]


@pytest.mark.parametrize(
    ("keep", "session"), [(1, {}), (None, {}), (3, LARGE_DATA_CONF)]
)
def test_selected_branches_match_leaf_to_root_traversal(spark, keep, session):
    rows = generate_message_trees()
    with settings(spark, session):
        actual_df = select_best_branches(documents(spark, rows, MESSAGES_SCHEMA), keep)
        assert collect_sorted_rows(
            actual_df.select("conv_id", "leaf_id", "position", "message_id")
        ) == compute_expected_paths(rows, keep)


@pytest.mark.parametrize(("keep", "row_chars"), [(None, ROW_CHARS), (2, 300)])
def test_formatted_branches_contain_their_message_texts(spark, keep, row_chars):
    rows = generate_message_trees()
    formatted_df = format_conversations(
        documents(spark, rows, MESSAGES_SCHEMA), keep, row_chars
    )
    actual_df = formatted_df.select(
        "conv_id", "leaf_id", posexplode(parse_turns(col("formatted"))["text"])
    )
    assert collect_sorted_rows(actual_df) == [
        (*turn_key, f"m{message_id}")
        for *turn_key, message_id in compute_expected_paths(rows, keep)
    ]


def test_formats_highest_scoring_branch_and_handles_invalid_parent_links(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "Hello", 1.0),
        (1, 3, 1, "assistant", "Hello again", 1.0),
        (1, 4, 1, "assistant", "unrated", float("nan")),
        (1, None, 3, "user", "no id", 9.0),
        (2, 1, 99, None, None, None),
        (3, 1, 2, "user", "in a cycle", 1.0),
        (3, 2, 1, "user", "in a cycle", 1.0),
        (3, 3, 2, "user", "below a cycle", 1.0),
        (4, 1, 1, "user", "its own parent", 1.0),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(documents(spark, rows, MESSAGES_SCHEMA))
    )
    assert collect_sorted_rows(formatted_df) == [
        (
            1,
            3,
            1.0,
            0,
            "<|user|>\nHi</s>\n<|assistant|>\nHello</s>\n",
            [{"start": 30, "end": 35}],
            True,
        ),
        (2, 1, None, 0, "<||>\n</s>\n", [], True),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted_df))


def test_escaping_removes_control_strings_and_round_trips(spark):
    texts_df = documents(spark, enumerate(generate_adversarial_texts(2000)))
    escaped_column = escape(col("text"))
    for text, escaped, restored in texts_df.select(
        "text", escaped_column, unescape(escaped_column)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_linear_conversations_round_trip(spark):
    texts = [*generate_adversarial_texts(60), None, "", generate_text(0, 20_000)]
    roles = ["user", "assistant", None, "assistant", "a|>\n<"]
    rows = [
        (turn % 3 or None, turn, roles[turn % 5], text)
        for turn, text in enumerate(texts)
    ]
    rows += [rows[1], (1, 1, "assistant", "same turn"), (1, None, "system", "no turn")]
    formatted_df = format_conversations(
        build_reply_chains(
            with_conflicting_columns(documents(spark, rows, TURNS_SCHEMA))
        )
    )
    text = col("formatted")
    actual = formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    ).collect()
    assert len(actual) == 3
    for conv_id, turns, loss_text in actual:
        expected = [
            (role or "", text or "")
            for key, _, role, text in collect_sorted_rows(rows)
            if key == conv_id
        ]
        assert list(map(tuple, turns)) == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_long_conversation_is_split_into_bounded_chunks_and_round_trips(spark):
    texts = generate_adversarial_texts(120)
    rows = [
        (1, turn // 2, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (2, 7, "user", "Hi"),
        (2, 8, "assistant", "Hello"),
        (3, -(2**63), "user", "first"),
        (3, 9, "user", "last"),
    ]
    messages = build_reply_chains(documents(spark, rows, TURNS_SCHEMA))
    unchunked_df = format_conversations(messages)
    chunked_df = format_conversations(messages, row_chars=200)
    chunks = chunked_df.where("conv_id = 1").orderBy("start").collect()
    assert len(chunks) > 10 and all(
        len(chunk.formatted) < 300 and not chunk.is_whole for chunk in chunks
    )
    assert all(
        chunk.start + len(chunk.formatted) == next_chunk.start
        for chunk, next_chunk in pairwise(chunks)
    )
    assert (
        "".join(chunk.formatted for chunk in chunks)
        == unchunked_df.where("conv_id = 1").first().formatted
    )
    digests = collect_sorted_rows(conversation_digests(chunked_df))
    assert [row[:2] for row in digests] == [(1, 120), (2, 2), (3, 2)]
    assert digests == collect_sorted_rows(conversation_digests(unchunked_df))


def test_typical_conversations_require_one_shuffle(spark, tmp_path):
    rows = [
        (conv_id, turn, "user", generate_text(turn, 5))
        for conv_id in range(4)
        for turn in range(conv_id, 2 * conv_id)
    ]
    documents(spark, rows, TURNS_SCHEMA).write.parquet(str(tmp_path / "turns"))
    formatted_df = format_conversations(
        build_reply_chains(spark.read.parquet(str(tmp_path / "turns")))
    )
    assert get_physical_plan(conversation_digests(formatted_df)).count("Exchange") == 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            build_reply_chains(documents(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
