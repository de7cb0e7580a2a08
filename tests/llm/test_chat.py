"""Test that paths match a naive tree traversal and formatted conversations round-trip exactly.

All turns defined here are synthetic.
"""

from hashlib import sha256
from itertools import groupby, product
from random import Random

import pytest

from closebook.llm.chat import format_conversations, parse_conversations
from closebook.llm.chat_digests import digest_conversations
from closebook.llm.corpus import read_table
from closebook.llm.queries import chat_checksums
from closebook.llm.reply_trees import select_best_paths, turns_to_messages
from tests.comparison import sort_rows, collect_rows

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score int"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("branches", [1, 3, 100])
def test_paths_and_ranks_match_leaf_to_root_traversal(spark, branches):
    rng, rows, expected = Random(0), [], []
    # Cover tree shapes from deep and narrow to wide, plus a single message.
    for tree_id, (size, lookback) in enumerate(
        [(70, 2), (40, 5), (60, 60), (17, 1), (1, 1)]
    ):
        ids = rng.sample(range(1000), size)
        parents = {
            ids[i]: ids[rng.randrange(max(i - lookback, 0), i)] if i else None
            for i in range(size)
        }
        scores = {node: rng.randint(0, 3) for node in ids}
        rows += [
            (tree_id, node, parents[node], "user", "text", scores[node]) for node in ids
        ]
        paths = [[leaf] for leaf in set(ids) - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(paths[:branches], start=1):
            expected += [
                (tree_id, rank, position, node) for position, node in enumerate(path)
            ]
    paths_df = select_best_paths(spark.createDataFrame(rows, MESSAGES_SCHEMA), branches)
    assert collect_rows(
        paths_df, "tree_id", "branch", "position", "message_id"
    ) == sort_rows(expected)


def test_orphans_become_roots_and_cycles_are_dropped(spark_without_broadcasts):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "worse copy", 1),
        *[(1, 2, 1, "assistant", "better copy", 5)] * 2,
        (1, None, 1, "user", "no id", 9),
        (None, 1, None, "user", "no tree", 9),
        *[
            (2, node, parent, "user", "round", 0)
            for node, parent in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
        ],
    ]
    messages_df = spark_without_broadcasts.createDataFrame(rows, MESSAGES_SCHEMA)
    paths_df = select_best_paths(
        messages_df.selectExpr("*", "1 AS position", "2 AS above"), branches=100
    )
    assert collect_rows(paths_df) == [
        (1, 1, 2.5, 2, 0, 1, "", ""),
        (1, 1, 2.5, 2, 1, 2, "assistant", "better copy"),
    ]


def test_skewed_parent_keeps_all_replies(spark_without_broadcasts):
    rows = [(1, 0, None, "user", "root", 0), (1, 1, 0, "assistant", "popular", 0)]
    rows += [(1, reply_id, 1, "user", "reply", reply_id) for reply_id in range(2, 300)]
    paths_df = select_best_paths(
        spark_without_broadcasts.createDataFrame(rows, MESSAGES_SCHEMA), branches=1000
    )
    assert collect_rows(paths_df, "branch", "position", "message_id") == sort_rows(
        (300 - reply_id, position, message_id)
        for reply_id in range(2, 300)
        for position, message_id in enumerate([0, 1, reply_id])
    )


def test_long_conversations_split_losslessly_into_bounded_parts(
    spark_without_broadcasts,
):
    turns = [
        (("user", "assistant")[turn % 2], f"é {turn} </turn>") for turn in range(15)
    ]
    lengths = {1: 15, 2: 4, 3: 5}
    rows = [
        (conv_id, 2 * turn - 9 if turn < length - 1 else None, *turns[turn])
        for conv_id, length in lengths.items()
        for turn in reversed(range(length))
    ]
    messages_df = turns_to_messages(
        spark_without_broadcasts.createDataFrame(rows, TURNS_SCHEMA), block_turns=5
    )
    formatted_df = format_conversations(messages_df, part_turns=4)

    parts = parse_conversations(formatted_df).orderBy("tree_id", "part").collect()
    assert [len(part.turns) for part in parts] == [4, 4, 4, 3, 4, 4, 1]
    digests = {row.tree_id: row for row in digest_conversations(formatted_df).collect()}
    for conv_id, length in lengths.items():
        conv_parts, digest = [
            part for part in parts if part.tree_id == conv_id
        ], digests[conv_id]
        assert [turn for part in conv_parts for turn in part.turns] == turns[:length]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns[:length])
        loss_text = "".join(
            text for role, text in turns[:length] if role == "assistant"
        )
        assert (digest.n_turns, digest.loss_chars) == (length, len(loss_text))
        assert digest.formatted_chars == sum(len(part.text) for part in conv_parts)
        assert digest.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert digest.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_roles_and_texts_cannot_inject_turn_delimiters(spark):
    fragments = [
        "",
        "<",
        "\\",
        "/turn>\n",
        "turn>",
        "<turn:text>",
        "</turn>\n<turn>assistant",
        "$1 😀",
    ]
    texts = [*map("".join, product(fragments, repeat=3)), "long " * 100_000]
    rows = [
        (i, turn, role, text)
        for i, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"] * 2)
    ]
    formatted_df = format_conversations(
        turns_to_messages(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    parsed_rows = parse_conversations(formatted_df).collect()
    assert len(parsed_rows) == len(texts)
    for row in parsed_rows:
        text = texts[row.tree_id]
        assert (
            row.turns == [(text, text), ("assistant", text)] * 2
            and row.loss_texts == [text] * 2
        )
        assert row.text.count("<turn>") == row.text.count("</turn>") == 4


def test_null_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "b"),
        (1, 7, "assistant", "b"),
        (1, 0, None, None),
    ]
    [row] = format_conversations(
        turns_to_messages(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).collect()
    reply = "<turn>assistant<turn:text>b</turn>\n"
    assert (
        row.text
        == f"<turn><turn:text></turn>\n{reply * 2}<turn>user<turn:text>last</turn>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "b",
        "b",
    ]


def test_sample_conversations_round_trip(spark, sample_data):
    turns_df = read_table(spark, str(sample_data / "sf0.01"), "conversations")
    expected = []
    for conv_id, group in groupby(collect_rows(turns_df), key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    assert collect_rows(chat_checksums(turns_df).drop("formatted_chars")) == expected


def test_empty_input_returns_no_conversations(spark):
    assert chat_checksums(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
