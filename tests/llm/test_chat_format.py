"""Test reply trees against a reference traversal and the chat template with round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest

from modelmill.llm.chat_format import (
    ChatTemplate,
    to_reply_chains,
    format_reply_trees,
    parse_conversations,
)
from modelmill.llm.queries import SCHEMAS, chat_digests, read_corpus_table
from modelmill.workspace import create_local_df
from tests.llm.support import collect_by_key
from tests.support import load

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def test_top_branches_match_reference_traversal(spark):
    rng, rows, expected = random.Random(3), [], {}
    for conv_id in range(12):
        parents = {0: None} | {
            node: rng.randrange(max(0, node - 3), node)
            for node in range(1, 3 * conv_id + 1)
        }
        scores = {node: float(rng.randrange(3)) for node in parents}
        rows += [
            (conv_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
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
        expected |= {
            (conv_id, rank): [f"m{node}" for node in path]
            for rank, path in enumerate(paths[:3], start=1)
        }
    actual = parse_conversations(
        format_reply_trees(create_local_df(spark, rows, MESSAGES_SCHEMA), branches=3)
    ).collect()
    assert {
        (row.conv_id, row.branch_rank): [turn.text for turn in row.turns]
        for row in actual
    } == expected


def test_handles_malformed_trees(spark):
    rows = [
        *[(1, 1, None, "user", "twice", None)] * 2,
        (1, 2, 1, None, None, float("nan")),
        (1, None, 2, "user", "no id", 9.0),
        (2, 5, 4, "user", "orphan", 1.0),
        *[
            (3, node, parent, "user", "cycle", 9.0)
            for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (None, 1, None, "user", "no tree", 0.0),
        (None, 2, 1, "assistant", "either", 0.0),
    ]
    messages_df = create_local_df(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS tree", "2 AS distance", "3 AS formatted"
    )
    actual = collect_by_key(
        parse_conversations(format_reply_trees(messages_df, branches=5)), "conv_id"
    )
    texts = {
        conv_id: [turn["text"] for turn in row["turns"]]
        for conv_id, row in actual.items()
    }
    assert texts == {1: ["twice", ""], 2: ["orphan"], None: ["no tree", "either"]}
    assert (
        actual[None]["formatted"]
        == "<s>user<|says|>no tree</s><s>assistant<|says|>either</s>"
    )
    assert format_reply_trees(messages_df.limit(0)).count() == 0


def test_template_round_trips_arbitrary_text(spark):
    rng, template = random.Random(5), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "s>",
        "</",
        "$1",
        "\n",
        "\U0001f600",
        "\ufeff",
        "ok",
        "",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n + 1)
        ]
        for n in range(20)
    }
    conversations[20] = [("assistant", "long </s>\\" * 50_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns_df = create_local_df(
        spark, rng.sample(rows, len(rows)), SCHEMAS["conversations"]
    )
    actual = collect_by_key(
        parse_conversations(format_reply_trees(to_reply_chains(turns_df))), "conv_id"
    )
    for conv_id, messages in conversations.items():
        row = actual[conv_id]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == messages
        assert row["loss_text"] == "".join(
            text for role, text in messages if role == "assistant"
        )
        assert [row["formatted"].count(control) for control in template.controls] == [
            len(messages)
        ] * 3 + [0] * 5


def test_digests_include_null_tied_and_duplicate_turns(spark):
    rows = [
        (7, None, "assistant", "last"),
        (7, 1, "user", "b"),
        *[(7, 1, "assistant", "é")] * 2,
        (7, 0, None, None),
    ]
    row = chat_digests(create_local_df(spark, rows, SCHEMAS["conversations"])).first()
    all_turns = "\n\nassistant\né\nassistant\né\nuser\nb\nassistant\nlast\n"
    assert (row.n_turns, row.turns_sha256) == (
        5,
        hashlib.sha256(all_turns.encode()).hexdigest(),
    )
    assert (row.loss_chars, row.loss_sha256) == (
        6,
        hashlib.sha256("éélast".encode()).hexdigest(),
    )


def test_table_digests_match_reference_digests(spark, tiny_dir):
    actual = collect_by_key(
        chat_digests(read_corpus_table(spark, tiny_dir, "conversations")), "conv_id"
    )
    conversations = (
        load(tiny_dir, "conversations")
        .to_pandas()
        .fillna("")
        .sort_values("turn")
        .groupby("conv_id")
    )
    assert len(actual) == len(conversations)
    for conv_id, turns in conversations:
        texts = "".join(turns.role + "\n" + turns.text + "\n"), "".join(
            turns.text[turns.role == "assistant"]
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert [
            actual[conv_id][name] for name in ("n_turns", "turns_sha256", "loss_sha256")
        ] == [len(turns), *digests]


def test_parses_very_long_conversation(spark):
    header = "<s>assistant<|says|>"
    text = "é" * 200
    num_turns = 40_000
    turn_length = len(f"{header}{text}</s>")
    spans_expr = f"transform(sequence({len(header)}L, {num_turns * turn_length}, {turn_length}), at -> struct(at AS start, at + 200 AS end))"
    conversation_df = spark.range(1).selectExpr(
        f"repeat('{header}{text}</s>', {num_turns} + id) AS formatted",
        f"{spans_expr} AS loss_spans",
    )
    assert parse_conversations(conversation_df).selectExpr(
        "size(turns)", "loss_text"
    ).first() == (num_turns, text * num_turns)


@pytest.mark.parametrize(
    "marks", [{"turn_end": "\n"}, {"turn_end": "<\\s>"}, {"role_end": "::"}]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
