"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from radiotrace.llm.chat import (
    ChatTemplate,
    deduplicate_snapshots,
    render_conversations,
    render_maximal_conversations,
    split_between_exchanges,
)
from radiotrace.llm.queries import maximal_conversations
from tests.llm.corpus import make_documents
from tests.support import assert_rows, assert_scalable

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("", ":", ";")


def brute_force_deduplicate(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, chat in chats.items():
        prefix_matches = [other for other in chats if chats[other][: len(chat)] == chat]
        if all(chats[other] == chat for other in prefix_matches) and conv_id == min(
            prefix_matches
        ):
            yield conv_id, "".join(chat), len(chat), len(prefix_matches)


def collect_without_spans(rendered_df):
    return sorted(map(tuple, rendered_df.drop("assistant_spans").collect()))


def test_keeps_only_maximal_conversations(spark, no_broadcast):
    rng, rows = random.Random(0), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 12), rng.randint(1, 6)))
        for i, turn_number in enumerate(turn_numbers):
            rows.append(
                (conv_id, turn_number, ["user", "assistant"][i % 2], rng.choice("ab"))
            )
    turns_df = make_documents(spark, rows + rows[:50], TURNS_SCHEMA)
    rendered_df = render_maximal_conversations(turns_df)
    assert collect_without_spans(rendered_df) == sorted(brute_force_deduplicate(rows))
    assert_scalable(rendered_df)


def test_handles_nulls_ties_and_long_texts(spark):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (1, 0, "assistant", "hello"),
        (1, 0, "user", "hi"),
        (2, 0, "user", "x" * 500_000 + "a"),
        (3, 0, "user", "x" * 500_000),
        (4, 0, "assistant", "hi"),
    ]
    assert_rows(
        render_maximal_conversations(
            make_documents(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).select("conv_id", "text"),
        [
            (1, "user:hi;assistant:hello;unknown:;"),
            *((r[0], f"{r[2]}:{r[3]};") for r in rows[4:]),
        ],
    )


def test_conversation_with_many_tied_turns_returns_one_row(spark):
    rows = [(conv_id, None, "user", str(i)) for conv_id in (1, 2) for i in range(3000)]
    [row] = render_maximal_conversations(
        make_documents(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
    ).collect()
    assert (row.conv_id, row.n_turns, row.n_copies, row.text.count(";")) == (
        1,
        3000,
        2,
        3000,
    )


@pytest.mark.parametrize("length", [512, 513, 20_000])
def test_sparse_turn_numbers_return_one_row_at_any_length(spark, length):
    roles = ["user", "assistant"]
    rows = [
        (n_dropped, 1000 * i, roles[i % 2], str(i))
        for n_dropped in (0, 1)
        for i in range(length - n_dropped)
    ]
    [row] = render_maximal_conversations(
        make_documents(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE
    ).collect()
    assert row.text == "".join(f"{role}:{text};" for *_, role, text in rows[:length])
    assert [row.text[a:b] for a, b in row.assistant_spans] == [
        f"{i};" for i in range(1, length, 2)
    ]


def test_split_keeps_each_response_with_its_prompt(spark):
    roles = "system user assistant user user assistant tool assistant user assistant user".split()
    rows = [(1, 1000 * i, role, "") for i, role in enumerate(roles)] + [
        (2, 0, "assistant", "")
    ]
    parts_df = split_between_exchanges(
        deduplicate_snapshots(make_documents(spark, rows, TURNS_SCHEMA)), 2
    )
    assert_rows(
        render_conversations(parts_df, ChatTemplate("", "", " ")).select(
            "conv_id", "part", "text"
        ),
        [
            (1, 0, "system user assistant user user assistant tool assistant "),
            (1, 1, "user assistant user "),
            (2, 0, "assistant "),
        ],
    )


def test_assistant_spans_cover_responses_despite_special_token_injection(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\n", "yes 🙂", "more", "no"]
    rows = [(1, i, ["user", "assistant"][i % 2], text) for i, text in enumerate(texts)]
    [row] = render_maximal_conversations(
        make_documents(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert [row.text[a:b] for a, b in row.assistant_spans] == [
        "yes 🙂<|im_end|>",
        "no<|im_end|>",
    ]
    assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == 4


def test_empty_input_returns_no_rows(spark):
    assert render_maximal_conversations(
        make_documents(spark, [], TURNS_SCHEMA)
    ).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, sample):
    rows = [tuple(row.values()) for row in sample("conversations")]
    assert collect_without_spans(maximal_conversations(spark, corpus_dir)) == sorted(
        brute_force_deduplicate(rows)
    )
