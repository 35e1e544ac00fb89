"""All conversations in these tests are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinetally.llm import chat_windows
from cinetally.llm.chat_template import CONTROL_STRINGS, escape, unescape
from cinetally.llm.chat_windows import format_windows, parse_windows
from cinetally.llm.queries import conversation_digests
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df

FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "\\\\",
    "/s>",
    "s>",
    "INST]",
    "$1",
    "\n",
    "é😀",
    " ",
]


def turns(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }


def reference_digests(rows):
    for conv_id, conv_turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def assert_round_trip(df, rows):
    assert_rows(
        conversation_digests(df).drop("formatted_chars", "n_windows"),
        reference_digests(rows),
    )


def test_format_windows_matches_hand_computed_example(spark):
    # Each turn has four tokens: two characters and two control tokens.
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, role, f"{role[0]}{turn}") for turn, role in enumerate(roles)]
    first = "[SYS]s0[/SYS][INST]u1[/INST]<s>a2</s>[INST]u3[/INST]<s>a4</s>"
    second = "[SYS]s0[/SYS]<s>a4</s>[INST]u5[/INST]<s>a6</s>"
    expected = [
        (1, 0, first, 0, 20, [(31, 33), (55, 57)], False),
        (1, 5, second, 2, 16, [(40, 42)], False),
    ]
    assert_rows(
        format_windows(turns(spark, rows), budget=20, history=4, count_tokens=F.length),
        expected,
    )


def test_escape_leaves_no_control_strings_and_round_trips(spark, prose):
    texts = [("".join(prose.choices(FRAGMENTS, k=8)),) for _ in range(3_000)]
    text = F.col("text")
    round_trip_df = spark.createDataFrame(texts, ["text"]).select(
        text, escape(text), unescape(escape(text))
    )
    for original, escaped, unescaped in round_trip_df.collect():
        assert unescaped == original
        assert not any(control_string in escaped for control_string in CONTROL_STRINGS)


@pytest.mark.parametrize("history", [0, 30, 500])
def test_windows_respect_token_budget_and_retain_system_turn_and_max_history(
    spark, prose, history
):
    rows = []
    for conv_id in range(80):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * prose.randint(
            0, 15
        )
        rows += [
            (conv_id, turn, role, "x" * prose.choice([0, 3, 8, 20, 45, 130]))
            for turn, role in enumerate(roles)
        ]
    conversations = group_sorted_turns(rows)
    reconstructed = defaultdict(list)
    for window in (
        parse_windows(format_windows(turns(spark, rows), 100, history, F.length))
        .orderBy("first_turn")
        .collect()
    ):
        conv_turns = conversations[window.conv_id]
        token_counts = [len(text) + 2 for _, text in conv_turns]
        has_system = conv_turns[0][0] == "system"
        n_system = int(has_system and window.first_turn > 0)
        start = window.first_turn - window.n_repeated + n_system
        end = window.first_turn + len(window.turns)
        assert window.n_tokens == sum(token_counts[:n_system]) + sum(
            token_counts[start:end]
        )
        assert window.text.startswith("[SYS]") == has_system
        assert (
            window.n_tokens <= 100
            or end - max(start, has_system) <= 1
            or token_counts[0] * has_system >= 100
        )
        assert sum(token_counts[start : window.first_turn]) <= history
        assert len(window.turns) == len(conv_turns) or sum(token_counts) > 100
        if start > has_system and window.n_tokens + token_counts[start - 1] <= 100:
            assert sum(token_counts[start - 1 : window.first_turn]) > min(
                history, (100 - sum(token_counts[:n_system])) // 2
            )
        assert window.loss_texts == [
            text for role, text in window.turns if role == "assistant"
        ]
        reconstructed[window.conv_id] += map(tuple, window.turns)
    assert reconstructed == conversations


@pytest.mark.parametrize("turns_per_task", [100_000, 50])
def test_handles_edge_case_rows_and_skewed_conversation(
    spark, prose, as_if_large, monkeypatch, turns_per_task
):
    roles = ["system", "user", "assistant", "assistant", None, "", "tool", "[TEXT]</s>"]
    rows = [(5, 0, "system", "stay")] + [
        (5, turn, roles[1 + turn % 2], prose.text(30)) for turn in range(1, 400)
    ]
    for _ in range(800):
        conv_id, turn = prose.choice([None, *range(10, 60)]), prose.choice(
            [None, -3, 0, 1, 2, 10**15]
        )
        rows.append(
            (conv_id, turn, prose.choice(roles), "".join(prose.choices(FRAGMENTS, k=4)))
        )
    rows += [
        (7, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + rows[-50:]
    expected = format_windows(turns(spark, rows)).collect()
    monkeypatch.setattr(chat_windows, "TURNS_PER_TASK", turns_per_task)
    assert_rows(format_windows(turns(spark, rows[::-1])), expected)
    assert_round_trip(turns(spark, rows), rows)


def test_generated_conversations_use_one_shuffle_and_no_python_udfs(
    spark, small_data, assert_native
):
    df = spark.read.parquet(f"{small_data}/conversations.parquet")
    assert_round_trip(df, df.collect())
    assert_native(conversation_digests(df))
    assert (
        conversation_digests(df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(turns(spark, [])).isEmpty()
