import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length

from balancete.llm.chat import Budget, format_windows, extract_loss_text, parse_turns
from balancete.llm.jobs import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_spans import assert_no_python_udfs
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples

# All conversations in this file are synthetic test data.

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows):
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    for conv_id, group in groupby(normalized_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256_hex(loss_text)


def reference_windows(turns, budget, piece_turns):
    """Return each window's first new turn index, repeated turns and new turns, counting one token per character."""

    def count_tokens(selected_turns):
        return sum(len(text) for _, text in selected_turns)

    system_turns = turns[:1] if turns[0][0] == "system" else []
    windows = []
    for index, turn in enumerate(turns):
        if (
            index % piece_turns == 0
            or index > len(system_turns)
            and count_tokens([*window_turns, turn]) > budget.tokens
        ):
            history = turns[
                max(len(system_turns), index - budget.history_turns) : index
            ]
            while history and count_tokens(history) > min(
                budget.history_tokens,
                budget.tokens - count_tokens([*system_turns, turn]),
            ):
                history = history[1:]
            window_turns = [*system_turns, *history] if index else []
            windows.append((index, list(window_turns), []))
        window_turns.append(turn)
        windows[-1][2].append(turn)
    return windows


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", r"\### x: </turn> ok")]
    (window,) = format_windows(make_df(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        window.formatted
        == "### user: Hi</turn>\n### assistant: "
        + r"\\#\## x: <\/turn> ok"
        + "</turn>\n"
    )
    assert [window.formatted[start:end] for start, end in window.loss_spans] == [
        r"\\#\## x: <\/turn> ok"
    ]


def test_formatted_conversations_round_trip(spark, sample_dir):
    rng = random.Random(1)
    fragments = [
        *"\\#</:\n\r é😀",
        "###",
        "### user: ",
        "</turn>",
        "</turn>\n",
        "turn>",
        "\\\\",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    for text in [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *(generate_adversarial_text() for _ in range(400)),
    ]:
        role = rng.choice(
            [
                "assistant",
                "assistant",
                "user",
                "system",
                None,
                generate_adversarial_text(),
            ]
        )
        rows += [
            (rng.choice([-1, -2, -3, None]), rng.choice([None, *range(40)]), role, text)
        ] * rng.randint(1, 2)
    result = conversation_digests(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert_no_python_udfs(result)
    assert_same_rows(
        result.drop("formatted_chars", "n_windows"), list(reference_digests(rows))
    )


@pytest.mark.parametrize(
    "budget, piece_turns",
    [(Budget(60, 2, 25), 1024), (Budget(60, 3, 40), 7), (Budget(30, 0, 0), 1)],
)
def test_windows_match_sequential_reference(spread_spark, budget, piece_turns):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, n_turns in enumerate([1, 1, 2, 2, 7, 7, 8, 14, 15, 300, 301]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], [4, 4, 1], k=n_turns
        )
        turns = [
            (role, str(n)[-1] * rng.choice([0, 3, 9, 14, 22, 70]))
            for n, role in enumerate(roles[:n_turns])
        ]
        rows += [(conv_id, 3 * index, *turn) for index, turn in enumerate(turns)]
        for first_turn, repeated_turns, new_turns in reference_windows(
            turns, budget, piece_turns
        ):
            n_tokens = sum(len(text) for _, text in repeated_turns + new_turns)
            loss_texts = [text for role, text in new_turns if role == "assistant"]
            expected.append(
                (
                    conv_id,
                    first_turn,
                    len(repeated_turns),
                    n_tokens,
                    repeated_turns + new_turns,
                    "".join(loss_texts),
                )
            )
    rng.shuffle(rows)
    windows = format_windows(
        make_df(spread_spark, rows, TURNS_SCHEMA), budget, length("text"), piece_turns
    )
    parsed_cols = parse_turns(col("formatted")), extract_loss_text(
        col("formatted"), col("loss_spans")
    )
    assert (
        sorted(
            collect_tuples(
                windows.select(
                    "conv_id", "first_turn", "n_repeated", "n_tokens", *parsed_cols
                )
            )
        )
        == expected
    )


def test_oversized_conversations_are_hashed_incrementally(spark):
    turn_counts = {1: 2100, None: 300, 2: 200, 3: 2}
    rows = [
        (key, n, ("user", "assistant", None)[n % 3], f"é😀 ### {n}")
        for key in turn_counts
        for n in range(turn_counts[key])
    ]
    turns = make_df(spark, rows[::-1], TURNS_SCHEMA)
    result = conversation_digests(turns, row_bytes=1000)
    with pytest.raises(AssertionError):
        assert_no_python_udfs(result)
    actual = collect_tuples(result)
    assert {row[:5] for row in actual} == set(reference_digests(rows))
    assert_same_rows(conversation_digests(turns), actual)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(make_df(spark, [], TURNS_SCHEMA)).count() == 0
