"""Tests for preference pair formatting. All chat turns in this file are synthetic."""

from collections import defaultdict
from os.path import commonprefix

import pytest

from leadledger.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, get_executed_plan, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows, part_turns):
    conversations = defaultdict(list)
    normalized_rows = {
        (conv_id, turn, role or "unknown", text or "")
        for conv_id, turn, role, text in rows
    }
    for conv_id, turn, *message in sorted(
        normalized_rows, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        conversations[conv_id].append((max(turn or 0, 0) // part_turns, *message))
    return conversations


def render_chatml(messages):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in messages
    )


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_replies(
    spark,
):
    common_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *common_turns,
        (1, 3, "assistant", "😀4"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    rejected = [*common_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Sure?")]
    template = ChatTemplate(opening="[", heading_end="]", closing="$", gap=" ")
    pairs_df = format_preferences(
        create_df(spark, TURNS_SCHEMA, chosen),
        create_df(spark, TURNS_SCHEMA, rejected),
        template,
    )
    assert collect_dicts(pairs_df) == [
        {
            "conv_id": 1,
            "part": 0,
            "prompt_turns": 3,
            "prompt": "[user]Hi 😀$ [assistant]Hello$ [user]2+2?$ ",
            "chosen": "[assistant]😀4$ [user]Sure?$ [assistant]Yes$ ",
            "rejected": "[assistant]5$ [user]Sure?$ ",
            "chosen_mask": [{"start": 11, "end": 14}, {"start": 39, "end": 43}],
            "rejected_mask": [{"start": 11, "end": 13}],
            "usable": True,
        }
    ]


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_edge_case_conversations_match_reference_implementation(spark, rng, part_turns):
    def random_message():
        return rng.choice(["user", "assistant", "assistant", None]), rng.choice(
            ["a", "é😀", "<|im_end|>", "", None]
        )

    conv_ids = [None, *range(80)]
    chosen = [
        (conv_id, rng.choice([None, *range(-1, 9)]), *random_message())
        for conv_id in conv_ids
        for _ in range(rng.randrange(8))
    ]
    chosen += [(99, 0, "assistant", "long " * 100_000), *chosen[:20]]
    rejected = [
        row if rng.random() < 0.85 else (*row[:2], *random_message())
        for row in chosen
        if rng.random() < 0.9
    ]
    rejected.append((100, 0, "user", "alone"))
    input_dfs = (
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows))
        for rows in (chosen, rejected)
    )
    parts_by_conv = defaultdict(list)
    for row in collect_dicts(
        format_preferences(*input_dfs, part_turns=part_turns).orderBy("part")
    ):
        parts_by_conv[row["conv_id"]].append(row)

    conversations_by_side = {
        "chosen": group_conversations(chosen, part_turns),
        "rejected": group_conversations(rejected, part_turns),
    }
    assert (
        parts_by_conv.keys()
        == conversations_by_side["chosen"].keys()
        | conversations_by_side["rejected"].keys()
    )
    for conv_id, rows in parts_by_conv.items():
        prompt = commonprefix(
            [conversations[conv_id] for conversations in conversations_by_side.values()]
        )
        assert "".join(row["prompt"] for row in rows) == render_chatml(prompt)
        assert sum(row["prompt_turns"] for row in rows) == len(prompt)
        for side, conversations in conversations_by_side.items():
            completion = conversations[conv_id][len(prompt) :]
            loss_texts = [
                row[side][span["start"] : span["end"]]
                for row in rows
                for span in row[f"{side}_mask"]
            ]
            assert "".join(row[side] for row in rows) == render_chatml(completion)
            assert loss_texts == [
                f"{text}<|im_end|>"
                for _, role, text in completion
                if role == "assistant"
            ]


def test_identical_conversations_are_prompt_only_and_plan_has_no_python_udfs(
    spark, sample_dir
):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    pairs_df = format_preferences(turns_df, turns_df)
    assert {
        (row["chosen"], row["rejected"], row["usable"])
        for row in collect_dicts(pairs_df)
    } == {("", "", False)}
    assert not any(
        operator in get_executed_plan(pairs_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert collect_dicts(format_preferences(turns_df.limit(0), turns_df.limit(0))) == []
