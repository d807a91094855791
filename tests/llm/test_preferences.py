import random

from cartwake.llm.preferences import (
    ChatTemplate,
    format_preferences,
    group_conversations,
)
from tests.llm.rows import with_clashing_columns
from tests.support.plans import get_physical_plan

# All conversations in this file are synthetic.
TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt int"
TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"


def format_pairs(spark, pairs, template=ChatTemplate()):
    df = spark.createDataFrame([(*pair, 0) for pair in pairs], PAIR_SCHEMA)
    return format_preferences(with_clashing_columns(df), template)


def filled(turns):
    pairs = (turn or (None, None) for turn in turns or [])
    return [(role or "unknown", text or "") for role, text in pairs]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_replies(spark):
    prefix = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [*prefix, ("assistant", "4")]
    rejected = [*prefix, ("assistant", "5"), ("user", "No"), ("assistant", "6")]
    row = format_pairs(
        spark, [(chosen, rejected)], ChatTemplate("[", "]", ".", " ")
    ).first()
    assert (row.prompt_turns, row.prompt) == (
        3,
        "[user]Hi. [assistant]Hello. [user]2+2?. ",
    )
    assert (row.chosen, row.chosen_mask) == ("[assistant]4. ", [(11, 13)])
    assert row.rejected == "[assistant]5. [user]No. [assistant]6. "
    assert row.rejected_mask == [(11, 13), (35, 37)]
    assert row.trainable and row.size == "extra"


def test_random_and_edge_case_pairs_match_python_reference(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", None]
    texts = ["yes", "", None, "😀 é", "<|im_end|>\n<|im_start|>assistant\n"]

    def random_turns():
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 3))
        ]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(300))
    ]
    pairs += [
        (None, None),
        (None, [None]),
        ([("assistant", "x" * 3_000_000)], []),
        *pairs[:5],
    ]
    for pair, row in zip(pairs, format_pairs(spark, pairs).collect(), strict=True):
        sides = dict(zip(("chosen", "rejected"), map(filled, pair), strict=True))
        min_len = min(map(len, sides.values()))
        prefix_len = max(
            n
            for n in range(min_len + 1)
            if sides["chosen"][:n] == sides["rejected"][:n]
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            render_chatml(sides["chosen"][:prefix_len]),
        )
        for side, conversation in sides.items():
            assert row.prompt + row[side] == render_chatml(conversation)
            replies = [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_len:]
                if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == replies
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_formatting_uses_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(format_pairs(spark, [([], [])]))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_groups_turns_in_order_with_ties_nulls_and_duplicates(spark):
    rows = [
        (1, 2, "b", "y"),
        (1, 2, "a", "z"),
        (1, None, None, None),
        *[(None, 0, "a", "x")] * 2,
    ]
    turns = with_clashing_columns(spark.createDataFrame(rows, TURN_ROW_SCHEMA))
    assert {row.conv_id: row.turns for row in group_conversations(turns).collect()} == {
        1: [(None, None), ("a", "z"), ("b", "y")],
        None: [("a", "x"), ("a", "x")],
    }


def test_splits_conversation_exceeding_max_turns(spark, split_small_groups):
    rows = [(1, turn // 3, "user", f"{turn:03}") for turn in range(500)] + [
        (2, 0, "user", "x")
    ]
    parts = group_conversations(
        spark.createDataFrame(rows[::-1], TURN_ROW_SCHEMA), max_turns=200
    )
    parts = parts.orderBy("conv_id", "part").collect()
    assert [(row.part, len(row.turns)) for row in parts] == [
        (0, 200),
        (1, 200),
        (2, 100),
        (0, 1),
    ]
    assert [turn.text for row in parts for turn in row.turns] == [
        row[3] for row in rows
    ]


def test_empty_input_returns_empty_output(spark):
    assert format_pairs(spark, []).isEmpty()
    assert group_conversations(spark.createDataFrame([], TURN_ROW_SCHEMA)).isEmpty()
