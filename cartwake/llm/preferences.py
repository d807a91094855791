"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, with a loss mask marking the characters the assistant wrote.
Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.ordered import scan_groups, running_sum
from cartwake.operators.skew import stored_lookup
from cartwake.scratch import materialize_as_parquet

UNKNOWN_ROLE = "unknown"

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_MASK_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `opening`, role, `separator`, text, `closing`, `gap`.

    The loss mask covers the text and `closing` of turns whose role is `trained_role`.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(*self._parts(turn), F.lit(self.gap))
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the character spans of `render(turns)` to train on (0-based, end-exclusive)."""

        def accumulate_turn(acc: Column, turn: Column) -> Column:
            header, body = self._parts(turn)
            start = acc["length"] + F.length(header)
            end = start + F.length(body)
            span = F.struct(start.alias("start"), end.alias("end"))
            is_trained_role = turn["role"] == self.trained_role
            spans = F.when(is_trained_role, F.array_append(acc["spans"], span))
            return make_state(end + len(self.gap), spans.otherwise(acc["spans"]))

        def make_state(length: Column, spans: Column) -> Column:
            return F.struct(length.alias("length"), spans.alias("spans"))

        return F.aggregate(
            turns, make_state(F.lit(0), F.array().cast(_MASK_SCHEMA)), accumulate_turn
        )["spans"]

    def _parts(self, turn: Column) -> tuple[Column, Column]:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))
        return header, F.concat(turn["text"], F.lit(self.closing))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the `chosen` and `rejected` arrays of (`role`, `text`) turns as training text.

    Replaces both columns with their completion text, and adds `prompt`, `prompt_turns` (its turn
    count), `chosen_mask`, `rejected_mask` and `trainable` (true if both masks are non-empty).
    Concatenating the prompt and a completion gives the full conversation. Masks are computed from
    the turn structure, so template markers inside a text cannot shift them.

    A null conversation is treated as having no turns, a null text as empty and a null role as
    `unknown`. Identical conversations have empty completions, and those that differ at the first
    turn have an empty prompt. The transform is row-wise: duplicates are kept, empty input gives
    empty output, and there is no shuffle. Text is never truncated. Existing columns with the
    output names are overwritten.
    """
    sides = ("chosen", "rejected")
    filled = pairs.withColumns({side: _fill_null_turns(F.col(side)) for side in sides})
    turn_matches = F.zip_with(
        *sides, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )

    prompt_turns = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in sides
    }
    rendered = filled.withColumn("prompt_turns", prefix_length).withColumns(
        {
            "prompt": template.render(F.slice("chosen", 1, prompt_turns)),
            **{side: template.render(turns) for side, turns in completions.items()},
            **{
                f"{side}_mask": template.mask(turns)
                for side, turns in completions.items()
            },
        }
    )
    trainable = F.least(*(F.size(f"{side}_mask") for side in sides)) > 0
    return rendered.withColumn("trainable", trainable)


def group_conversations(turns: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `turns`) rows.

    Conversations longer than `max_turns` are split into parts numbered from 0, which bounds row
    and task size without dropping turns. Turns are sorted by `turn` (nulls first), then by role
    and text. Duplicates are kept, and rows with a null id form a single conversation.
    """
    sort_cols = ["turn", "role", "text"]
    keyed = turns.select(F.struct("conv_id").alias("key"), *sort_cols)
    oversized_keys = materialize_as_parquet(
        keyed.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    parts = keyed.withColumn("part", F.lit(0).cast("long"))
    if not oversized_keys.isEmpty():
        with_counts = stored_lookup(parts, oversized_keys, ["key"], "left")
        parts = with_counts.filter(F.isnull("count")).drop("count")
        oversized = with_counts.filter(F.isnotnull("count")).select(*keyed.columns)
        with_row_ids = materialize_as_parquet(
            oversized.withColumn("row", F.monotonically_increasing_id())
        )
        numbered = scan_groups(
            with_row_ids, ["key"], [*sort_cols, "row"], place=running_sum(F.lit(1))
        )
        part = F.floor(F.col("place") / max_turns).alias("part")
        parts = parts.union(numbered.select("key", *sort_cols, part))
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    grouped = parts.groupBy("key", "part").agg(
        F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("turns")
    )
    return grouped.select("key.conv_id", "part", "turns")


def _fill_null_turns(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        return F.struct(
            F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE)).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
        )

    return F.coalesce(F.transform(turns, fill_nulls), F.array().cast(_TURNS_SCHEMA))
