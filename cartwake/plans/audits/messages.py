"""Message audits: schema drift, dead letters, duplicates, offset gaps and partition skew."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.clock import utc_date
from cartwake.functions.payloads import payload_layout
from cartwake.operators import codec
from cartwake.operators.cleaning import CHECKED_FIELDS, DEFAULT_RULES, Rules
from cartwake.operators.ordered import running_max, scan_groups
from cartwake.schemas import EVENT, EVENT_DETAILS, RAW_PAYLOAD
from cartwake.scratch import materialize

_WORD_BITS = 64
# Maps a value's first character (`opening`) to its JSON type; anything else is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def payload_profile(raw_messages: DataFrame) -> DataFrame:
    """Count the JSON types seen in each top-level field to detect producer schema drift.

    Schema fields missing from an object are reported as `absent`. There are few distinct payload
    layouts, so messages are counted per layout before the layouts are exploded into fields.
    """
    layout = payload_layout(F.col("msg_value").cast("string")).alias("layout")
    layout_counts = raw_messages.groupBy(layout).agg(
        F.count("*").alias("messages"), *_first_last_seen_aggs("broker_ts", "broker_ts")
    )
    field_names = F.col("layout.field")
    deduplicated_fields = F.filter(
        "layout",
        lambda entry, i: ~F.array_contains(
            F.slice(field_names, i + 2, F.size(field_names)), entry["field"]
        ),
    )
    present_fields = F.transform(
        deduplicated_fields,
        lambda entry: _field_type_struct(
            entry["field"], _infer_json_type(entry["opening"])
        ),
    )
    absent_fields = F.transform(
        F.array_except(F.lit(list(RAW_PAYLOAD)), field_names),
        lambda name: _field_type_struct(name, F.lit("absent")),
    )
    fields = layout_counts.select(
        "*", F.inline(F.concat(present_fields, absent_fields))
    )
    is_known = F.col("field").isin(*RAW_PAYLOAD).alias("known")
    return fields.groupBy("field", "json_type", is_known).agg(
        F.sum("messages").alias("messages"),
        *_first_last_seen_aggs("first_seen", "last_seen"),
    )


def dead_letter_causes(letters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count dead letters and distinct payloads by day and exact set of rule violations."""
    payloads = codec.decode_raw(codec.unwrap_dead_letters(letters), CHECKED_FIELDS)
    by_violations = payloads.groupBy(
        utc_date("broker_ts").alias("day"), rules.violations().alias("violations")
    )
    return by_violations.agg(
        F.count("*").alias("letters"), F.count_distinct("raw_json").alias("payloads")
    )


def repeated_events(cleaned_messages: DataFrame) -> DataFrame:
    """List event ids with duplicate deliveries. `versions` > 1 indicates conflicting content."""
    versions = (
        codec.decode_cleaned(cleaned_messages, EVENT_DETAILS)
        .groupBy(*EVENT)
        .agg(
            F.count("*").alias("deliveries"),
            *_first_last_seen_aggs("broker_ts", "broker_ts"),
        )
    )
    delivery_counts = versions.groupBy("event_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        *_first_last_seen_aggs("first_seen", "last_seen"),
    )
    return delivery_counts.filter(F.col("deliveries") > 1)


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """List the missing offset ranges within each partition of the given topics.

    The jobs silently skip lost messages; this audit quantifies the data loss.
    """
    keys = ["topic", "msg_partition"]
    run_boundaries = materialize(_find_run_boundaries(_union_topics(topics), keys))
    with_previous_offset = scan_groups(
        run_boundaries, keys, ["offset"], reached=running_max(F.col("offset"))
    )
    gaps = with_previous_offset.filter("starts_run").select(
        *keys,
        (F.col("reached") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("reached") - 1).alias("missing"),
    )
    return gaps.filter(F.col("missing") > 0)


def compute_partition_skew(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Measure partition skew for each topic and find the hottest key in each partition.

    `relative_load` is a partition's message count divided by the topic mean. Null keys count as
    a single key, and ties resolve to the lowest key.
    """
    key_counts = (
        _union_topics(topics).groupBy("topic", "msg_partition", "msg_key").count()
    )
    partition_stats = key_counts.groupBy("topic", "msg_partition").agg(
        F.sum("count").alias("messages"),
        F.count("*").alias("keys"),
        F.max("count").alias("busiest"),
        F.min_by("msg_key", F.struct(-F.col("count"), "msg_key")).alias("busiest_key"),
    )
    avg_messages = F.avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        "topic",
        "msg_partition",
        "messages",
        (F.col("messages") / avg_messages).alias("relative_load"),
        "keys",
        F.col("busiest_key").cast("string"),
        (F.col("busiest") / F.col("messages")).alias("busiest_key_share"),
    )


def _union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    topic_dfs = (
        messages.withColumn("topic", F.lit(topic)) for topic, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def _find_run_boundaries(offsets: DataFrame, keys: list[str]) -> DataFrame:
    """Pack offsets into 64-bit bitmaps before the shuffle; return each bitmap's run boundaries."""
    with_bit_index = offsets.withColumn(
        "bit", F.pmod("msg_offset", F.lit(_WORD_BITS)).cast("int")
    )
    bitmaps = with_bit_index.groupBy(
        *keys, (F.col("msg_offset") - F.col("bit")).alias("base")
    ).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("word"))

    def is_boundary(shifted_word: Column) -> Column:
        return (
            F.bit_get(F.col("word").bitwiseAND(F.bitwise_not(shifted_word)), "bit") == 1
        )

    is_start = is_boundary(F.shiftleft("word", 1))
    is_end = is_boundary(F.shiftrightunsigned("word", 1))
    return (
        bitmaps.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(is_start | is_end)
        .select(
            *keys,
            (F.col("base") + F.col("bit")).alias("offset"),
            is_start.alias("starts_run"),
        )
    )


def _infer_json_type(first_char: Column) -> Column:
    type_expr = F.when(first_char.isNull(), "null")
    for character, json_type in _JSON_TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(first_char == character, json_type)
    return type_expr.otherwise("number")


def _field_type_struct(field: Column, json_type: Column) -> Column:
    return F.struct(field.alias("field"), json_type.alias("json_type"))


def _first_last_seen_aggs(first_column: str, last_column: str) -> list[Column]:
    return [
        F.min(first_column).alias("first_seen"),
        F.max(last_column).alias("last_seen"),
    ]
