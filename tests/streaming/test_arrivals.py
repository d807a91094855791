from cartwake.schemas import MESSAGE_METADATA, TEXT
from cartwake.scratch import materialize
from cartwake.streaming.arrivals import first_arrivals, count_deliveries
from tests.support.plans import count_shuffled_rows
from tests.support.rows import START, make_df, values


def get_first_arrivals(spark, event_ids, known=()):
    """Return the first arrivals from a two-partition batch of messages at consecutive offsets."""
    messages = [
        (0, offset, START, event_id) for offset, event_id in enumerate(event_ids)
    ]
    events_df = make_df(
        spark, reversed(messages), {**MESSAGE_METADATA, "event_id": TEXT}
    ).repartition(2)
    known_ids_df = make_df(
        spark, [(event_id,) for event_id in known], {"event_id": TEXT}
    )
    return first_arrivals(materialize(count_deliveries(events_df, known_ids_df)))


def test_unique_ids_shuffle_one_row_each(spark):
    assert count_shuffled_rows(get_first_arrivals(spark, map(str, range(100)))) == 100


def test_hot_key_shuffles_one_row_per_task_plus_its_count(spark):
    assert count_shuffled_rows(get_first_arrivals(spark, ["hot"] * 100)) == 3


def test_keeps_first_message_for_null_empty_and_duplicate_ids_and_drops_known_ids(
    spark,
):
    event_ids = ["once", "twice", None, "", "known", "twice", None, "old", "old"]
    first_df = get_first_arrivals(spark, event_ids, known=["known", "old", "absent"])
    assert dict(values(first_df, "msg_offset", "event_id")) == {
        0: "once",
        1: "twice",
        2: None,
        3: "",
    }
    assert values(get_first_arrivals(spark, [], known=["absent"])) == []
