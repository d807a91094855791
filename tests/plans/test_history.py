from cartwake.plans.audience.history import as_of, update_history
from tests.support.rows import at, event, make_events_df, values


def test_update_history_writes_only_changed_users_and_is_idempotent(spark, warehouse):
    first = make_events_df(spark, [event("a", time=at(5)), event("b", user_id="other")])
    late = make_events_df(spark, [event("c", time=at(1), device="tv")])
    update_history(first, first, warehouse, "first")
    update_history(first.union(late), late, warehouse, "late")
    table = update_history(first.union(late), late, warehouse, "late again")

    written = table.versions.read(spark).select("batch", "user_id").distinct()
    assert values(written) == [("first", "other"), ("first", "u1"), ("late", "u1")]
    history = table.read(spark).filter("user_id = 'u1'")
    devices = [values(as_of(history, at(minute)), "device") for minute in (0, 1, 5)]
    assert devices == [[], ["tv"], ["desktop"]]
