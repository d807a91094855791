from cartwake.functions.clock import MINUTE
from cartwake.operators.intervals import sessionize_intervals
from cartwake.schemas import TIMESTAMP, TEXT
from tests.support.rows import at, make_df, values


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    expected = [
        ("a", at(0), at(10), 1),
        ("a", at(1), at(2), 1),
        ("a", at(11), at(12), 1),
        ("a", at(13, microseconds=1), at(14), 2),
        ("b", at(14), at(14), 1),
    ]
    columns = {"key": TEXT, "start": TIMESTAMP, "end": TIMESTAMP}
    intervals = make_df(spark, [row[:3] for row in reversed(expected)], columns)
    assert (
        values(sessionize_intervals(intervals, "key", "start", "end", MINUTE))
        == expected
    )
