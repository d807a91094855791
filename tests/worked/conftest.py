"""Test queries against hand-computed results for ties, nulls, empty strings and boundary values."""

import pytest

from cartwake.catalog import QUERIES
from tests.support.captures import write_capture
from tests.support.rows import as_stored, values


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a catalog query on the given stored events or other tables."""

    def run_query(name, *events, **tables):
        capture_dir = write_capture(
            tmp_path, {"stored_events": map(as_stored, events), **tables}
        )
        return values(QUERIES[name](spark, capture_dir))

    return run_query
