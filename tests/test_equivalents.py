"""Compare catalog queries with their equivalent SQL on sample, edge-case and empty input."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwake.catalog import QUERIES
from cartwake.equivalents import get_equivalent_sql
from cartwake.operators.skew import MIN_HOT_ROWS_SETTING
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_physical_plan, watching_plans

CAPTURE_FIXTURES = ("sample_capture", "odd_capture", "empty_capture")
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")
TRACKED_QUERY_KEY = "spark.cartwake.tests.query"


@pytest.fixture(scope="module")
def unscalable_steps():
    """Collect the unscalable operators in plans run by tracked sessions, keyed by query name."""
    operators_by_query = defaultdict(set)

    def record_operators(df):
        if name := df.sparkSession.conf.get(TRACKED_QUERY_KEY, None):
            plan = get_physical_plan(df)
            operators_by_query[name].update(
                op for op in UNSCALABLE_OPERATORS if op in plan
            )

    with watching_plans(record_operators):
        yield operators_by_query


@pytest.fixture(scope="module")
def outcomes(request, spark, unscalable_steps):
    """Map each selected test case to a future of its result DataFrame and Arrow table.

    Cases run concurrently because planning dominates the runtime of small queries. Each uses its
    own session, with Spark's defaults rather than the recommended settings.
    """

    def run_query(name, capture, capture_dir):
        session = spark.newSession()
        if capture == "odd_capture":
            session.conf.set(MIN_HOT_ROWS_SETTING, "0")
            session.conf.set(TRACKED_QUERY_KEY, name)
        result_df = QUERIES[name](session, capture_dir)
        return result_df, result_df.toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = dict.fromkeys(
        (item.callspec.params["name"], _get_capture_name(item)) for item in selected
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def _get_capture_name(item):
    return item.callspec.params.get("capture", "odd_capture")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("capture", CAPTURE_FIXTURES)
def test_query_matches_equivalent_sql(request, outcomes, name, capture):
    _, result_table = outcomes[name, capture].result()
    assert_same_rows(
        result_table,
        run_sql(request.getfixturevalue(capture), get_equivalent_sql(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("capture", ["empty_capture"])
def test_query_without_sql_returns_no_rows_for_empty_input(outcomes, name, capture):
    _, result_table = outcomes[name, capture].result()
    assert result_table.num_rows == 0


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_joins_or_python_udfs(outcomes, unscalable_steps, name):
    result_df, _ = outcomes[name, "odd_capture"].result()
    plan = get_physical_plan(result_df)
    assert [op for op in UNSCALABLE_OPERATORS if op in plan] == []
    assert not unscalable_steps[name]
