import pytest

from cartwake.equivalents import get_equivalent_sql
from cartwake.llm import queries
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.embedding_top_scores]
)
def test_query_matches_equivalent_sql(spark, sample_capture, query):
    expected = run_sql(sample_capture, get_equivalent_sql(query))
    assert expected.num_rows
    assert_same_rows(query(spark, sample_capture).toArrow(), expected)
