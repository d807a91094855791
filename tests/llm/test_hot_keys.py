"""Skew tests on synthetic data: a hot key with a third of the rows must be spread across tasks."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cartwake.llm.dedup.groups import group_near_duplicates
from cartwake.llm.mixing import MixConfig, plan_mix
from cartwake.llm.preferences import group_conversations
from cartwake.llm.urls import filter_urls
from cartwake.llm.warc import records as warc
from cartwake.llm.warc.captures import assemble_captures, with_originals
from cartwake.scratch import materialize_as_parquet
from tests.llm.rows import with_clashing_columns
from tests.support.plans import even_shuffles

ROWS, HOT = 3000, 1000
FETCHED_AT = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def numbers(spark):
    """Yield a DataFrame of `id` and `hot`, and assert that no shuffle in the test is skewed."""
    with even_shuffles(spark):
        yield spark.range(ROWS, numPartitions=2).withColumn("hot", F.col("id") % 3 == 0)


def test_plan_mix_avoids_skew_on_hot_source(numbers):
    source_expr = "if(hot, NULL, string(id % 50)) AS source"
    docs = numbers.selectExpr("id AS doc_id", "'two words' AS text", source_expr)
    plan = plan_mix(docs, MixConfig([1])).collect()
    assert sorted(position for row in plan for position in row.positions) == list(
        range(0, 2 * ROWS, 2)
    )


def test_group_near_duplicates_avoids_skew_on_large_clusters(numbers):
    passage = " ".join(f"w{i}" for i in range(60))
    text_expr = f"CASE id % 3 WHEN 0 THEN 'same' WHEN 1 THEN '{passage} ' || id ELSE string(id) END"
    groups = group_near_duplicates(
        numbers.selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    actual = {row.doc_id: row.component_id for row in groups.collect()}
    assert actual == {
        doc_id: doc_id if doc_id % 3 == 2 else doc_id % 3 for doc_id in range(ROWS)
    }


@pytest.mark.parametrize(
    ("segment", "template"), [("id", "/tag/{n}"), ("name", "/tag/*")]
)
def test_filter_urls_avoids_skew_on_hot_host(numbers, segment, template):
    names_df = numbers.withColumn(
        "name", F.expr("translate(string(id), '0123456789', 'ghijklmnop')")
    )
    url_expr = f"if(hot, 'http://big.test/tag/' || {segment}, 'http://' || name || '.test/a/b') AS url"
    classified = filter_urls(
        with_clashing_columns(names_df.selectExpr(url_expr, "hot AS bad"))
    ).collect()
    verdict_counts = Counter((row.template, row.verdict) for row in classified)
    assert verdict_counts == {(template, "block"): HOT, ("/*/*", "allow"): ROWS - HOT}


def test_group_conversations_avoids_skew_on_hot_conversation(spark):
    turns = spark.range(10 * ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    # The hot key's partial totals do go to one task: about 500, regardless of conversation length.
    with even_shuffles(spark, slack=600):
        chunks = sorted(group_conversations(turns, max_turns=10).collect())
    turn_ids = [int(turn.text) for row in chunks for turn in row.turns]
    assert turn_ids == sorted(range(10 * ROWS), key=lambda turn_id: turn_id % 3 != 0)


def test_revisit_creation_and_resolution_avoid_skew_on_hot_payload(numbers):
    pages = numbers.selectExpr(
        "id AS page_id", "'x:' || id AS url", "if(hot, '', hex(id)) AS html"
    )
    captures = materialize_as_parquet(
        assemble_captures(warc.build_page_records(pages, FETCHED_AT))
    )
    originals = (
        with_originals(captures).select("original.response.target_uri").collect()
    )
    assert Counter(uri for (uri,) in originals) == {
        f"x:{ROWS - 3}": HOT - 1,
        None: ROWS - HOT + 1,
    }


@pytest.mark.parametrize("tied_to", ["0", "missing"])
def test_assemble_captures_avoids_skew_on_hot_capture(numbers, tied_to):
    is_metadata = F.col("hot") & (F.col("id") > 0)
    record = warc.build_record(
        record_type=F.when(is_metadata, warc.METADATA).otherwise(warc.RESPONSE),
        record_id=F.col("id"),
        concurrent_to=F.when(is_metadata, F.lit([tied_to])),
    )
    captures = assemble_captures(
        numbers.select(F.inline(F.array(record))), max_records=10
    )
    hot_capture_rows = [row for row in captures.collect() if row.metadata]
    assert len({row.capture_id for row in hot_capture_rows}) == 1
    assert sum(len(row.metadata) for row in hot_capture_rows) == HOT - 1
