"""Check that document text, which dominates corpus size, is not shuffled more than necessary."""

from functools import partial

import pytest

from cartwake.llm.dedup.groups import drop_near_duplicates
from cartwake.llm.mixing import MixConfig, mix_sources
from cartwake.session import overriding
from tests.llm.rows import make_documents
from tests.support.plans import LARGE_SCALE_CONF, get_physical_plan


@pytest.mark.parametrize(
    "choose", [drop_near_duplicates, partial(mix_sources, recipe=MixConfig([1]))]
)
def test_text_join_reuses_deduplication_shuffle(spark, choose):
    with overriding(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(
            choose(make_documents(spark, [(1, "one text"), (2, "another text")]))
        )
    # Expect one shuffle for the texts and one for the selected keys.
    assert plan.count("Arguments: hashpartitioning") == 2
