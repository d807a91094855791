import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwake.functions.money import event_cents, total_cents
from tests.support.rows import values


@pytest.mark.parametrize(
    ("amount", "cents"),
    [
        (1.005, Decimal("1.01")),
        (-0.125, Decimal("-0.13")),
        (9_999_999_999.99, Decimal("9999999999.99")),
        (9_999_999_999.996, None),
        (math.nan, None),
        (None, None),
    ],
)
def test_event_cents_rounds_half_away_from_zero_or_returns_null(spark, amount, cents):
    assert values(spark.range(1), event_cents(F.lit(amount).cast("double"))) == [cents]


@pytest.mark.parametrize(
    ("total", "cents"),
    [
        (0.1 + 0.2, Decimal("0.30")),
        (5e12, 5 * 10**12),
        (-1e30, -(10**30)),
        (1e40, None),
    ],
)
def test_total_cents_does_not_clamp_large_totals(spark, total, cents):
    assert values(spark.range(1), total_cents(F.lit(total))) == [cents]
