"""Casts from floating-point message amounts to the decimal types used in serving tables."""

from pyspark.sql import Column

from cartwake.schemas import EVENT_MONEY, TOTAL_MONEY


def event_cents(amount: Column) -> Column:
    """Round an event amount to the cent, half away from zero. Return null on overflow."""
    return amount.try_cast(EVENT_MONEY)


def total_cents(amount: Column) -> Column:
    """Round a total to the cent. Totals over 36 digits become null but remain in the gold table."""
    return amount.try_cast(TOTAL_MONEY)
