"""Event types, default dimension labels and aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.schemas import EVENT_ORDER, TOTAL_MONEY

# The complete set of valid event types.
PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
SEARCH = "search"
EVENT_TYPES = (PAGE_VIEW, CLICK, ADD_TO_CART, PURCHASE, SEARCH)

# Default values for dimensions that the producer omitted.
DEFAULT_LABELS = {"device": "unknown", "country": "ZZ", "utm_source": "(none)"}


def labelled(dimension: str) -> Column:
    """Return a dimension column with nulls replaced by its default label."""
    return F.coalesce(dimension, F.lit(DEFAULT_LABELS[dimension])).alias(dimension)


def is_event_type(event_type: str) -> Column:
    """Return whether the event has exactly this type."""
    return F.col("event_type") == event_type


def position(*extra_columns: Column | str) -> Column:
    """Build a struct that sorts in event order, so `min`/`max` select the first/last event."""
    return F.struct(*EVENT_ORDER, *extra_columns)


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type."""
    return F.count_if(is_event_type(event_type))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def revenue() -> Column:
    """Sum purchase amounts, including refunds, without casting the result."""
    return total(F.when(is_event_type(PURCHASE), F.col("amount")))


def sum_money(amount: Column | str) -> Column:
    """Sum stored amounts exactly and cast to the reporting type, `TOTAL_MONEY`."""
    return total(amount).cast(TOTAL_MONEY)


def exact_revenue() -> Column:
    """Aggregate `revenue` over stored events and cast to the reporting type, `TOTAL_MONEY`."""
    return revenue().cast(TOTAL_MONEY)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts, returning 0 if the denominator is 0 or either count is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def conversion() -> Column:
    """Compute the aggregate conversion rate as purchases per page view."""
    return ratio_or_zero(count_event_type(PURCHASE), count_event_type(PAGE_VIEW))
