"""Column expressions for parsing page URL paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_section(page: Column | str) -> Column:
    """Return a page's parent path: `/shop/lamps` for `/shop/lamps/arc?colour=red`."""
    return F.regexp_extract(page, r"^([^?#]*)/[^/?#]", 1)


def page_kind(page: Column | str) -> Column:
    """Return a page's first path segment and depth: `shop/3` for `/shop/lamps/arc?colour=red`."""
    segments = F.split(F.regexp_extract(page, r"^/?([^?#]*)", 1), "/")
    return F.concat_ws("/", segments[0], F.size(segments))
