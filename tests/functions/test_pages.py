from cartwake.functions.pages import page_kind, page_section
from cartwake.schemas import TEXT
from tests.support.rows import make_df, values


def test_page_section_and_kind_ignore_query_strings(spark):
    expected = [
        ("", "", "/1"),
        ("/", "", "/1"),
        ("/shop/lamps", "/shop", "shop/2"),
        ("/shop/lamps/arc?from=/a/b", "/shop/lamps", "shop/3"),
    ]
    pages = make_df(spark, [row[:1] for row in expected], {"page": TEXT})
    assert values(pages, "page", page_section("page"), page_kind("page")) == expected
