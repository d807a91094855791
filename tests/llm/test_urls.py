import pytest

from cartwake.llm import queries
from cartwake.llm.corpus import table
from cartwake.llm.queries import URL_RULES
from cartwake.llm.urls import ALLOW, BLOCK, Rule, TreeSettings, filter_urls
from tests.llm.rows import with_clashing_columns

# All URLs in this file are synthetic.
WORDS = [first + second for first in "ghjklmnp" for second in "qrstvwxz"]


def apply_url_rules(spark, pages, rules=(), settings=TreeSettings()):
    df = with_clashing_columns(spark.createDataFrame(pages, "url string, bad boolean"))
    result = filter_urls(df.withColumn("Verdict", df.bad), rules, settings).collect()
    assert len(result) == len(pages) and all(row.shape == "extra" for row in result)
    return {row.url: row for row in result}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?x=/en/": ("example.com", "", None, ALLOW),
        "x://net/es/y://z\n": ("net", "/es/y://z\n", "net/es/", BLOCK),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = apply_url_rules(spark, [(url, None) for url in expected] * 2, URL_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows.items()
    } == expected


def test_bad_template_is_blocked_per_host_unless_allowed_by_rule(spark):
    pages = [(f"http://a.test/tag/{word}", True) for word in WORDS[:30]]
    pages += [(f"http://a.test/post/{i}.html", False) for i in range(30)]
    pages += [(f"http://b.test/tag/{word}", False) for word in WORDS[:30]]
    unlabeled_urls = [
        "a.test/tag/new",
        "a.test/tag/kept",
        "a.test/post/99.html",
        "b.test/tag/new",
    ]
    rules = [Rule(ALLOW, "a.test", "/tag/kept")]
    rows = apply_url_rules(
        spark, pages + [(f"http://{url}", None) for url in unlabeled_urls], rules
    )
    assert [
        (rows[f"http://{url}"].template, rows[f"http://{url}"].verdict)
        for url in unlabeled_urls
    ] == [
        ("/tag/*", BLOCK),
        ("/tag/*", ALLOW),
        ("/post/{n}.html", ALLOW),
        ("/tag/*", ALLOW),
    ]
    assert rows["http://a.test/tag/new"].purity == pytest.approx(
        (30 + 2 / 3) / (30 + 2)
    )


def test_similar_branches_pool_labels_to_reach_block_threshold(spark):
    pages = [
        (f"http://a.test/{language}/{section}/{i}", section == "ads" if i < 2 else None)
        for language in ("de", "en", "es", "fr", "it")
        for section in ("ads", "news")
        for i in range(6)
    ]
    pooled = apply_url_rules(spark, pages)
    ad = pooled["http://a.test/de/ads/5"]
    news = pooled["http://a.test/de/news/5"]
    assert (ad.template, ad.verdict, news.verdict) == ("/~/ads/{n}", BLOCK, ALLOW)
    assert apply_url_rules(spark, pages[:12])["http://a.test/de/ads/5"].verdict == ALLOW


def test_templates_with_at_most_one_bad_page_are_not_blocked(spark):
    pages = [(f"http://spam.test/{i}", True) for i in range(50)]
    pages += [(f"http://fine.test/{i}", False) for i in range(50)]
    pages += [("http://one.test/a", True), *[("http://spam.test/about", None)] * 5]
    rows = apply_url_rules(spark, pages).values()
    blocked = {row.host + row.template for row in rows if row.verdict == BLOCK}
    assert blocked == {"spam.test/{n}"}


def test_identifiers_and_very_deep_paths_become_wildcards(spark):
    urls = [
        "http://a.test/3f2b8c1e-0a4d-4e6f-9b7a-5c1d2e3f4a5b",
        "http://b.test" + "/x" * 100_000,
    ]
    rows = apply_url_rules(
        spark,
        [(url, None) for url in urls],
        settings=TreeSettings(min_pages=1, depth=2),
    )
    assert [rows[url].template for url in urls] == ["/{id}", "/x/x/**"]


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "test", "/ab")]
    assert (
        apply_url_rules(spark, [("http://a.test/ab", False)], rules)[
            "http://a.test/ab"
        ].rule
        == "test/ab"
    )


def test_empty_input_returns_empty_output(spark):
    assert apply_url_rules(spark, []) == {}


def test_each_corpus_page_gets_exactly_one_verdict(spark, sample_capture):
    verdicts = queries.url_verdicts(spark, sample_capture).collect()
    pages = table(spark, sample_capture, "pages").select("page_id").collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        row.page_id for row in pages
    )
    assert {row.verdict for row in verdicts} == {ALLOW, BLOCK}
