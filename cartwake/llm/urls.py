"""Classify URLs using explicit rules and a tree of path templates learned from labelled pages.

A site's pages come from a few templates, such as `/tag/*` or `/article/{n}`, and pages that share
a template tend to be all good or all bad. The tree is built top-down, for all hosts at once. At
each level, rare segments become the wildcard `*`, and sibling branches whose labels do not differ
significantly are merged into `~`, which pools their counts at deeper levels. Only built-in Spark
expressions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.skew import stored_lookup
from cartwake.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
VARIABLE, MERGED, DEEPER = "*", "~", "**"

_IDENTIFIER_PATTERN = r"(?i)\b(?=[a-f-]{0,35}\d)[0-9a-f][0-9a-f-]{14,}[0-9a-f]\b"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths that start with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    Attributes:
        min_pages: Segments shared by fewer pages than this become wildcards.
        significance: The z-score above which a branch's bad-page rate is considered different
            from that of its siblings.
        depth: Segments beyond this many levels collapse into a single wildcard.
        smoothing: The number of average-quality pages added as a pseudocount when computing a
            template's purity (its smoothed bad-page rate).
        max_purity: Templates with at least this purity are rejected.
    """

    min_pages: int = 5
    significance: float = 2.58
    depth: int = 8
    smoothing: float = 2.0
    max_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `url`, learning from the boolean label `bad` (null for unlabelled pages).

    Adds `host`, `path`, the `template` and its `purity`, the longest matching `rule`, and the
    `verdict`. A matching rule takes precedence over the template, and block rules win length ties.

    A URL that is null or has no `://` gets an empty host and path. Templates with no labelled
    pages are never rejected. Duplicate rows are kept and counted separately. Rules match against
    the full path, however long. Empty input gives empty output, and input columns with the same
    names as the added ones are overwritten.
    """
    host, path = parse_host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    with_shape = parsed.select(_url_shape(settings.depth), F.struct("*").alias("page"))
    scored = stored_lookup(with_shape, learn_templates(pages, settings), ["shape"])
    rule = _longest_matching_rule(rules, F.col("page.host"), F.col("page.path"))
    template_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    page = (
        F.col("page")
        .withField("template", F.col("template"))
        .withField("purity", F.col("purity"))
        .withField("rule", rule["name"])
        .withField("verdict", F.coalesce(rule["verdict"], template_verdict))
    )
    return scored.select(page.alias("page")).select("page.*")


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn templates from `url` and `bad`; return one row per `shape` (host and path segments).

    Each row has its `template`, that template's `pages`, `labelled` and `bad` counts, its `purity`
    and a `rejected` flag. The input may be heavily skewed towards one host: pages are aggregated
    by shape before any shuffle, no step collects a node's children, and joins on hot keys are
    salted.
    """
    host, path = parse_host_and_path(F.col("url"))
    shapes = materialize_as_parquet(
        pages.select(
            host.alias("host"), path.alias("path"), F.col("bad").cast("boolean")
        )
        .groupBy(_url_shape(settings.depth))
        .agg(F.count("*"), F.count("bad"), F.count_if("bad"))
        .toDF("shape", *_COUNT_COLUMNS)
        .withColumns({"host": F.col("shape.host"), "template": F.lit("")})
    )
    bad_rate = F.try_divide(F.sum("bad"), F.sum("labelled"))
    num_levels, prior = shapes.agg(F.max(F.size("shape.segments")), bad_rate).first()
    for level in range(num_levels or 0):
        shapes = materialize_as_parquet(_extend_templates(shapes, level, settings))

    purity = F.try_divide(
        F.col("bad") + settings.smoothing * (prior or 0.0),
        F.col("labelled") + settings.smoothing,
    )
    is_rejected = (F.col("labelled") > 0) & (purity >= settings.max_purity)
    totals = _sum_counts(shapes, "host", "template")
    templates = totals.withColumns({"purity": purity, "rejected": is_rejected})
    return stored_lookup(
        shapes.drop(*_COUNT_COLUMNS), templates, ["host", "template"]
    ).drop("host")


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (ASCII-lowercased) and path (without query string or fragment)."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _url_shape(depth: int) -> Column:
    """Build a struct of `host` and `path` segments, with placeholders for IDs and numbers."""
    masked = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), r"\d+", "{n}"
    )
    parts = F.split(masked, "/", depth + 2)
    segments = F.transform(
        F.slice(parts, 2, depth + 1),
        lambda segment, level: F.when(level < depth, segment).otherwise(DEEPER),
    )
    return F.struct("host", segments.alias("segments")).alias("shape")


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend the template of every shape that has a segment at this level."""
    keys = ["host", "template"]
    with_segment = shapes.withColumn("segment", F.get("shape.segments", level))
    active = with_segment.filter(F.isnotnull("segment"))
    frequent = _sum_counts(active, *keys, "segment").filter(
        F.col("pages") >= settings.min_pages
    )
    branches = materialize_as_parquet(frequent)
    parents = _sum_counts(branches, *keys).select(
        *keys, F.struct(*_COUNT_COLUMNS).alias("family")
    )
    name = F.when(_is_similar_to_siblings(settings.significance), MERGED).otherwise(
        F.col("segment")
    )
    names = stored_lookup(branches, parents, keys).select(
        *keys, "segment", name.alias("name")
    )

    next_template = F.concat_ws("/", "template", F.coalesce("name", F.lit(VARIABLE)))
    extended = stored_lookup(active, names, [*keys, "segment"], "left")
    extended = extended.withColumn("template", next_template)
    completed = with_segment.filter(F.isnull("segment"))
    return extended.select(*shapes.columns).union(completed.select(*shapes.columns))


def _is_similar_to_siblings(z_threshold: float) -> Column:
    """Compare a branch with its siblings (the rest of `family`) using a two-proportion z-test.

    Returns null if either side has no labelled pages, as there is no evidence of similarity.
    """
    n1 = F.col("labelled")
    n2 = F.col("family.labelled") - F.col("labelled")
    rate_diff = F.try_divide("bad", n1) - F.try_divide(
        F.col("family.bad") - F.col("bad"), n2
    )
    pooled = F.try_divide("family.bad", "family.labelled")
    variance = (
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2))
    )
    return rate_diff**2 <= z_threshold**2 * variance


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def to_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (F.when(rule.fits(host, path), to_struct(rule)) for rule in ranked)
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
