"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count up to and including that document, divided by the source's
target. Sorting by finish time interleaves the queues so that any contiguous range of the mix has
approximately the target proportions. The mix ends when the word budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.corpus import row_digest
from cartwake.llm.words import word_count
from cartwake.operators.ordered import group_total, scan_groups, running_sum
from cartwake.operators.skew import lookup, stored_lookup
from cartwake.scratch import materialize_as_parquet
from cartwake.session import get_shuffle_partitions

_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps each source to its weight; unlisted sources are excluded. If it is a sequence,
    the weights are assigned cyclically to the sources in code-point order, nulls last. The word
    budget is `budget` times the corpus word count, and a document appears at most `max_epochs`
    times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and an epoch"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each document's positions in the mix from `doc_id`, `source` and `text`.

    Returns one row per input row: `doc_id`, `source`, its word count (`size`), its source's
    `source_size` and `target`, the word offsets at which its copies start (`positions`), and the
    total words sampled from it (`taken`). Documents are never split, and the budget is never
    exceeded.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled.
    Duplicate rows and rows with duplicate or null ids count as separate documents. The result
    depends only on the rows and the seed, not on partitioning. Ties in finish time are broken by
    source name. A very long text is included in full or not at all, so its source may miss the
    target by that length. Other columns are ignored, and empty input produces an empty plan.
    """
    return _build_plan(docs, recipe, F.xxhash64("text")).drop("content")


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the unmodified rows of `docs` in mix order, once for each time they are sampled.

    Edge cases are handled as in `plan_mix`. Texts are not carried through scheduling; they are
    joined back once the order is known.
    """
    content_hash = row_digest()
    plan = _build_plan(docs, recipe, content_hash)
    position = F.explode("positions").alias("position")
    doc_positions = materialize_as_parquet(
        plan.select(F.struct("doc_id", "content").alias("key"), position)
    )
    # The key types must match, including nullability, or the join would reshuffle all texts.
    join_key = (
        F.struct("doc_id", content_hash)
        .cast(doc_positions.schema["key"].dataType)
        .alias("key")
    )
    # Deduplicate rows before the shuffle; `doc_positions` still has every occurrence.
    unique_docs = docs.select(join_key, F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return (
        lookup(doc_positions, unique_docs, ["key"]).orderBy("position").select("row.*")
    )


def compute_source_targets(source_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add a `target` word count to each (`source`, `source_size`) row.

    The budget is allocated by weighted max-min fairness. Each source is capped at `max_epochs`,
    and its excess is redistributed to the others. All uncapped sources get the same number of
    words per unit of weight: the maximum obtainable by capping the first k sources to saturate.
    """
    limit, weight = F.col("limit"), F.col("weight")
    weighted_sources = materialize_as_parquet(
        _with_source_weights(source_sizes, recipe.weights)
        .withColumn(
            "limit", F.when(weight > 0, recipe.max_epochs * F.col("source_size"))
        )
        .withColumn("full_at", F.try_divide(limit, weight))
    )
    running_totals = scan_groups(
        weighted_sources,
        [],
        ["full_at", "source"],
        spent=running_sum(limit),
        stopped=running_sum(weight),
        all_weight=group_total(weight),
        words=group_total(F.col("source_size")),
    )
    remaining_budget = recipe.budget * F.col("words") - F.col("spent")
    words_per_weight = F.try_divide(
        remaining_budget, F.col("all_weight") - F.col("stopped")
    )
    fair_share = (
        running_totals.filter(weight > 0).agg(F.max(words_per_weight)).first()[0] or 0.0
    )
    target = F.least(limit.cast("double"), fair_share * weight)
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.col("source")
        weight_exprs = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return source_sizes.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    with_null_flag = materialize_as_parquet(
        source_sizes.withColumn("unnamed", F.isnull("source"))
    )
    ranked = scan_groups(
        with_null_flag, [], ["unnamed", "source"], place=running_sum(F.lit(1))
    )
    weight_array = F.lit([float(value) for value in weights])
    return ranked.select(
        *source_sizes.columns,
        weight_array[F.col("place") % len(weights)].alias("weight"),
    )


def _build_plan(docs: DataFrame, recipe: MixConfig, content_hash: Column) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize_as_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.struct("source").alias("queue"),
            word_count("text").alias("size"),
            F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("lot"),
            content_hash.alias("content"),
        )
    )
    source_sizes = doc_sizes.groupBy("queue.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = materialize_as_parquet(
        compute_source_targets(source_sizes, recipe).withColumn(
            "queue", F.struct("source")
        )
    )
    total_words, total_target = targets.agg(
        F.sum("source_size"), F.sum("target")
    ).first()
    word_budget = recipe.budget * total_words if total_target else 0
    queued_docs = materialize_as_parquet(stored_lookup(doc_sizes, targets, ["queue"]))

    scheduled = _schedule_within_budget(
        _compute_finish_times(queued_docs, recipe.max_epochs), word_budget
    )
    doc_positions = scheduled.groupBy("row").agg(
        F.sort_array(F.collect_list("before")).alias("positions")
    )
    positions = F.coalesce("positions", F.array().cast("array<long>"))
    return queued_docs.join(doc_positions, "row", "left").select(
        *("doc_id", "content", "source", "size", "source_size", "target"),
        positions.alias("positions"),
        (F.size(positions) * F.col("size")).alias("taken"),
    )


def _compute_finish_times(queued_docs: DataFrame, epochs: int) -> DataFrame:
    """Return one row per document and epoch, with its virtual `finish` time."""
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(queued_docs.sparkSession)
    doc_copies = (
        queued_docs.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("draw", F.xxhash64("lot", "epoch"))
        .withColumn("range", F.shiftright("draw", 64 - n_ranges.bit_length()))
    )
    with_offsets = _with_word_offsets(
        doc_copies, ["queue", "epoch"], ["draw", "content", "row"]
    )
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
    )
    finish_time = cumulative_words / F.col("target")
    return materialize_as_parquet(
        with_offsets.select("row", "queue", "size", finish_time.alias("finish"))
    )


def _schedule_within_budget(doc_copies: DataFrame, word_budget: float) -> DataFrame:
    """Order document copies by finish time and keep those that end within the word budget."""
    # Words are evenly distributed over finish times up to 1; log scaling limits the number of
    # ranges beyond that.
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(doc_copies.sparkSession)
    with_ranges = doc_copies.withColumn("range", F.floor(F.log1p("finish") * n_ranges))
    with_offsets = _with_word_offsets(with_ranges, [], ["finish", "queue"])
    return with_offsets.filter(F.col("before") + F.col("size") <= word_budget)


def _with_word_offsets(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Add `before`, the per-group exclusive prefix sum of `size` by `range`, then `order_cols`.

    Only per-range totals go through a single task, so a source of any size is spread across tasks.
    """

    def sum_preceding_sizes(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(preceding_rows), F.lit(0))

    range_keys = [*keys, "range"]
    range_totals = df.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    range_offsets = range_totals.select(
        *range_keys, sum_preceding_sizes(keys, ["range"]).alias("start")
    )
    return df.join(range_offsets, range_keys).withColumn(
        "before", F.col("start") + sum_preceding_sizes(range_keys, order_cols)
    )
