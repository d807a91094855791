"""Exact co-occurrence counts for frequent item pairs.

A basket of n items produces n² pairs, and a crawler's basket can contain a whole site. Four
optimizations limit the cost without dropping baskets or capping their size:

- Baskets with identical items are deduplicated into one weighted basket.
- Items below the support threshold are pruned.
- Wide baskets are encoded as bits in a per-item bitmask and counted with bitwise AND. They
  generate a candidate pair only when enough wider baskets contain both items.
- A basket's remaining items are split into blocks, and block pairs are distributed across tasks.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.skew import SaltedJoin, lookup
from cartwake.scratch import materialize_as_parquet
from cartwake.session import get_shuffle_partitions

BLOCK_ITEMS = 128
# Each mask bit slows down counting for every pair, so a basket needs this fraction of all pairs.
WIDE_BASKET_FRACTION = 1 / 4096

_WORD_BITS = 64


def find_frequent_pairs(basket_items: DataFrame, threshold: int) -> DataFrame:
    """Find item pairs that occur in at least `threshold` baskets, given `basket` and `item` rows.

    Returns `item_a` < `item_b`, `baskets`, `baskets_a`, `baskets_b` and `lift`.
    """
    basket_items = materialize_as_parquet(basket_items.distinct())
    baskets = materialize_as_parquet(_deduplicate_baskets(basket_items))
    total_baskets, total_pairs = baskets.agg(
        F.sum("weight"), F.sum(F.col("size") ** 2)
    ).first()
    # At most 1 / WIDE_BASKET_FRACTION baskets can be wide, so their bits are safe to broadcast.
    basket_bits = F.broadcast(
        materialize_as_parquet(
            _assign_basket_bits(baskets, total_pairs or 0, threshold)
        )
    )
    words = math.ceil(basket_bits.count() / _WORD_BITS)

    basket_items = materialize_as_parquet(
        SaltedJoin(basket_items, ["basket"]).join(basket_items, baskets)
    )
    items = materialize_as_parquet(
        _frequent_items(basket_items, basket_bits, words, threshold)
    )
    encoded_items = lookup(basket_items, items.drop("baskets"), ["item"]).drop("item")
    candidate_items = encoded_items.join(basket_bits, "basket", "left").filter(
        F.isnull("bit") | (_count_common_bits(words, "mask", "wider") >= threshold - 1)
    )
    pair_counts = materialize_as_parquet(
        _counted(_generate_tiled_pairs(candidate_items), words, threshold)
    )
    return _with_items_and_lift(pair_counts, items, total_baskets or 0)


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate baskets by a 128-bit item set hash, adding `size` and `weight` (basket count)."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in ("first", "second")
    )
    itemsets = basket_items.groupBy("basket").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("set")
    )
    grouped = itemsets.groupBy("size", "set")
    return grouped.agg(
        F.min("basket").alias("basket"), F.count("*").alias("weight")
    ).drop("set")


def _assign_basket_bits(
    baskets: DataFrame, total_pairs: float, threshold: int
) -> DataFrame:
    """Assign wide baskets one `bit` per unit of weight, widest first. `wider` masks earlier bits.

    A basket whose weight alone meets the threshold needs no bits, since all its pairs qualify.
    """
    size = F.col("size")
    weight = F.col("weight")
    bit = F.col("bit")
    wide_baskets = baskets.filter(
        (size > BLOCK_ITEMS) & (size**2 >= WIDE_BASKET_FRACTION * total_pairs)
    )
    exploded = wide_baskets.filter(weight < threshold).select(
        "*", F.explode(F.sequence(F.lit(1), weight))
    )
    bit_index = F.row_number().over(Window.orderBy(size.desc(), "basket")) - 1
    full_words = F.array_repeat(F.lit(-1).cast("long"), (bit / _WORD_BITS).cast("int"))
    wider_mask = F.array_append(full_words, F.expr("~shiftleft(-1L, bit)"))
    return exploded.withColumn("bit", bit_index).select(
        "basket", "bit", wider_mask.alias("wider")
    )


def _count_common_bits(words: int, *masks: str) -> Column:
    """Count the bits set in all masks. Words beyond the end of a mask are treated as 0."""
    intersection = (
        reduce(_bitwise_and, (F.get(mask, word) for mask in masks))
        for word in range(words)
    )
    return sum(
        (F.coalesce(F.bit_count(word), F.lit(0)) for word in intersection), F.lit(0)
    )


def _bitwise_and(one: Column, other: Column) -> Column:
    return one.bitwiseAND(other)


def _frequent_items(
    basket_items: DataFrame, basket_bits: DataFrame, words: int, threshold: int
) -> DataFrame:
    """Return frequent items with their `baskets` count, numeric `id` and wide-basket `mask`."""
    word_index = F.floor(F.col("bit") / _WORD_BITS)
    bit_flag = F.expr("shiftleft(1L, bit)")
    mask_words = (
        F.bit_or(F.when(word_index == word, bit_flag).otherwise(0))
        for word in range(words)
    )
    support = F.sum(F.when(F.isnull("bit"), F.col("weight")).otherwise(1))
    return (
        basket_items.join(basket_bits, "basket", "left")
        .groupBy("item")
        .agg(
            support.alias("baskets"),
            F.array(*mask_words).cast("array<long>").alias("mask"),
        )
        .filter(F.col("baskets") >= threshold)
        .withColumn("id", F.monotonically_increasing_id())
    )


def _generate_tiled_pairs(candidate_items: DataFrame) -> DataFrame:
    """Generate candidate pairs (`a`, `b`) within each basket, using one tile per pair of blocks."""
    block = F.col("block")
    item = F.struct("id", "mask")
    num_blocks = F.ceil(F.col("size") / BLOCK_ITEMS)
    tiles = (
        candidate_items.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        # Fix the partition count: adaptive execution only sees the size before pairs are exploded.
        .repartition(
            get_shuffle_partitions(candidate_items.sparkSession),
            "basket",
            "low",
            "high",
        )
        .groupBy("basket", "low", "high", "weight", "bit", "wider")
        .agg(
            F.collect_list(F.when(block == F.col("low"), item)).alias("ones"),
            F.collect_list(F.when(block == F.col("high"), item)).alias("others"),
        )
    )
    pairs = tiles.withColumn("a", F.explode("ones")).withColumn(
        "b", F.explode("others")
    )
    return pairs.filter(
        (F.col("low") != F.col("high")) | (F.col("a.id") < F.col("b.id"))
    )


def _counted(pairs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Compute pair support from regular baskets' weights and wide baskets' shared mask bits.

    Among wide baskets, only the one that brings a pair to the threshold needs to emit it.
    """
    regular_support = F.sum(F.when(F.isnull("bit"), F.col("weight")).otherwise(0))
    reaches_threshold = (
        _count_common_bits(words, "a.mask", "b.mask", "wider") == threshold - 1
    )
    return (
        pairs.filter(F.isnull("bit") | reaches_threshold)
        .groupBy(
            F.least("a.id", "b.id").alias("one"),
            F.greatest("a.id", "b.id").alias("other"),
        )
        .agg(
            (
                regular_support + F.max(_count_common_bits(words, "a.mask", "b.mask"))
            ).alias("baskets")
        )
        .filter(F.col("baskets") >= threshold)
    )


def _with_items_and_lift(
    pair_counts: DataFrame, items: DataFrame, total_baskets: int
) -> DataFrame:
    """Map IDs back to items, order each pair so that `item_a` < `item_b`, and compute lift."""
    for id_col in ("one", "other"):
        item_lookup = items.select(
            F.col("id").alias(id_col), F.struct("item", "baskets").alias(f"_{id_col}")
        )
        pair_counts = pair_counts.join(item_lookup, id_col)
    a = F.least("_one", "_other")
    b = F.greatest("_one", "_other")
    support_product = a["baskets"].cast("double") * b["baskets"]
    return pair_counts.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        "baskets",
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        (F.col("baskets") * float(total_baskets) / support_product).alias("lift"),
    )
