"""Exact co-occurrence counts for frequent item pairs in baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import Lookup
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions

BLOCK_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least two ``baskets``.

    ``baskets_a`` and ``baskets_b`` are the per-item basket counts and ``all_baskets`` is the total.
    ``basket_items`` has one row per ``basket`` and ``item`` and is scanned several times. Items
    that appear in only one basket are pruned before pairing. Item counts are attached up front to
    avoid a skewed join back on a single item, which might appear in a third of all pairs.

    Baskets of up to ``block_size`` items are paired directly. A very large basket would mostly
    generate pairs that occur nowhere else, so each item skips the largest oversized basket that
    contains it. A frequent pair is still generated from its other baskets, and the one
    co-occurrence it may have skipped is added by a lookup afterwards. The largest basket therefore
    generates no pairs and the second largest only frequent ones. The remaining items of oversized
    baskets are paired in blocks to distribute the work across tasks.
    """
    sizes = materialize(basket_items.groupBy("basket").agg(count("*").alias("size")))
    oversized = Lookup(
        sizes.filter(col("size") > block_size), ["basket"], baskets=count("*")
    )
    entries = _build_frequent_item_entries(oversized.join(basket_items, "left"))
    if oversized.measured["baskets"]:
        counts = _count_pairs_with_large_baskets(materialize(entries), block_size)
    else:
        counts = _count_pairs(_pair_whole_baskets(entries))
    return counts.filter("baskets >= 2").select(
        *[col(f"{side}.item").alias(f"item_{side}") for side in "ab"],
        "baskets",
        *[col(f"{side}.baskets").alias(f"baskets_{side}") for side in "ab"],
        sizes.agg(count("*")).scalar().alias("all_baskets"),
    )


def _count_pairs_with_large_baskets(entries: DataFrame, block_size: int) -> DataFrame:
    oversized = entries.filter("size IS NOT NULL")
    block_pairs = _pair_in_blocks(
        oversized.filter("basket != entry.sat_out.basket"), block_size
    )
    counts = _count_pairs(
        _pair_whole_baskets(entries.filter("size IS NULL")).unionByName(block_pairs)
    )
    maybe_undercounted = isnotnull("a.sat_out") & isnotnull("b.sat_out")
    counts = materialize(counts.filter((col("baskets") >= 2) | maybe_undercounted))
    corrected = _add_skipped_cooccurrence(counts.filter(maybe_undercounted), oversized)
    return counts.filter(~maybe_undercounted).unionByName(corrected)


def _build_frequent_item_entries(basket_items: DataFrame) -> DataFrame:
    """Build an ``entry`` struct for frequent items: item, basket count and skipped basket."""
    item_stats = basket_items.groupBy("item").agg(
        count("*").alias("baskets"),
        F.max(when(isnotnull("size"), struct("size", "basket"))).alias("sat_out"),
    )
    joined = Lookup(item_stats.filter("baskets >= 2"), ["item"]).join(basket_items)
    return joined.select(
        "basket", "size", struct("item", "baskets", "sat_out").alias("entry")
    )


def _pair_whole_baskets(entries: DataFrame) -> DataFrame:
    baskets = _repartition_by_key(entries, "basket").groupBy("basket")
    entry_lists = baskets.agg(sort_array(collect_list("entry")).alias("entries"))
    exploded = entry_lists.selectExpr("entries", "posexplode(entries) AS (place, a)")
    return exploded.selectExpr(
        "a", "explode(slice(entries, place + 2, size(entries))) AS b"
    )


def _pair_in_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket's items into blocks and self-join with one join key per block pair."""
    num_blocks = ceil(col("size") / block_size)
    item_block = pmod(xxhash64("entry.item"), num_blocks)
    other_block = explode(sequence(lit(0), num_blocks - 1))
    blocks = entries.select("basket", "entry", item_block, other_block)
    keys = ["basket", "i", "j"]
    left = _repartition_by_key(blocks.toDF("basket", "a", "i", "j"), *keys)
    right = _repartition_by_key(blocks.toDF("basket", "b", "j", "i"), *keys)
    return (
        left.join(right.hint("merge"), keys).filter("a.item < b.item").select("a", "b")
    )


def _repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Use a fixed partition count, since the input is small but each key yields many pairs."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("baskets"))


def _add_skipped_cooccurrence(counts: DataFrame, oversized: DataFrame) -> DataFrame:
    """Increment the count of pairs that co-occur in a basket that either item skipped.

    Only the smaller of the two skipped baskets can contain both items, so one lookup is enough.
    """
    probes = counts.selectExpr(
        "*",
        "least(a.sat_out, b.sat_out).basket AS basket",
        "if(a.sat_out < b.sat_out, b.item, a.item) AS item",
    )
    membership = Lookup(
        oversized.select("basket", "entry.item", "size"), ["basket", "item"]
    )
    corrected_count = "baskets + int(size IS NOT NULL) AS baskets"
    return membership.join(probes, "left").selectExpr("a", "b", corrected_count)
