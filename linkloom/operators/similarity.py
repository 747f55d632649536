"""Exact set-similarity joins between pages, based on their shared links."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.operators.frames import union_all
from linkloom.operators.links import to_simple_graph
from linkloom.operators.ordering import top_k_per_group
from linkloom.operators.skew import skew_join, with_group_aggregates
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import materialize, store_with_metrics

# Approximate number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 1000
# Maximum number of items per set carried through a join to identify a pair's first shared item.
LISTED_ITEMS = 64
# Number of hash buckets used to break ties between targets of similar frequency.
_TIE_CLASSES = 64


def find_near_duplicate_sources(
    links: DataFrame, min_targets: int, min_overlap: Fraction
) -> DataFrame:
    """Return all source pairs whose target sets have Jaccard similarity ``min_overlap`` or higher.

    Sources with identical targets are compared only once, through a representative, so a group
    of exact duplicates costs no more than the rows it adds to the result.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"min_overlap must be above 0 and at most 1, not {min_overlap}"
        )
    items = materialize(to_simple_graph(links).toDF("page_id", "item"))
    set_digests = items.groupBy("page_id").agg(
        count("*").alias("size"), _set_digest(col("item")).alias("set")
    )
    set_digests = materialize(set_digests.filter(col("size") >= min_targets))
    duplicate_groups = _find_exact_duplicates(set_digests, items)
    representatives = duplicate_groups.filter(col("page_id") == col("first")).select(
        "page_id", "size"
    )
    members = materialize(skew_join(items, representatives, "page_id"))

    shared_counts = count_shared(
        materialize(_prefix_filter_candidates(members, min_overlap)), members
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    similar_pairs = shared_counts.filter(
        col("n_shared") * min_overlap.denominator >= union_size * min_overlap.numerator
    ).select("a", "b", "n_shared", (col("n_shared") / union_size).alias("overlap"))
    duplicates = duplicate_groups.filter(col("page_id") != col("first"))
    identical_pairs = duplicates.select("first", "first", "size", lit(1.0)).toDF(
        *similar_pairs.columns
    )

    pairs = materialize(union_all([similar_pairs, identical_pairs.distinct()]))
    for side in ("a", "b"):
        group_members = duplicate_groups.select("first", "page_id").toDF(
            side, f"copy_{side}"
        )
        pairs = materialize(tiled_join(pairs, group_members, side))
    return pairs.filter(
        (col("a") != col("b")) | (col("copy_a") < col("copy_b"))
    ).select(
        least("copy_a", "copy_b").alias("page_a"),
        greatest("copy_a", "copy_b").alias("page_b"),
        "n_shared",
        "overlap",
    )


def _find_exact_duplicates(set_digests: DataFrame, items: DataFrame) -> DataFrame:
    """Map each page to the ``first`` page verified to have the same items, or to itself.

    Matching digests only identify candidates, because adversarial links can cause hash collisions.
    """
    keyed = set_digests.withColumn("set", struct("size", "set"))
    candidates = materialize(
        with_group_aggregates(keyed, "set", first=F.min("page_id")).drop("set")
    )
    candidate_items = skew_join(
        items, candidates.filter(col("page_id") != col("first")), "page_id"
    )
    unmatched = skew_join(
        materialize(candidate_items),
        items.toDF("first", "item"),
        ["first", "item"],
        "anti",
    )
    false_positives = unmatched.select(
        "page_id", col("page_id").alias("itself")
    ).distinct()
    checked = candidates.join(false_positives, "page_id", "left")
    return materialize(
        checked.withColumn("first", coalesce("itself", "first")).drop("itself")
    )


def _prefix_filter_candidates(members: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Return a superset of the pairs ``a``, ``b`` that reach ``min_overlap``; ``a`` is never larger.

    Items are ordered by increasing frequency. In a qualifying pair, only unshared items precede
    the rarest shared item, and neither set can have many of those. Candidates must therefore
    share an item in their short prefixes, which keeps frequent items from generating pairs. A
    pair is emitted only at its first shared item, and only if both sets have enough items
    remaining from that position (positional filtering).
    """
    item_frequencies = with_group_aggregates(members, "item", n_sets=count("item"))
    tiebreaker = pmod(F.hash("item"), lit(_TIE_CLASSES))
    rarity = (floor(2 * log2("n_sets")) * _TIE_CLASSES + tiebreaker).alias("rarity")
    bucketed = materialize(
        item_frequencies.select("page_id", "item", "size", "n_sets", rarity)
    )
    running_count = F.sum("count").over(Window.partitionBy("page_id").orderBy("rarity"))
    buckets = bucketed.groupBy("page_id", "rarity").count()
    buckets = buckets.select(
        "page_id", "rarity", (running_count - col("count")).alias("n_before")
    )

    numerator = min_overlap.numerator
    denominator = min_overlap.denominator
    remaining = col("size") - col("n_before")
    size = col("size")
    with_offsets = skew_join(
        bucketed.filter(col("n_sets") > 1), buckets, ["page_id", "rarity"]
    )
    prefixes = materialize(
        with_offsets.filter(remaining * denominator >= size * numerator).withColumn(
            "left", remaining
        )
    )
    rarest_items = top_k_per_group(
        prefixes, ["page_id"], [asc("rarity"), asc("item")], LISTED_ITEMS
    )
    with_item_lists = skew_join(
        prefixes, materialize(collect_item_lists(rarest_items, "position")), "page_id"
    )
    larger_side = materialize(
        with_item_lists.select("item", "page_id", "size", "left", "items")
    )
    smaller_side = larger_side.filter(
        col("left") * (denominator + numerator) >= size * 2 * numerator
    )
    joined = tiled_join(
        smaller_side.toDF("item", "a", "size_a", "left_a", "items_a"),
        larger_side.toDF("item", "b", "size_b", "left_b", "items_b"),
        "item",
    )
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
    has_enough_items = (
        least("left_a", "left_b") * (denominator + numerator)
        >= (size_a + size_b) * numerator
    )
    first_shared_item = get(array_intersect("items_a", "items_b"), 0)
    is_first_match = coalesce(first_shared_item, "item") == col("item")
    pairs = joined.filter(is_ordered & has_enough_items & is_first_match)
    return pairs.select("a", "size_a", "b", "size_b").distinct()


def collect_item_lists(members: DataFrame, order_by: str) -> DataFrame:
    """Collect each page's ``items`` into an array sorted by ``order_by``. Each set must be small."""
    sorted_items = sort_array(collect_list(struct(order_by, "item")))
    return members.groupBy("page_id").agg(sorted_items["item"].alias("items"))


def count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared``, the number of items that pages ``a`` and ``b`` both have in ``members``.

    Each item of ``a``, which should be the smaller set, is looked up individually in ``b``, so
    no set is ever collected in one place.
    """
    items = members.select("page_id", "item")
    probes = materialize(tiled_join(pairs, items.toDF("a", "item"), "a"))
    b_items = items.toDF("b", "item").withColumn("held", lit(True))
    joined = skew_join(probes, b_items, ["b", "item"], "left")
    return joined.groupBy(*pairs.columns).agg(count("held").alias("n_shared"))


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join in which a key may be skewed on both sides.

    Each key's rows are hashed into blocks, and every pair of left and right blocks is joined as
    a separate tile. The number of tasks scales with the output size rather than the input size.
    """
    key_counts = (
        left.groupBy(key)
        .agg(count("*").alias("_left"))
        .join(right.groupBy(key).agg(count("*").alias("_right")), key)
    )
    key_counts, stats = store_with_metrics(
        materialize,
        key_counts,
        n_out=F.sum(col("_left").cast("double") * col("_right")),
    )
    partitions = partitions_for(left.sparkSession, stats["n_out"] or 0)
    tile_keys = [key, "_left", "_right"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block = pmod(xxhash64(*df.columns), ceil(col(this_side) / TILE_ROWS))
        other_blocks = explode(sequence(lit(0), ceil(col(other_side) / TILE_ROWS) - 1))
        with_blocks = skew_join(df, key_counts, key).withColumn(this_side, block)
        return with_blocks.select(
            *df.columns, this_side, other_blocks.alias(other_side)
        ).repartition(partitions, *tile_keys)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), tile_keys
    )
    return joined.drop("_left", "_right")


def _set_digest(item: Column) -> Column:
    """Return an aggregate that computes an order-independent digest of distinct items."""
    return bit_xor(xxhash64(item))
