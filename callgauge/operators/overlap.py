"""Find members that share multiple items, avoiding a quadratic member self-join on hot items."""

from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_size,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from callgauge.operators.lookup import Lookup
from callgauge.sources.scratch import cached, materialize

# Items with more members than this are hot and are excluded from the member self-join.
HOT_ITEM_THRESHOLD = 32

# Cohorts with at most this many items are counted by enumerating subsets instead of self-joining.
SMALL_ITEMSET_LIMIT = 8

_COHORTS_PER_BLOCK = 1000
_COHORT_PAIR_KEYS = ["cohort_a", "cohort_b"]


@dataclass(frozen=True)
class Overlaps:
    """The result of :func:`find_overlaps`.

    ``partners`` holds the exact ``link_count`` of each linked ``member``. ``edges`` holds a
    reduced set of pairs ``a, b`` with the same connected components as the full link graph.
    """

    partners: DataFrame
    edges: DataFrame


def find_overlaps(
    member_items: DataFrame,
    min_shared: int,
    crowd_size: int = HOT_ITEM_THRESHOLD,
    itemset_limit: int = SMALL_ITEMSET_LIMIT,
) -> Overlaps:
    """Link members that share at least ``min_shared`` items, given distinct ``member, item`` rows.

    Members with identical hot items form a cohort, which is compared once and weighted by its
    size. Cohorts with small itemsets are matched on shared subsets; only those with large itemsets
    are compared pairwise with others. Member pairs are generated only from non-hot items, at most
    ``crowd_size`` per input row, and add the links that hot items alone do not produce. The
    combined result is exact.
    """
    if min_shared < 2:
        raise ValueError("a link takes at least two shared items")
    item_counts = (
        member_items.groupBy("item")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    member_items = materialize(
        Lookup(item_counts, "item").attach(member_items, "inner"), "holdings"
    )
    is_hot = col("members") > crowd_size
    pairs = _count_shared_items(member_items.filter(~is_hot))
    hot_items = member_items.filter(is_hot)
    if hot_items.isEmpty():
        links = pairs.filter(col("shared") >= min_shared).withColumn("links", lit(1))
    else:
        links = _build_links_with_hot_items(pairs, hot_items, min_shared, itemset_limit)
    links = materialize(links.select("a", "b", "links"), "links")
    counts = links.groupBy(col("a").alias("member")).agg(
        F.sum("links").alias("link_count")
    )
    return Overlaps(
        partners=counts.filter(col("link_count") > 0), edges=links.drop("links")
    )


def _count_shared_items(member_items: DataFrame) -> DataFrame:
    """Count shared items per member pair, returning ``a, b, shared`` in both directions."""
    return (
        member_items.select("item", col("member").alias("a"))
        .join(member_items.select("item", col("member").alias("b")), "item")
        .filter("a <> b")
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )


def _build_links_with_hot_items(
    pairs: DataFrame, hot_items: DataFrame, min_shared: int, itemset_limit: int
) -> DataFrame:
    """Build edges ``a, b``, where ``links`` is how many links of ``a`` each edge represents."""
    cohorts = materialize(_assign_cohorts(hot_items, itemset_limit), "cohorts")
    cohort_items = Lookup(cohorts.filter("member = cohort"), "member").attach(
        hot_items, "inner"
    )
    cohort_items = materialize(cohort_items, "held")
    digests = sort_array(collect_list(unhex(_item_hash()))).alias("items")
    itemsets = materialize(
        cohort_items.filter("has_few").groupBy("cohort", "size").agg(digests),
        "item-lists",
    )
    for side in ("a", "b"):
        side_cohorts = cohorts.select("member", "cohort").toDF(side, f"cohort_{side}")
        pairs = materialize(Lookup(side_cohorts, side).attach(pairs), "pairs")
        side_itemsets = itemsets.drop("size").toDF(f"cohort_{side}", f"items_{side}")
        pairs = Lookup(side_itemsets, f"cohort_{side}").attach(pairs)

    cohort_links = _build_subset_edges(itemsets, min_shared, itemset_limit)
    hot_overlap = array_size(array_intersect("items_a", "items_b"))
    if not cohort_items.filter("not has_few").isEmpty():
        required_pairs = (
            pairs.filter(hot_overlap.isNull()).select(_COHORT_PAIR_KEYS).dropna()
        )
        cohort_pairs = _count_cohort_overlaps(cohort_items, required_pairs, min_shared)
        linked_pairs = cohort_pairs.filter(col("in_crowds") >= min_shared)
        cohort_links = cohort_links.union(linked_pairs.drop("in_crowds"))
        pairs = Lookup(cohort_pairs, *_COHORT_PAIR_KEYS).attach(pairs)
        hot_overlap = coalesce(hot_overlap, "in_crowds")

    degrees = (
        cohort_links.groupBy("cohort_a")
        .agg(F.sum("size_b") - 1)
        .toDF("cohort", "links")
    )
    member_edges = (
        Lookup(degrees, "cohort")
        .attach(cohorts, "inner")
        .select("member", "cohort", "links")
    )
    cohort_edges = cohort_links.select(*_COHORT_PAIR_KEYS, lit(0))
    hot_overlap = zeroifnull(hot_overlap)
    extra_pairs = pairs.filter(
        (hot_overlap < min_shared) & (hot_overlap + col("shared") >= min_shared)
    )
    return (
        extra_pairs.select("a", "b", lit(1).alias("links"))
        .union(member_edges)
        .union(cohort_edges)
    )


def _build_subset_edges(
    itemsets: DataFrame, min_shared: int, itemset_limit: int
) -> DataFrame:
    """Build star edges ``cohort_a, cohort_b, size_b`` for each subset of ``min_shared`` items.

    Each star is centred on the lowest cohort id with that subset. A cohort's ``size_b`` values
    sum to the number of members sharing at least ``min_shared`` items with it, including its own.
    They are computed by inclusion-exclusion over the member counts of its item subsets.
    """
    sizes = range(itemset_limit + 1)
    index_sets = [
        list(c)
        for size in sizes[min_shared:]
        for c in combinations(range(itemset_limit), size)
    ]
    weights = [
        (-1) ** (n + min_shared) * comb(max(n - 1, 0), min_shared - 1) for n in sizes
    ]
    valid_index_sets = F.filter(
        from_json(lit(str(index_sets)), "array<array<int>>"),
        lambda indices: array_max(indices) < F.size("items"),
    )
    subsets = itemsets.withColumn("choice", explode(valid_index_sets)).select(
        "cohort",
        "size",
        transform("choice", lambda index: col("items")[index]).alias("subset"),
    )
    subset_stats = subsets.groupBy("subset").agg(
        F.sum("size").alias("members"), F.min("cohort").alias("first")
    )
    centre = when(F.size("subset") == min_shared, col("first")).otherwise(col("cohort"))
    star_edges = (
        Lookup(subset_stats, "subset")
        .attach(subsets)
        .groupBy(col("cohort").alias("cohort_a"), centre.alias("cohort_b"))
        .agg(F.sum(col("members") * lit(weights)[F.size("subset")]).alias("size_b"))
    )
    return materialize(star_edges, "stars")


def _item_hash() -> Column:
    return sha2(to_json(struct("item")), 256)


def _assign_cohorts(hot_items: DataFrame, itemset_limit: int) -> DataFrame:
    """Return ``member, cohort, size, has_few``, using each cohort's smallest member as its id.

    Itemsets are compared by a 192-bit fingerprint, since a member's item list is unbounded.
    """
    hash_parts = [
        conv(_item_hash().substr(pos, 12), 16, 10).cast("bigint")
        for pos in (1, 13, 25, 37)
    ]
    fingerprints = hot_items.groupBy("member").agg(
        array(*map(bit_xor, hash_parts)).alias("items"),
        (count("*") <= itemset_limit).alias("has_few"),
    )
    cohorts = fingerprints.groupBy("items").agg(
        F.min("member").alias("cohort"), count("*").alias("size")
    )
    return Lookup(cohorts, "items").attach(fingerprints).drop("items")


def _count_cohort_overlaps(
    cohort_items: DataFrame, required_pairs: DataFrame, min_shared: int
) -> DataFrame:
    """Count shared hot items (``in_crowds``) for cohort pairs with at least one large itemset.

    A pair is returned if it shares at least ``min_shared`` items or is in ``required_pairs``.

    Of the items two cohorts share, only the most frequent can be either cohort's top item. Each
    cohort's top item is therefore excluded from candidate generation and looked up afterwards,
    so an item common to all cohorts generates no pairs.
    """
    top_item = F.max(struct("members", "item"))["item"].alias("top")
    top_items = cohort_items.groupBy("cohort", "size").agg(top_item)
    non_top_items = (
        Lookup(top_items.drop("size"), "cohort")
        .attach(cohort_items)
        .filter("item <> top")
    )
    pairs = (
        _join_cohorts_on_item(non_top_items)
        .unionByName(required_pairs, allowMissingColumns=True)
        .groupBy(_COHORT_PAIR_KEYS)
        .agg(
            count("item").alias("in_crowds"), bool_or(isnull("item")).alias("is_asked")
        )
    )
    with cached(pairs):
        for side, other in ("ab", "ba"):
            top_lookup = Lookup(
                top_items.toDF(f"cohort_{side}", f"size_{side}", "item"),
                f"cohort_{side}",
            )
            has_top = lit(1).alias(f"has_top_of_{side}")
            other_items = cohort_items.select(
                col("cohort").alias(f"cohort_{other}"), "item", has_top
            )
            pairs = top_lookup.attach(pairs)
            pairs = (
                Lookup(other_items, f"cohort_{other}", "item")
                .attach(pairs)
                .drop("item")
            )
        hot_overlap = col("in_crowds") + coalesce(
            "has_top_of_a", "has_top_of_b", lit(0)
        )
        overlaps = pairs.filter(col("is_asked") | (hot_overlap >= min_shared))
        overlaps = overlaps.select(
            *_COHORT_PAIR_KEYS, "size_b", hot_overlap.alias("in_crowds")
        )
        return materialize(overlaps, "cohort-pairs")


def _join_cohorts_on_item(df: DataFrame) -> DataFrame:
    """Return ``cohort_a, cohort_b, item``, self-joining frequent items in blocks to limit skew."""
    num_blocks = ceil(count("*") / _COHORTS_PER_BLOCK).alias("blocks")
    df = Lookup(df.groupBy("item").agg(num_blocks), "item").attach(df)
    block_id = pmod(xxhash64("cohort"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["item", "block_a", "block_b"]
    left = (
        df.filter("not has_few")
        .select("item", block_id, all_blocks, "cohort")
        .toDF(*join_keys, "many")
    )
    right = df.select("item", all_blocks, block_id, "cohort", "has_few").toDF(
        *join_keys, "other", "has_few"
    )
    forward = array("many", "other")
    reverse = when(col("has_few"), array("other", "many"))
    return (
        left.join(right.hint("shuffle_merge"), join_keys)
        .select(explode(array_compact(array(forward, reverse))).alias("pair"), "item")
        .select(col("pair")[0], col("pair")[1], "item")
        .toDF(*_COHORT_PAIR_KEYS, "item")
    )
