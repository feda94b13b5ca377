"""Exact frequent itemset and association rule mining, for itemsets of up to three items.

Itemsets are extended one item at a time, pruning candidates that cannot be frequent (Apriori). Spark's
FP-growth has no limit on itemset size, so a few large, recurring baskets would make it run in
exponential time.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    posexplode,
    sort_array,
)

from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint


def association_rules(
    entries: DataFrame,
    min_count: int,
    min_support_ratio: Fraction,
    min_confidence: float,
) -> DataFrame:
    """Mine association rules from (basket, item) entries.

    Each rule has an antecedent `given` (one or two items, sorted) and a single-item consequent `then`.

    A rule's items must co-occur in at least `min_count` baskets and in at least `min_support_ratio` of
    all baskets. The ratio must be positive: it bounds the number of candidate items, and therefore the
    length of every array used here, by the mean entries per basket divided by `min_support_ratio`.
    """
    if min_support_ratio <= 0:
        raise ValueError("min_share must be positive")
    basket_count = entries.select("basket").distinct().count()
    min_support = max(min_count, math.ceil(min_support_ratio * basket_count))

    # Skipping deduplication overestimates the support of some items, but avoids shuffling all entries.
    candidate_items = (
        entries.groupBy("item")
        .count()
        .filter(col("count") >= min_support)
        .select("item")
    )
    baskets = _distinct_baskets(
        lookup(entries, checkpoint(candidate_items), "item", "left_semi")
    )
    singletons = checkpoint(
        _count_support(
            baskets.withColumn("item", explode("items")), ["item"], min_support
        )
    )
    pairs = _frequent_pairs(baskets, min_support)
    triples = _frequent_triples(baskets, pairs, min_support)

    antecedent_supports = singletons.select(array("item"), "support").union(
        pairs.select(array("a", "b"), "support")
    )
    rules = (
        pairs.select(array("a", "b").alias("items"), "support")
        .union(triples.select(array("a", "b", "c"), "support"))
        .withColumn("then", explode("items"))
        .withColumn("given", array_remove("items", col("then")))
    )
    rules = lookup(
        rules, antecedent_supports.toDF("given", "given_support"), "given", "inner"
    )
    confidence = col("support") / col("given_support")
    return lookup(
        rules.filter(confidence >= min_confidence),
        singletons.toDF("then", "then_support"),
        "then",
    ).select(
        "given",
        "then",
        "support",
        confidence.alias("confidence"),
        (confidence / (col("then_support") / basket_count)).alias("lift"),
    )


def _distinct_baskets(entries: DataFrame) -> DataFrame:
    """Deduplicate baskets into sorted `items` arrays, with the number of identical baskets as `copies`."""
    return checkpoint(
        entries.groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )


def _count_support(
    occurrences: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    return (
        occurrences.groupBy(*item_cols)
        .agg(F.sum("copies").alias("support"))
        .filter(col("support") >= min_support)
    )


def _find_pair_occurrences(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per basket and each pair (a, b) from `pairs` that it contains.

    `items` is reduced to the basket's items that are paired with `a` in `pairs`.
    """
    paired_items = pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    return (
        lookup(
            baskets.withColumn("a", explode("items")),
            checkpoint(paired_items),
            "a",
            "inner",
        )
        .select("copies", "a", array_intersect("items", "partners").alias("items"))
        .withColumn("b", explode_outer("items"))
        .filter(isnotnull("b"))
    )


def _frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent pairs a < b with their `support`.

    The largest baskets cannot make a pair frequent on their own if there are fewer than `min_support`
    of them. Their pairs are therefore never enumerated; these baskets are only checked for the
    candidates generated from the smaller ones.
    """
    size_counts = baskets.groupBy(F.size("items")).agg(F.sum("copies")).collect()
    size_limit, large_count = 0, 0
    for size, count in sorted(size_counts, reverse=True):
        if large_count + count >= min_support:
            size_limit = size
            break
        large_count += count

    small_basket_pairs = (
        baskets.filter(F.size("items") <= size_limit)
        .select("*", posexplode("items").alias("index", "a"))
        .select(
            "copies",
            "a",
            explode(F.slice("items", col("index") + 2, size_limit)).alias("b"),
        )
    )
    candidates = checkpoint(
        _count_support(small_basket_pairs, ["a", "b"], min_support - large_count)
    )
    large_basket_pairs = _find_pair_occurrences(
        baskets.filter(F.size("items") > size_limit), candidates
    ).select("a", "b", "copies")
    return checkpoint(
        _count_support(large_basket_pairs.union(candidates), ["a", "b"], min_support)
    )


def _frequent_triples(
    baskets: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return the frequent triples a < b < c with their `support`, counting only those made of three frequent pairs."""
    extensions = pairs.groupBy(col("a").alias("b")).agg(
        collect_list("b").alias("followers")
    )
    occurrences = lookup(
        _find_pair_occurrences(baskets.filter(F.size("items") >= 3), pairs),
        checkpoint(extensions),
        "b",
        "inner",
    )
    triples = occurrences.withColumn(
        "c", explode(array_intersect("items", "followers"))
    )
    return _count_support(triples, ["a", "b", "c"], min_support)
