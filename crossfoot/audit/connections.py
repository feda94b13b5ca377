"""Association rules between accounts and connected components of linked transactions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    explode,
    get,
    lit,
    some,
)

from crossfoot.functions.money import total
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import distinct_account_numbers
from crossfoot.operators.components import connected_components
from crossfoot.operators.itemsets import association_rules
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint


def mine_association_rules(
    journal: DataFrame,
    accounts: DataFrame,
    min_count: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules of the form "a transaction that posts to given_a (and given_b) also posts to then_account".

    The rules suggest the missing line of an incomplete transaction. Accounts not in the chart of accounts are ignored.
    """
    known_account_lines = lookup(
        filter_with_transaction_id(journal),
        distinct_account_numbers(accounts),
        "account_number",
        "left_semi",
    )
    basket_items = known_account_lines.select(
        col("transaction_id").alias("basket"), col("account_number").alias("item")
    )
    return association_rules(
        basket_items, min_count, min_support, min_confidence
    ).select(
        get("given", 0).alias("given_a"),
        get("given", 1).alias("given_b"),
        col("then").alias("then_account"),
        col("support").alias("support_count"),
        "confidence",
        "lift",
    )


def find_connected_components(journal: DataFrame) -> DataFrame:
    """Group transactions into connected components, treating `related_id` as an undirected edge.

    A group is identified by its lowest transaction id and is balanced if every member is. Edges to
    ids that are missing from the journal are ignored.
    """
    lines = filter_with_transaction_id(journal)
    edges = checkpoint(
        lines.filter(col("related_id") != col("transaction_id"))
        .select(
            col("transaction_id").alias("source"), col("related_id").alias("target")
        )
        .distinct()
    )
    transactions = _flag_transactions(lines, edges)
    linked = transactions.filter("is_linked")
    valid_edges = lookup(
        edges,
        linked.select(col("transaction_id").alias("target")),
        "target",
        "left_semi",
    )
    components = connected_components(valid_edges).withColumnRenamed(
        "node", "transaction_id"
    )
    members = checkpoint(
        linked.join(components, "transaction_id", "left").withColumn(
            "component", coalesce("component", "transaction_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("transaction_id").alias("group_id"),
        count("*").alias("group_size"),
        every("is_balanced").alias("group_balanced"),
    )
    unlinked = transactions.filter(~col("is_linked"))
    return (
        lookup(members, checkpoint(groups), "component", "inner")
        .select("transaction_id", "group_id", "group_size", "group_balanced")
        .union(
            unlinked.select("transaction_id", "transaction_id", lit(1), "is_balanced")
        )
    )


def _flag_transactions(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag each transaction with `is_balanced` and `is_linked`, so the unlinked majority can skip all joins."""
    endpoints = edges.select(
        explode(array("source", "target")).alias("transaction_id"),
        lit(True).alias("is_end"),
    )
    return checkpoint(
        lines.select("transaction_id", "amount", lit(False).alias("is_end"))
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            (total("amount") == 0).alias("is_balanced"),
            some("is_end").alias("is_linked"),
            every("is_end").alias("is_absent"),
        )
        .filter(~col("is_absent"))
    )
