"""Tests for graph and pattern-mining operators against brute-force results."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from crossfoot.books.flows import compute_account_flows, rank_accounts
from crossfoot.books.queries import account_flow_rank
from crossfoot.definitions import load_definition
from crossfoot.operators.components import connected_components
from crossfoot.operators.itemsets import association_rules
from crossfoot.operators.lineage import observing
from crossfoot.operators.page_rank import page_rank
from crossfoot.operators.paths import resolve_chains, transitive_closure
from crossfoot.operators.similarity import find_single_edit_pairs
from crossfoot.sources.export import Export
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    rows_per_task,
    run_sql,
    settings,
)

EDGES_SCHEMA = "source long, target long"


def find_reachable_nodes(start, edges):
    visited = {start}
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 900)
    chain = nodes[:400]
    star = nodes[400:750]
    ring = nodes[750:800]
    paired_nodes = nodes[800:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2], strict=True))
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *itertools.pairwise(ring + ring),
        *pairs,
        (chain[0], None),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), 150
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring, *pairs])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_resolve_chains_handles_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    cyclic_edges = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1004),
        (1004, 1002),
    ]
    expected = [(node, 300, 300 - node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert_same_rows(
        resolve_chains(spark.createDataFrame(chain_edges + cyclic_edges, EDGES_SCHEMA)),
        expected,
    )


def test_transitive_closure_handles_deep_hierarchy_with_shortcuts_and_cycles(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (3, 9),
        (3, 9),
        (25, 20),
        (50, 50),
        (51, 7),
    ]
    expected = {
        (start, end)
        for start, _ in edges
        for end in find_reachable_nodes(start, edges)
        if end != start
    }
    assert_same_rows(
        transitive_closure(spark.createDataFrame(edges, EDGES_SCHEMA)), expected
    )


def solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[source], node_index[target]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "links, session",
    [
        ([(1, 2, 1)], {}),
        ([(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 3, 1), (3, 4, 2)], LARGE_DATA_CONF),
    ],
)
def test_page_rank_handles_dangling_nodes_and_cycles(spark, links, session):
    with settings(spark, session):
        scores = dict(
            page_rank(
                spark.createDataFrame(links, f"{EDGES_SCHEMA}, weight long")
            ).collect()
        )
    assert scores == pytest.approx(solve_page_rank(links), abs=1e-9)


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_account_flow_rank_matches_exact_page_rank(spark, request, export):
    data_dir = request.getfixturevalue(export)
    flows = collect_sorted_rows(run_sql(data_dir, load_definition("account_flows")))
    edges = [
        (source, target, count)
        for source, target, _, count in flows
        if None not in (source, target)
    ]
    expected = solve_page_rank(edges)
    actual = account_flow_rank(spark, data_dir).collect()
    assert sorted(row.account_number for row in actual) == list(expected)
    assert sum(abs(row.score - expected[row.account_number]) for row in actual) < 1e-9
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    for account, _, senders, receivers in actual:
        assert (senders, receivers) == (in_degree[account], out_degree[account])


def test_tiled_account_flows_match_reference_sql(spark, sample):
    tiled_flows_df = compute_account_flows(Export(spark, sample).journal, tile_size=2)
    assert_matches_sql(tiled_flows_df, sample, load_definition("account_flows"))


def make_account_cycle(spark, num_transactions):
    """Build a journal in which each transaction transfers 5 to the next account in a three-account cycle."""
    return spark.range(2 * num_transactions).selectExpr(
        "id div 2 AS transaction_id",
        "(id div 2 + id % 2) % 3 AS account_number",
        "id % 2 * 10 - 5 AS amount",
    )


@pytest.mark.parametrize("transactions, tasks", [(300, 6), (900, 18)])
def test_netting_partition_count_scales_with_journal_size(
    spark, monkeypatch, transactions, tasks
):
    monkeypatch.setattr("crossfoot.session._ROWS_PER_TASK", 100)
    flows_df = compute_account_flows(make_account_cycle(spark, transactions))
    transactions_per_edge = transactions // 3
    assert re.search(
        rf"hashpartitioning\(transaction_id#\w+, {tasks}\), REPARTITION_BY_NUM",
        get_physical_plan(flows_df),
    )
    assert_same_rows(
        flows_df,
        [
            (
                account,
                (account + 1) % 3,
                5.0 * transactions_per_edge,
                transactions_per_edge,
            )
            for account in range(3)
        ],
    )


def test_rank_accounts_uses_flows_from_all_partitions(spark, monkeypatch):
    monkeypatch.setattr("crossfoot.session._ROWS_PER_TASK", 100)
    flows_df = compute_account_flows(make_account_cycle(spark, 450))
    assert ", 9), REPARTITION_BY_NUM" in get_physical_plan(flows_df)
    assert_same_rows(
        rank_accounts(flows_df), [(account, 1 / 3, 1, 1) for account in range(3)]
    )


@pytest.mark.parametrize("transactions", [300, 900])
def test_first_pass_partition_size_stays_bounded_as_journal_grows(
    spark, monkeypatch, transactions
):
    monkeypatch.setattr("crossfoot.session._ROWS_PER_TASK", 100)
    with mock.patch(
        "crossfoot.books.flows.observing", wraps=observing
    ) as observing_spy:
        compute_account_flows(make_account_cycle(spark, transactions))
    partition_sizes = rows_per_task(observing_spy.call_args.args[1])
    assert sum(partition_sizes) == transactions and max(partition_sizes) <= 100


@pytest.mark.parametrize("tile_size", [1, 256])
def test_flows_include_only_balanced_transactions_regardless_of_tiling(
    spark, tile_size
):
    postings_by_transaction = {
        1: [(10, -6), (20, 2), (20, 2), (None, 2), (30, None)],
        2: [(10, -6), (20, 5)],
        3: [(10, -1), (30, -1)],
        4: [(20, 1), (30, 1)],
        5: [(10, -3), (10, 3)],
        None: [(10, -1), (20, 1)],
    }
    lines = [
        (transaction_id, None, *posting)
        for transaction_id, postings in postings_by_transaction.items()
        for posting in postings
    ]
    flows_df = compute_account_flows(
        make_dataframe(spark, "journal_entries", lines), tile_size
    )
    assert_same_rows(flows_df, [(10, 20, 4.0, 1), (10, None, 2.0, 1)])


def test_flows_handle_skewed_transaction_sizes(spark):
    large_transaction_df = spark.range(400_000).selectExpr(
        "-1L", "id % 2", "id % 2 * 2 - 1"
    )
    flows_df = compute_account_flows(
        make_account_cycle(spark, 3).union(large_transaction_df)
    )
    assert_same_rows(flows_df, [(0, 1, 200_005.0, 2), (1, 2, 5.0, 1), (2, 0, 5.0, 1)])


@pytest.mark.parametrize("large_baskets", [3, 6])
def test_association_rules_count_baskets_of_any_size(spark, large_baskets):
    rng = random.Random(2)
    baskets = [rng.choices(range(12), k=rng.randint(1, 5)) for _ in range(60)] + [
        range(30)
    ] * large_baskets
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in itertools.combinations(sorted(set(basket)), size)
    )
    expected = []
    for itemset, count in support.items():
        for consequent in itemset if len(itemset) > 1 and count >= 5 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            if (confidence := count / support[antecedent]) >= 0.5:
                expected.append(
                    (
                        list(antecedent),
                        consequent,
                        count,
                        confidence,
                        confidence * len(baskets) / support[consequent,],
                    )
                )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rules_df = association_rules(
        spark.createDataFrame(basket_items, "basket long, item long"),
        5,
        Fraction(1, 100),
        0.5,
    )
    assert expected
    assert_same_rows(rules_df, expected)


def test_single_edit_pairs_match_brute_force(spark):
    alphabet = "ab\U0001f375"
    words = [
        "".join(word)
        for length in range(1, 4)
        for word in itertools.product(alphabet, repeat=length)
    ]
    edit_pairs = {
        frozenset((word, word[:pos] + replacement + word[pos + 1 :]))
        for word in words
        for pos in range(len(word))
        for replacement in ("", *alphabet)
    }
    texts_df = spark.createDataFrame(
        [(word,) for word in [*words, *words, "", None]], "text string"
    )
    actual = sorted(map(sorted, find_single_edit_pairs(texts_df).collect()))
    assert actual == sorted(
        sorted(pair) for pair in edit_pairs if len(pair) == 2 and "" not in pair
    )
