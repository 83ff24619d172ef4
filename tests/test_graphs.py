"""Tests comparing the graph queries with in-memory reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from effortbook.operators.graphs import (
    bipartite_pagerank,
    find_chain_roots,
    connected_components,
)
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.queries.relations import customer_groups, key_people_rank
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def merge_overlapping_groups(groups):
    """Return the disjoint sets formed by merging all groups that share a member."""
    component_by_member = {}
    for group in groups:
        largest, *others = sorted(
            (component_by_member.setdefault(member, {member}) for member in group),
            key=len,
            reverse=True,
        )
        for other in others:
            if other is not largest:
                largest |= other
                component_by_member |= dict.fromkeys(other, largest)
    return set(
        map(
            frozenset,
            {id(members): members for members in component_by_member.values()}.values(),
        )
    )


def compute_exact_scores(edges):
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    return {edge[0]: scores[node_index[edge[0]]] for edge in edges}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(-n, -n - 1) for n in range(20_000)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-5, -5), (-1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(400)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "one", "other"))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        edges
    )


def test_customer_groups(spark, folder):
    addresses_sql = f"SELECT list(address) FROM ({render_plain_sql('customer_projects')}) GROUP BY project_id, iid"
    project_addresses = [
        addresses for (addresses,) in run_sql(folder, addresses_sql)[1]
    ]
    expected = []
    for group in merge_overlapping_groups(project_addresses):
        project_count = sum(addresses[0] in group for addresses in project_addresses)
        expected += [
            (address, min(group), len(group), project_count) for address in group
        ]
    assert_same_rows(collect_rows(customer_groups(spark, folder)), expected)


def test_chain_root_is_terminal_node_or_smallest_node_in_cycle(spark):
    rng = random.Random(7)
    pointers = {n: n + 1 for n in range(200)}
    for start, length in ((1000, 2), (1100, 6), (1200, 7), (1300, 64)):
        pointers |= {start + n: start + (n + 1) % length for n in range(length)}
        pointers |= {start - n: start - n + 1 for n in range(1, 20)}
    pointers |= {n: rng.randrange(2000, 2520) for n in range(2000, 2500)}

    def find_root(node):
        path = []
        while node in pointers and node not in path:
            path.append(node)
            node = pointers[node]
        return min(path[path.index(node) :]) if node in path else node

    roots_df = find_chain_roots(make_df(spark, pointers.items(), "node", "target"))
    assert_same_rows(
        collect_rows(roots_df), [(node, find_root(node)) for node in pointers]
    )


def test_pagerank_with_skewed_weights(spark):
    rng = random.Random(9)
    edges = [("desk", hub, 1) for hub in range(300)] + [("alone", 999, 5)]
    edges += [
        (f"p{n}", hub, 10 ** rng.randint(0, 7)) for n in range(60) for hub in (n, n + 1)
    ]
    scores = dict(
        collect_rows(
            bipartite_pagerank(make_df(spark, edges, "node", "hub", "weight")),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(compute_exact_scores(edges), rel=0.001)


def test_key_people_rank(spark, folder):
    time_spent_sql = f"""SELECT spender, project_id * 1000000 + iid, sum(timespent_s) AS weight
        FROM ({render_plain_sql("timespent_table")}) WHERE spender IS NOT NULL GROUP BY ALL HAVING weight > 0"""
    _, edges = run_sql(folder, time_spent_sql)
    ranked_rows = key_people_rank(spark, folder).collect()
    assert {row.author: row.score for row in ranked_rows} == pytest.approx(
        compute_exact_scores(edges), rel=0.001
    )
    assert all(
        row.project_count == sum(edge[0] == row.author for edge in edges)
        for row in ranked_rows
    )
