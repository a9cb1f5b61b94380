import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from firmline.model.register import ADDRESS_COLUMNS, DIFFUSION
from firmline.operators import graph, graph_tasks
from firmline.queries import dynamics, dynamics_sql
from tests.compare import sort_rows, collect_sorted_rows, run_sql, arrow_to_sorted_rows


def compute_reference_components(edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, roots = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots


def solve_page_rank(edges):
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_resolves_long_and_merging_chains_to_terminal_node(spark, as_if_large):
    edges = [*pairwise(range(70)), *((leaf, 5) for leaf in range(100, 140)), (200, 201)]
    expected = [(node, 69, 69 - node) for node in range(69)] + [
        (leaf, 69, 65) for leaf in range(100, 140)
    ]
    chains_df = graph.resolve_chains(spark.createDataFrame(edges, "node int, next int"))
    assert collect_sorted_rows(chains_df) == [*expected, (200, 201, 1)]


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="loop"):
        graph.resolve_chains(
            spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "node int, next int")
        )


def test_finds_connected_components_across_small_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 60)
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 900)
    path_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    sparse_nodes = nodes[600:]
    edges = [
        *pairwise(path_nodes),
        *((max(star_nodes), leaf) for leaf in star_nodes),
        *(rng.choices(sparse_nodes, k=2) for _ in range(150)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (None, 1)], "node int, parent int"
    ).repartition(12)
    expected = [
        (node, root)
        for node, root in compute_reference_components(edges).items()
        if node != root
    ]
    assert collect_sorted_rows(graph.find_connected_components(edges_df)) == sort_rows(
        expected
    )


def test_large_partition_is_merged_in_bounded_chunks(monkeypatch):
    chunk_sizes = []
    monkeypatch.setattr(
        graph_tasks,
        "link_to_smallest",
        lambda chunk: chunk_sizes.append(sum(map(len, chunk))) or [],
    )
    batches = [
        pa.record_batch({"node": range(size), "parent": range(size)})
        for size in (250, 30, 30, 60)
    ]
    list(graph_tasks.link_in_parts(iter(batches), most_links=100))
    assert chunk_sizes == [100, 100, 80, 90]


def test_page_rank_matches_direct_solution(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(12), rng.randrange(30), rng.randint(1, 9)) for _ in range(80)
    ]
    scores = dict(
        collect_sorted_rows(
            graph.page_rank(
                spark.createDataFrame(edges, "source int, target int, weight int")
            )
        )
    )
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-10)


@pytest.mark.parametrize("data", ["typical", "hostile"])
def test_sector_attraction_matches_page_rank_of_activity_transitions(
    spark, request, data
):
    path = request.getfixturevalue(data).path
    transitions = [
        row[:3]
        for row in arrow_to_sorted_rows(
            run_sql(dynamics_sql.ACTIVITY_TRANSITIONS, path)
        )
    ]
    assert dict(
        collect_sorted_rows(dynamics.sector_attraction(spark, path))
    ) == pytest.approx(solve_page_rank(transitions), rel=1e-10)


@pytest.mark.parametrize("data", ["typical", "hostile"])
def test_address_groups_match_reference_components(spark, request, as_if_large, data):
    dataset = request.getfixturevalue(data)
    first_siren_by_address, edges = {}, []
    for siren, diffusion, *address_parts in collect_sorted_rows(
        dataset.stock().select("siren", DIFFUSION, *ADDRESS_COLUMNS)
    ):
        if diffusion == "O" and siren is not None:
            address = tuple((part or "").strip(" ").upper() for part in address_parts)
            is_complete = not {"", "[ND]"} & set(address)
            edges.append(
                (
                    siren,
                    (
                        first_siren_by_address.setdefault(address, siren)
                        if is_complete
                        else siren
                    ),
                )
            )
    roots = compute_reference_components(edges)
    component_sizes = Counter(roots.values())
    expected = sort_rows(
        (siren, root, component_sizes[root]) for siren, root in roots.items()
    )
    assert (
        collect_sorted_rows(dynamics.shared_address_groups(spark, dataset.path))
        == expected
    )
