"""Tests for the linear solvers and connected components."""

import random

import numpy as np
import pytest

from hashmark.operators.components import connected_components
from hashmark.operators.linear import solve_contraction, solve_symmetric
from tests.builders import make_df
from tests.compare import collect_by_key


def solve_systems(spark, solver, systems, **options):
    """Solve (diagonal, weights, constants) systems in one batch and return their solutions."""
    nodes, edges = [], []
    for year, (diagonal, weights, constants) in enumerate(systems):
        nodes += [
            (year, f"n{i}", *pair) for i, pair in enumerate(zip(diagonal, constants))
        ]
        edges += [
            (year, f"n{i}", f"n{j}", weights[i, j])
            for i, j in zip(*np.nonzero(weights))
        ]
    nodes = make_df(
        spark, "year int, node string, diagonal double, constant double", nodes
    )
    edges = make_df(spark, "year int, node string, source string, weight double", edges)
    solutions = collect_by_key(
        solver(nodes, edges, ["year"], **options), "year", "node"
    )
    sizes = (len(constants) for *_, constants in systems)
    return [
        [solutions[y, f"n{i}"]["value"] for i in range(size)]
        for y, size in enumerate(sizes)
    ]


@pytest.mark.parametrize("solver", [solve_symmetric, solve_contraction])
def test_solutions_match_dense_solver(spark, solver):
    rng = np.random.default_rng(7)
    size = 30
    systems = []
    for _ in range(2):
        weights = rng.uniform(-1, 1, (size, size)) * (rng.random((size, size)) < 0.1)
        weights[0], weights[:, 0] = 1, 1
        if solver is solve_symmetric:
            weights += weights.T
            diagonal = np.abs(weights).sum(axis=1) / 0.8
        else:
            weights *= 0.8 / np.abs(weights).sum(axis=1, keepdims=True)
            diagonal = np.ones(size)
        systems.append((diagonal, weights, rng.normal(size=size)))
    for actual, (diagonal, weights, constants) in zip(
        solve_systems(spark, solver, systems), systems
    ):
        expected = np.linalg.solve(np.diag(diagonal) - weights, constants)
        assert actual == pytest.approx(expected, abs=1e-8)


def test_search_directions_stay_conjugate_across_iteration_blocks(spark):
    # Discarding earlier search directions would take hundreds of steps to converge on this chain.
    weights = np.eye(28, k=1) + np.eye(28, k=-1)
    constants = np.eye(28)[0]
    [actual] = solve_systems(
        spark, solve_symmetric, [(np.full(28, 2.0), weights, constants)], max_steps=40
    )
    assert actual == pytest.approx(
        np.linalg.solve(2 * np.eye(28) - weights, constants), abs=1e-8
    )


def test_solves_system_with_contraction_factor_near_one(spark):
    weights = np.array([[0, 0.9999], [0.9999, 0]])
    constants = np.array([0.001, 0.002])
    [actual] = solve_systems(
        spark, solve_symmetric, [(np.ones(2), weights, constants)], max_steps=20
    )
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(2) - weights, constants), rel=1e-6
    )


@pytest.mark.parametrize("solver", [solve_symmetric, solve_contraction])
def test_raises_when_solver_does_not_converge(spark, solver):
    ring = np.roll(np.eye(12), 1, axis=1) * 0.45
    with pytest.raises(RuntimeError, match="did not settle"):
        solve_systems(
            spark, solver, [(np.ones(12), ring + ring.T, np.arange(12.0))], max_steps=1
        )


def test_finds_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    random.Random(8).shuffle(chain)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, f"s{i}", "😀") for i in range(50)] * 2
    edges += [(1, "lone", "lone"), (2, "c007", "s1")]
    edges_df = make_df(spark, "year int, node string, neighbour string", edges)
    components_df = connected_components(edges_df, ["year"])
    sizes = components_df.groupBy("year", "group_name", "group_size").count().collect()
    assert sorted(sizes) == [
        (1, "c000", 300, 300),
        (1, "lone", 1, 1),
        (1, "s0", 51, 51),
        (2, "c007", 2, 2),
    ]
