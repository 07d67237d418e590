"""Test that linear solver iterations avoid broadcasts, which pass data through the driver."""

import pytest

from hashmark import storage
from hashmark.operators.linear import solve_contraction, solve_symmetric
from tests.builders import make_df
from tests.compare import final_plan


@pytest.mark.parametrize("solver", [solve_symmetric, solve_contraction])
def test_solver_iterations_do_not_broadcast(spark, monkeypatch, solver):
    plans, original_staged = [], storage.staged

    def record_plan_and_stage(df):
        plans.append(final_plan(df))
        return original_staged(df)

    monkeypatch.setattr(storage, "staged", record_plan_and_stage)
    schema = "node string, diagonal double, constant double, value double"
    nodes = make_df(spark, schema, [("a", 1, 0.99, 0), ("b", 1, 0.99, 0)])
    symmetric_edges = [("a", "b", 0.01), ("b", "a", 0.01)]
    edges = make_df(spark, "node string, source string, weight double", symmetric_edges)
    assert dict(solver(nodes, edges, []).collect()) == pytest.approx({"a": 1, "b": 1})
    assert plans and not any("Broadcast" in plan for plan in plans)
