"""Distributed solvers for sparse linear systems, using one join and one aggregation per step.

A system consists of two DataFrames. ``nodes`` has the ``by`` columns, ``node`` and the per-node
coefficients; ``links`` has the ``by`` columns, ``node``, ``source`` and ``weight``. A node's inflow
is the sum of ``weight * value[source]`` over its links. Each ``by`` group is an independent system,
and all groups are solved together. Only a few aggregates are collected. The per-step joins are
never broadcast, since that would send all values through the driver on every step.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import append, lookup
from hashmark.storage import materialize, rolling_stage

# Number of steps chained before the result is materialized and its aggregates are collected.
_CHAINED_STEPS = 8
# Search directions below this fraction of their block's energy are discarded as rounding noise.
_NOISE_TOLERANCE = 1e-11


def solve_symmetric(
    nodes: DataFrame,
    links: DataFrame,
    by: Sequence[str],
    tolerance: float = 1e-11,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``diagonal * value = constant + inflow`` by preconditioned conjugate gradients.

    The system must be symmetric and positive definite. This is the s-step method of Chronopoulos
    and Gear (1989): eight steps build a block of search directions without collecting to the
    driver, and one small matrix of inner products then gives the optimal update within the block.

    Args:
        tolerance: convergence threshold for the maximum of ``abs(residual / diagonal)``.

    Returns:
        The ``by`` columns, ``node`` and ``value``.

    Raises:
        RuntimeError: if the solver does not converge within ``max_steps``.
    """
    keys = [*by, "node"]
    value, residual, diagonal = map(F.col, ("value", "residual", "diagonal"))
    state = materialize(
        nodes.select(*keys, "diagonal", F.col("constant").alias("residual"))
    )
    self_loops = state.selectExpr(
        *keys, "node AS source", "0D AS weight", "true AS is_loop"
    )
    links = materialize(append([links, self_loops]))
    empty_array = F.array().cast("array<double>")
    state = state.withColumns(
        {"value": F.lit(0.0), "directions": empty_array, "images": empty_array}
    )

    with rolling_stage() as stage:
        for _ in range(0, max_steps + 1, _CHAINED_STEPS):
            if (
                state.agg(F.max(F.abs(residual / diagonal))).first()[0] or 0.0
            ) <= tolerance:
                return materialize(state.select(*keys, "value"))
            block = stage(_with_new_directions(state, links, by))
            conjugate_weights, step_weights = _compute_optimal_step(
                _inner_products(block)
            )
            state = block.select(
                *keys,
                "diagonal",
                (residual - _matrix_vector_product("images", step_weights)[0]).alias(
                    "residual"
                ),
                (value + _matrix_vector_product("directions", step_weights)[0]).alias(
                    "value"
                ),
                *(
                    _matrix_vector_product(name, conjugate_weights).alias(name)
                    for name in ("directions", "images")
                ),
            )
    raise RuntimeError(f"the system did not settle within {max_steps} steps")


def solve_contraction(
    nodes: DataFrame,
    links: DataFrame,
    by: Sequence[str],
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``value = constant + inflow`` by power iteration; the weights must form a contraction.

    Args:
        nodes: may include an initial guess as ``value``, which defaults to ``constant``.
        tolerance: convergence threshold for the largest change over eight steps, relative to
            ``max(abs(value), 1)``.

    Returns:
        The ``by`` columns, ``node`` and ``value``.

    Raises:
        RuntimeError: if the solver does not converge within ``max_steps``.
    """
    keys, value = [*by, "node"], F.col("value")
    initial_guess = (
        value if "value" in nodes.columns else F.col("constant").alias("value")
    )
    state = materialize(nodes.select(*keys, "constant", initial_guess))
    links = materialize(links)
    max_change = F.max(
        F.abs(value - F.col("before")) / F.greatest(F.abs(value), F.lit(1.0))
    )

    with rolling_stage() as stage:
        for _ in range(0, max_steps, _CHAINED_STEPS):
            previous_state = state.select(*keys, "constant", value.alias("before"))
            for _ in range(_CHAINED_STEPS):
                state = _with_inflow(previous_state, links, by, state, value)
                state = state.withColumn("value", F.col("constant") + F.col("inflow"))
            state = stage(state)
            if (state.agg(max_change).first()[0] or 0.0) <= tolerance:
                return materialize(state.select(*keys, "value"))
    raise RuntimeError(f"the system did not settle within {max_steps} steps")


def _with_new_directions(
    state: DataFrame, links: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Prepend a block of new search ``directions`` and their ``images`` under the system matrix.

    The directions are Chebyshev polynomials of the matrix applied to the residual, which are far
    better conditioned than a monomial basis. A node's earlier terms are propagated through its
    self-loop, so each step reads the previous one only once and the query plan stays linear.
    """
    keys = [*by, "node"]
    carried_cols = ["diagonal", "term0"]
    terms = ["0D", *(f"term{degree}" for degree in range(_CHAINED_STEPS + 1))]
    steps = list(zip(terms, terms[1:], terms[2:]))
    basis = state.selectExpr(
        *by, "node AS source", "diagonal", "residual / diagonal AS term0"
    )
    for prev_term, term, next_term in steps:
        loop_exprs = {
            name: f"max(if(is_loop, {name}, NULL))"
            for name in [prev_term, *carried_cols]
        }
        agg_exprs = [f"{loop_exprs[name]} AS {name}" for name in carried_cols]
        agg_exprs.append(
            f"2 * sum(weight * {term}) / {loop_exprs['diagonal']} - {loop_exprs[prev_term]} AS {next_term}"
        )
        messages = lookup(links, basis.hint("shuffle_hash"), [*by, "source"], "inner")
        basis = messages.groupBy(*by, F.col("node").alias("source")).agg(
            *map(F.expr, agg_exprs)
        )
        carried_cols.append(next_term)

    images = (
        f"diagonal * ({term} - ({prev_term} + {next_term}) / 2)"
        for prev_term, term, next_term in steps
    )
    new_block = basis.selectExpr(
        *by,
        "source AS node",
        f"array({', '.join(terms[1:-1])}) AS new_directions",
        f"array({', '.join(images)}) AS new_images",
    )
    merged_arrays = (
        F.concat(f"new_{name}", name).alias(name) for name in ("directions", "images")
    )
    joined = lookup(state, new_block.hint("shuffle_hash"), keys, "inner")
    return joined.select(*keys, "diagonal", "residual", "value", *merged_arrays)


def _inner_products(block: DataFrame) -> np.ndarray:
    """Return one row per direction: its inner products with each image, then with the residual."""
    right_operands = F.array_append("images", F.col("residual"))
    sums = (
        block.select(
            "images", "residual", F.posexplode("directions").alias("row", "left")
        )
        .select("row", "left", F.posexplode(right_operands).alias("column", "right"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("left") * F.col("right")))
    )
    row_indices, _, products = zip(*sorted(sums.collect()))
    return np.reshape(products, (row_indices[-1] + 1, -1))


def _compute_optimal_step(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the new conjugate directions and the optimal step as rows of weights on the block."""
    gram = products[:, :-1]
    residual_products = products[:, -1]
    new = slice(_CHAINED_STEPS)
    old = slice(_CHAINED_STEPS, None)
    projection = np.linalg.solve(gram[old, old], gram[old, new])
    basis = np.vstack([np.eye(_CHAINED_STEPS), -projection])
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram @ basis)
    is_significant = eigenvalues > _NOISE_TOLERANCE * abs(np.trace(gram[new, new]))
    conjugate_weights = (
        basis @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).T
    return (
        conjugate_weights,
        (conjugate_weights @ residual_products @ conjugate_weights)[np.newaxis],
    )


def _matrix_vector_product(name: str, weights: np.ndarray) -> Column:
    """Multiply a small matrix by an array column."""

    def weighted_sum(row: Column) -> Column:
        products = F.zip_with(name, row, lambda x, weight: x * weight)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    matrix = F.from_json(F.lit(json.dumps(weights.tolist())), "array<array<double>>")
    return F.transform(matrix, weighted_sum)


def _with_inflow(
    nodes: DataFrame,
    links: DataFrame,
    by: Sequence[str],
    sources: DataFrame,
    value: Column,
) -> DataFrame:
    """Add ``inflow``, the weighted sum of ``value`` over each node's sources.

    Partial aggregation spreads the work for high-degree nodes across tasks.
    """
    keys = [*by, "node"]
    source_values = sources.select(
        *by, F.col("node").alias("source"), value.alias("amount")
    )
    messages = lookup(
        links, source_values.hint("shuffle_hash"), [*by, "source"], "inner"
    ).select(*keys, (F.col("weight") * F.col("amount")).alias("inflow"))
    node_attrs = (F.max(name).alias(name) for name in nodes.columns if name not in keys)
    inflow = F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("inflow")
    return append([nodes, messages]).groupBy(*keys).agg(*node_attrs, inflow)
