"""Weighted PageRank, iterated to convergence.

With uniform teleportation and uniform redistribution from dangling nodes, the scores are proportional to the
solution of x = 1 + damping * P'x. Iterating that form needs no global sum between steps, so 12 steps
run as a single query. After each such cycle, reduced rank extrapolation (Eddy 1979; Sidi 2008) combines
the iterates into a better starting vector, which saves about two thirds of the steps.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from crossfoot.operators.joins import lookup, measure_bytes
from crossfoot.operators.lineage import checkpoint
from crossfoot.session import get_broadcast_threshold

_STEPS = 12
# Each node's most recent iterates, oldest first.
_ITERATE_COLUMNS = [f"x{step}" for step in range(_STEPS + 1)]
_DELTA_EXPRS = [f"({newer} - {older})" for older, newer in pairwise(_ITERATE_COLUMNS)]
# Regularisation term that keeps the extrapolation solvable when the deltas are linearly dependent.
_RIDGE = 1e-14
_MAX_CYCLES = 200


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in `edges` (source, target, positive weight).

    The scores sum to 1, with an L1 error of at most `tolerance`.
    """
    transitions = _build_transition_weights(edges, damping)
    nodes = transitions.filter(isnull("share"))
    state = nodes.select("source", *(lit(1.0).alias(name) for name in _ITERATE_COLUMNS))
    if not (state_bytes := measure_bytes(state)):
        return state.select(col("source").alias("node"), lit(1.0).alias("score"))
    if state_bytes <= get_broadcast_threshold(edges.sparkSession):
        # Partition by target to avoid a shuffle per step. In-degree is bounded by the state's row count.
        transitions = transitions.repartition("target")
    for _ in range(_MAX_CYCLES):
        state = _iterate(transitions, state, state_bytes)
        estimate, mass, residual = _best_estimate(state)
        # The error is at most residual * damping / (1 - damping), and normalising can double it.
        if 2 * damping * residual <= tolerance * (1 - damping) * mass:
            return state.select(
                col("source").alias("node"), (estimate / mass).alias("score")
            )
        state = state.withColumn(_ITERATE_COLUMNS[-1], estimate)
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as `share`.

    Every node also gets a self-loop with a null share, which preserves its previous iterates between steps.
    """
    edges = checkpoint(edges.select("source", "target", "weight"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_weight = col("weight") / col("outflow") * damping
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return checkpoint(
        lookup(edges, out_weights, "source")
        .select("source", "target", transition_weight.alias("share"))
        .union(nodes.select("node", "node", lit(None)))
    )


def _iterate(transitions: DataFrame, state: DataFrame, state_bytes: int) -> DataFrame:
    """Advance the state by `_STEPS` steps. Each reads the previous state only once, keeping the query plan linear."""
    is_self_loop = isnull("share")
    latest_col = _ITERATE_COLUMNS[-1]
    aggs = [
        F.max(when(is_self_loop, col(newer))).alias(older)
        for older, newer in pairwise(_ITERATE_COLUMNS)
    ]
    aggs.append(
        (1 + coalesce(F.sum(col("share") * col(latest_col)), lit(0))).alias(latest_col)
    )
    for _ in range(_STEPS):
        contributions = lookup(
            transitions, state, "source", "inner", table_bytes=state_bytes
        )
        state = contributions.groupBy(col("target").alias("source")).agg(*aggs)
    return checkpoint(state)


def _extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Solve for the per-step weights, summing to 1, that minimise the norm of the weighted sum of deltas."""
    rows = (
        state.select(
            "*", posexplode(array(*map(expr, _DELTA_EXPRS))).alias("step", "move")
        )
        .groupBy("step")
        .agg(*(expr(f"sum(move * {delta})") for delta in _DELTA_EXPRS))
        .collect()
    )
    gram_matrix = np.array([row[1:] for row in sorted(rows)])
    norms = np.sqrt(gram_matrix.diagonal()) + np.finfo(float).eps
    weights = np.linalg.solve(
        gram_matrix / np.outer(norms, norms) + _RIDGE * np.eye(_STEPS), 1 / norms
    )
    return weights / norms / (weights / norms).sum()


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
    return expr(
        " + ".join(
            f"{weight:.17e}D * {term}"
            for weight, term in zip(weights, terms, strict=True)
        )
    )


def _best_estimate(state: DataFrame) -> tuple[Column, float, float]:
    """Return (estimate, sum, L1 residual) for the latest or extrapolated iterate, whichever has the lower residual."""
    candidates = [np.eye(_STEPS)[-1], _extrapolation_weights(state)]
    estimates = [_weighted_sum(weights, _ITERATE_COLUMNS[1:]) for weights in candidates]
    masses, residuals = state.agg(
        array(*map(F.sum, estimates)),
        array(
            *(
                F.sum(F.abs(_weighted_sum(weights, _DELTA_EXPRS)))
                for weights in candidates
            )
        ),
    ).first()
    best_index = np.nanargmin(residuals)
    return estimates[best_index], masses[best_index], residuals[best_index]
